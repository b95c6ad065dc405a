WITH written(dataset, resource, amount, cells) AS (
    SELECT 'metrics', name, unit, json_array(*COLUMNS(*)) FROM $usage_history
    UNION ALL
    SELECT 'estimate', name, estunit, json_array(*COLUMNS(*)) FROM $capacity_backtest
    UNION ALL
    SELECT 'cost_estimate', index_name, ondemand_cost, json_array(*COLUMNS(*)) FROM $hourly_cost_ledger
    UNION ALL
    SELECT 'table_info', index_name, target_utilization, json_array(*COLUMNS(*)) FROM $settings_inventory
    UNION ALL
    SELECT 'recommendation_summary', index_name, recommended_cost, json_array(*COLUMNS(*)) FROM $recommendation_summary
),
datasets AS (SELECT unnest(['metrics', 'estimate', 'cost_estimate', 'table_info', 'recommendation_summary']) AS dataset)
SELECT dataset, count(resource) AS row_count, count(DISTINCT resource) AS resource_count,
    coalesce(sum(amount), 0) AS value_sum,
    coalesce(sum(json_array_length(cells) - list_count(from_json(cells, '["VARCHAR"]'))), 0)::BIGINT AS null_cells
FROM datasets LEFT JOIN written USING (dataset)
GROUP BY dataset
