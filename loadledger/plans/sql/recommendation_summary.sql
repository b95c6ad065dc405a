WITH advised AS (
    SELECT *, if(
        index_name IN (SELECT index_name FROM $settings_inventory WHERE throughput_mode = 'Provisioned'),
        'Provisioned', 'Ondemand') AS current_mode
    FROM $run_advice JOIN $runs USING (run)
),
costed AS (
    SELECT *, if(current_mode = 'Provisioned', c, o) AS current_cost,
        CASE WHEN recommended_mode = 'Ondemand' THEN o
            WHEN recommended_mode = 'Provisioned' AND current_mode = 'Provisioned' THEN c ELSE e END AS recommended_cost
    FROM advised LEFT JOIN $side_settings USING (index_name, metric_name)
)
SELECT index_name, base_table_name, metric_name, e AS est_provisioned_cost, c AS current_provisioned_cost,
    o AS ondemand_cost, recommended_mode, current_mode,
    if(recommended_mode = current_mode, 'Optimized', 'Not Optimized') AS status,
    CASE WHEN recommended_mode <> current_mode
        AND (current_mode, recommended_mode) <> ('Ondemand', 'Provisioned_Modify')
        THEN (current_cost - recommended_cost) / nullif(current_cost, 0) END AS savings_pct,
    current_cost, recommended_cost, number_of_days, min_capacity AS current_min_capacity,
    if(side = 'read', read_min, write_min)::DOUBLE AS simulated_min_capacity,
    target_utilization AS current_target_utilization,
    if(side = 'read', read_utilization, write_utilization)::DOUBLE AS simulated_target_utilization,
    coalesce(autoscaling_enabled, if(current_mode = 'Provisioned', 'False', NULL)) AS autoscaling_enabled
FROM costed
