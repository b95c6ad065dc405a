SELECT coalesce(summary.current_mode, 'ALL') AS current_mode,
    coalesce(summary.recommended_mode, 'ALL') AS recommended_mode, coalesce(summary.metric_name, 'ALL') AS metric_name,
    count(*) AS row_count, count(DISTINCT base_table_name) AS table_count,
    count(*) FILTER (status = 'Not Optimized') AS not_optimized_rows,
    sum(current_cost) AS current_cost, sum(recommended_cost) AS recommended_cost,
    sum(current_cost - recommended_cost) AS saving, saving / nullif(sum(current_cost), 0) AS savings_fraction
FROM $recommendation_summary AS summary
GROUP BY CUBE (summary.current_mode, summary.recommended_mode, summary.metric_name)
HAVING count(*) > 0
