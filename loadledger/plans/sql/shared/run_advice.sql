SELECT run, name AS index_name, base_table_name, metric_name, side,
    sum(est_provisioned_cost) AS e, coalesce(sum(current_provisioned_cost), 0) AS c, sum(ondemand_cost) AS o,
    CASE WHEN e < c AND (c - e) / c > 0.15 AND e < o THEN 'Provisioned_Modify'
        WHEN c <> 0 AND c < o OR e < o THEN 'Provisioned' ELSE 'Ondemand' END AS recommended_mode,
    date_diff('hour', min(ts), max(ts)) // 24 + 1 AS number_of_days, count(*) AS used_hours,
    sum(minutes)::BIGINT AS backtest_minutes, sum(short_minutes)::BIGINT AS short_minutes
FROM $run_hours GROUP BY run, name, base_table_name, metric_name, side
