SELECT name, metric_name, count(*) AS point_count, sum(unit) AS unit_sum, min(ts) AS first_ts, max(ts) AS last_ts,
    max(line_id) AS last_line_id
FROM $load_metric_exports GROUP BY ALL
