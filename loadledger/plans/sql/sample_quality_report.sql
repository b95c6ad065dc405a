SELECT name, count(*) AS row_count,
    count(*) FILTER (metric_name IS NULL) AS null_metric_rows,
    count(*) FILTER (ts IS NULL) AS null_ts_rows,
    count(*) FILTER (unit IS NULL OR NOT isfinite(unit) OR unit < 0) AS bad_unit_rows,
    count(*) - count(DISTINCT (metric_name, ts, unit)) AS repeated_rows,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late_rows,
    count(*) FILTER (received_at < ts) AS early_rows,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM $utc_samples GROUP BY name
