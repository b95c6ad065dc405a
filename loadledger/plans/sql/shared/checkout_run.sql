SELECT 0 AS run, 60 AS read_utilization, 80 AS write_utilization, 50 AS read_min, 10 AS write_min,
    10 AS lookback_days, TIMESTAMP '2024-03-15' AS end_ts
