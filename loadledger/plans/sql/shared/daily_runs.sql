SELECT end_ts::DATE AS run, 70 AS read_utilization, 70 AS write_utilization, 1 AS read_min, 1 AS write_min,
    7 AS lookback_days, end_ts
FROM generate_series(TIMESTAMP '2024-03-08', TIMESTAMP '2024-03-15', INTERVAL 1 DAY) AS dates(end_ts)
