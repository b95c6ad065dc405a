-- The parameters of each run of the analysis; by default there is one.
SELECT 0 AS run, 70 AS read_utilization, 70 AS write_utilization, 1 AS read_min, 1 AS write_min,
    14 AS lookback_days, TIMESTAMP '2024-03-15' AS end_ts
