SELECT * FROM (
    SELECT scenario_id AS run, coalesce(read_utilization, 70) AS read_utilization,
        coalesce(write_utilization, 70) AS write_utilization, coalesce(read_min, 1) AS read_min,
        coalesce(write_min, 1) AS write_min, coalesce(lookback_days, 14) AS lookback_days,
        TIMESTAMP '2024-03-15' AS end_ts
    FROM policy_scenarios
)
WHERE read_utilization BETWEEN 1 AND 100 AND write_utilization BETWEEN 1 AND 100
    AND read_min >= 0 AND write_min >= 0 AND lookback_days >= 1
