-- let runs = scenario_runs
WITH tried AS (
    SELECT index_name, run, sum(e) AS cost, sum(short_minutes) / sum(backtest_minutes) AS short_share,
        50 * sum(short_minutes) <= sum(backtest_minutes) AS safe
    FROM $run_advice JOIN $runs USING (run) WHERE lookback_days = 14 GROUP BY ALL
),
compared AS (
    SELECT *, safe AND cost <= min(cost) FILTER (safe) OVER (PARTITION BY index_name) * (1 + 1e-9) AS best
    FROM tried
)
SELECT index_name, count(*) FILTER (safe) AS safe_scenarios, min(run) FILTER (best) AS scenario_id,
    arg_min(cost, run) FILTER (best) AS est_provisioned_cost, arg_min(short_share, run) FILTER (best) AS short_share
FROM compared GROUP BY index_name
