-- let runs = scenario_runs
SELECT run AS scenario_id, index_name, metric_name, e AS est_provisioned_cost, c AS current_provisioned_cost,
    o AS ondemand_cost, recommended_mode, backtest_minutes, short_minutes
FROM $run_advice
