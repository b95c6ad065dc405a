-- let runs = daily_runs
WITH day_before AS (SELECT run + 1 AS run, index_name, metric_name, recommended_mode AS previous_mode FROM $run_advice)
SELECT run AS run_date, index_name, metric_name, e AS est_provisioned_cost, c AS current_provisioned_cost,
    o AS ondemand_cost, recommended_mode, previous_mode, coalesce(previous_mode <> recommended_mode, false) AS flipped
FROM $run_advice LEFT JOIN day_before USING (run, index_name, metric_name)
