WITH repriced AS (
    SELECT plan_name, name AS index_name, metric_name, sum(est_provisioned_unit * unit_hour) AS est,
        sum(coalesce(provisioned_unit, 0) * unit_hour) AS held, sum(ondemand_unit * per_million) / 1e6 AS requests,
        CASE WHEN est < held AND (held - est) / held > 0.15 AND est < requests THEN 'Provisioned_Modify'
            WHEN held <> 0 AND held < requests OR est < requests THEN 'Provisioned' ELSE 'Ondemand' END AS advised
    FROM $run_hours JOIN $plan_prices USING (side) GROUP BY plan_name, name, metric_name
)
SELECT plan_name, index_name, metric_name, est AS est_provisioned_cost, held AS current_provisioned_cost,
    requests AS ondemand_cost, advised AS recommended_mode, advised <> standard.recommended_mode AS advice_changed
FROM repriced JOIN $run_advice AS standard USING (index_name, metric_name)
