-- let run_minutes = own_policy_minutes
SELECT name, side, count(*) AS compared_hours, avg(est_provisioned_unit) AS mean_estimated,
    avg(provisioned_unit) AS mean_observed, avg(if(difference < 1e-6, 0, difference)) AS mean_abs_error
FROM (SELECT *, abs(est_provisioned_unit - provisioned_unit) AS difference FROM $run_hours)
WHERE provisioned_unit IS NOT NULL
GROUP BY ALL
