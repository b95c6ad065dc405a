WITH totals AS (
    SELECT base_table_name, count(*) AS row_count, list(recommended_mode) AS own_modes,
        sum(e) AS est, sum(c) AS held, sum(o) AS requests,
        CASE WHEN est < held AND (held - est) / held > 0.15 AND est < requests THEN 'Provisioned_Modify'
            WHEN held <> 0 AND held < requests OR est < requests THEN 'Provisioned' ELSE 'Ondemand' END AS advised
    FROM $run_advice GROUP BY base_table_name
)
SELECT base_table_name, row_count, est AS est_provisioned_cost, held AS current_provisioned_cost,
    requests AS ondemand_cost, advised AS recommended_mode,
    len([own FOR own IN own_modes IF own <> advised]) AS dissenting_rows,
    coalesce(throughput_mode, 'Ondemand') AS current_mode,
    if(current_mode = 'Provisioned', held, requests) AS current_cost,
    CASE WHEN advised = 'Ondemand' THEN requests WHEN advised = current_mode THEN held ELSE est END AS recommended_cost
FROM totals LEFT JOIN $table_billing_modes USING (base_table_name)
