-- let run_minutes = sized_minutes
WITH usage AS (SELECT * FROM $usage_history JOIN $sides ON metric_name IN (consumed, provisioned)),
resources AS (
    SELECT name, count(DISTINCT metric_name) FILTER (metric_name = consumed) = 2 AS paired
    FROM usage FULL JOIN (SELECT DISTINCT index_name AS name FROM $settings_inventory) USING (name) GROUP BY name
),
held AS (SELECT name, side, sum(unit) AS held_units FROM usage WHERE metric_name = provisioned GROUP BY ALL),
peaks AS (SELECT name, side, ceil(max(estunit))::BIGINT AS peak FROM $run_estimates GROUP BY ALL),
sized AS (
    SELECT name AS index_name, provisioned AS metric_name, split_part(name, ':', 1) AS base_table_name,
        coalesce(peak, 1) AS peak,
        sum(if(paired, e, coalesce(e, 0) + (336 - coalesce(used_hours, 0)) * unit_hour)) OVER whole AS est,
        sum(if(paired, c, coalesce(held_units, 0) * unit_hour)) OVER whole AS kept,
        sum(coalesce(o, 0)) OVER whole AS requests
    FROM (SELECT *, unnest(['read', 'write']) AS side FROM resources) JOIN $sides USING (side)
        LEFT JOIN held USING (name, side) LEFT JOIN peaks USING (name, side)
        LEFT JOIN (SELECT index_name AS name, side, e, c, o, used_hours FROM $run_advice) USING (name, side)
    WINDOW whole AS (PARTITION BY split_part(name, ':', 1))
),
advised AS (
    SELECT sized.*, coalesce(throughput_mode, 'Ondemand') AS current_mode,
        CASE WHEN est < kept AND (kept - est) / kept > 0.15 AND est < requests THEN 'Provisioned_Modify'
            WHEN kept <> 0 AND kept < requests OR est < requests THEN 'Provisioned' ELSE 'Ondemand' END AS new_mode,
        if(current_mode = 'Provisioned', kept, requests)
            - CASE WHEN new_mode = 'Ondemand' THEN requests WHEN new_mode = current_mode THEN kept ELSE est END
            AS table_saving
    FROM sized LEFT JOIN $table_billing_modes USING (base_table_name)
)
SELECT index_name, metric_name, base_table_name,
    CASE WHEN new_mode = 'Ondemand' THEN 'switch_to_ondemand'
        WHEN current_mode = 'Ondemand' THEN 'switch_to_provisioned'
        WHEN autoscaling_enabled = 'True' THEN 'retune_autoscaling' ELSE 'enable_autoscaling' END AS action,
    min_capacity AS current_min_capacity, max_capacity AS current_max_capacity,
    target_utilization AS current_target_utilization,
    if(new_mode = 'Ondemand', NULL, 1::BIGINT) AS new_min_capacity,
    if(new_mode = 'Ondemand', NULL, peak) AS new_max_capacity,
    if(new_mode = 'Ondemand', NULL, 70::DOUBLE) AS new_target_utilization,
    table_saving
FROM advised LEFT JOIN $side_settings USING (index_name, metric_name)
WHERE table_saving > 0
