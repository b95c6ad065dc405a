WITH own AS (
    SELECT index_name AS name, side, consumed AS metric_name, target_utilization AS utilization,
        min_capacity::DOUBLE AS minimum
    FROM $settings_inventory AS settings JOIN $sides ON settings.metric_name = provisioned
),
complete AS (
    SELECT name FROM own GROUP BY name
    HAVING count(*) = 2 AND count(DISTINCT side) FILTER (utilization > 0 AND utilization <= 100 AND minimum >= 0) = 2
)
SELECT 0 AS run, name, side, ts, unit, utilization, minimum
FROM $usage_history JOIN own USING (name, metric_name) SEMI JOIN complete USING (name)
