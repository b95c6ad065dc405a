WITH levels AS (
    SELECT name, metric_name, date_trunc('hour', ts) AS hour_start, max(unit) AS highest,
        'table/' || regexp_replace(name, ':', '/index/') AS resource_id,
        replace(metric_name, 'Provisioned', if(contains(name, ':'), 'kvdb:index:', 'kvdb:table:')) AS scalable_dimension
    FROM $capacity_readings WHERE unit > 0 GROUP BY ALL
)
SELECT name, metric_name, min_capacity, max_capacity, count(*) AS observed_hours,
    count(*) FILTER (highest <= min_capacity) AS hours_at_min, count(*) FILTER (highest >= max_capacity) AS hours_at_max
FROM levels JOIN $stored_targets USING (resource_id, scalable_dimension)
GROUP BY ALL
