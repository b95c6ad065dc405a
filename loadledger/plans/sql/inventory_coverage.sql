WITH sampled AS (SELECT DISTINCT name FROM metric_samples WHERE name IS NOT NULL),
known AS (
    SELECT index_name AS name FROM $catalog_resources
    UNION SELECT name FROM $discover_series
    UNION SELECT name FROM sampled
)
SELECT name, name IN (SELECT index_name FROM $catalog_resources) AS in_catalog,
    name IN (SELECT name FROM $discover_series WHERE statistic = 'Sum') AS discovered,
    name IN (SELECT name FROM sampled) AS has_samples, read_minutes, write_minutes,
    CASE WHEN name NOT IN (SELECT name FROM $discover_series WHERE statistic = 'Sum') THEN 'not_discovered'
        WHEN read_minutes = 0 AND write_minutes = 0 THEN 'no_usage'
        WHEN read_minutes = 0 OR write_minutes = 0 THEN 'one_sided' ELSE 'advised' END AS verdict
FROM (
    SELECT name, count(*) FILTER (metric_name = 'ConsumedReadCapacityUnits') AS read_minutes,
        count(*) FILTER (metric_name = 'ConsumedWriteCapacityUnits') AS write_minutes
    FROM known LEFT JOIN $usage_history USING (name) GROUP BY name
)
