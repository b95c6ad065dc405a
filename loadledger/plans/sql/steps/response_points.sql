WITH points AS (
    SELECT metric_name, unnest(timestamps) AS ts, unnest(units) AS unit, fetched_at, response_id, [part FOR part IN
        [one.dim_value FOR one IN dimensions IF one.dim_name = 'TableName']
        || [one.dim_value FOR one IN dimensions IF one.dim_name IS DISTINCT FROM 'TableName']
        IF part IS NOT NULL] AS parts
    FROM $stored_results
)
SELECT metric_name, ts, parts[1] || coalesce(':' || parts[2], '') AS name, unit, fetched_at, response_id
FROM points
WHERE len(parts) > 0 AND metric_name IS NOT NULL AND ts IS NOT NULL AND isfinite(unit) AND unit >= 0
