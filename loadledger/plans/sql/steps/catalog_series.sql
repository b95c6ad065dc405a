WITH keyed AS (
    SELECT metric_name, [part FOR part IN
        [one.dim_value FOR one IN dimensions IF one.dim_name = 'TableName']
        || [one.dim_value FOR one IN dimensions IF one.dim_name IS DISTINCT FROM 'TableName']
        IF part IS NOT NULL] AS parts
    FROM $stored_listings WHERE metric_namespace = 'Cloud/KeyValueDB'
)
SELECT parts[1] || coalesce(':' || parts[2], '') AS name, metric_name FROM keyed WHERE len(parts) > 0
