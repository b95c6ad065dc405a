SELECT metric_name, unnest(if(len(dimensions) > 0, dimensions, [NULL]), recursive := true)
FROM metric_catalog WHERE metric_namespace = 'Cloud/KeyValueDB'
