SELECT DISTINCT resource_id, scalable_dimension,
    regexp_replace(scalable_dimension, 'kvdb:(?:table|index):((?:Read|Write)CapacityUnits)', 'Provisioned\1', 'g')
        AS metric_name
FROM $stored_targets
