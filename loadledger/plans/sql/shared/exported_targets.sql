SELECT record ->> 'ResourceId' AS resource_id, record ->> 'ScalableDimension' AS scalable_dimension,
    try_cast(record ->> 'MinCapacity' AS BIGINT) AS min_capacity,
    try_cast(record ->> 'MaxCapacity' AS BIGINT) AS max_capacity
FROM $judged_lines WHERE export_kind = 'scaling_targets' AND verdict = 'ok'
QUALIFY line_id = max(line_id) OVER (PARTITION BY resource_id, scalable_dimension)
