SELECT record ->> 'ResourceId' AS resource_id, record ->> 'ScalableDimension' AS scalable_dimension,
    [try_cast(one ->> '/TargetTrackingScalingPolicyConfiguration/TargetValue' AS DOUBLE)
        FOR one IN from_json(record -> 'ScalingPolicies', '["JSON"]')] AS target_values
FROM $judged_lines WHERE export_kind = 'scaling_policies' AND verdict = 'ok'
QUALIFY line_id = max(line_id) OVER (PARTITION BY resource_id, scalable_dimension)
