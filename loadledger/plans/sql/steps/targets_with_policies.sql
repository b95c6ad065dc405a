SELECT resource_id, scalable_dimension, min_capacity, max_capacity, coalesce(len(target_values), 0) AS policy_count,
    target_values[1] AS target_utilization,
    CASE WHEN target_values[1] IS NULL THEN 'policy_missing' ELSE 'True' END AS autoscaling_enabled
FROM $stored_targets LEFT JOIN $stored_policies USING (resource_id, scalable_dimension)
