SELECT resource_id, scalable_dimension, coalesce(len(target_values), 0) AS policy_count,
    target_values[1] AS target_utilization, coalesce(list_count(target_values), 0) > 0 AS has_usable_policy
FROM $stored_policies
