SELECT resources.*, scalable_dimension, min_capacity, max_capacity, policy_count, target_utilization,
    coalesce(autoscaling_enabled, 'False') AS autoscaling_enabled
FROM $catalog_resources AS resources LEFT JOIN $targets_with_policies USING (resource_id)
WHERE throughput_mode = 'Provisioned'
UNION ALL BY NAME
SELECT * FROM $catalog_resources WHERE throughput_mode = 'Ondemand'
