SELECT base_table_name, index_name,
    CASE autoscaling_enabled WHEN 'True' THEN metric_name END AS metric_name,
    CASE autoscaling_enabled WHEN 'True' THEN min_capacity END AS min_capacity,
    CASE autoscaling_enabled WHEN 'True' THEN max_capacity END AS max_capacity,
    target_utilization, autoscaling_enabled, throughput_mode
FROM $resources_with_targets LEFT JOIN $target_metrics USING (resource_id, scalable_dimension)
