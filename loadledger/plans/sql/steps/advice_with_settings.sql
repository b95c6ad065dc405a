SELECT index_name, base_table_name, metric_name, est_provisioned_cost, current_provisioned_cost, ondemand_cost,
    recommended_mode, number_of_days, current_mode, current_min_capacity, max_capacity AS current_max_capacity,
    current_target_utilization, summary.autoscaling_enabled
FROM $recommendation_summary AS summary LEFT JOIN $side_settings USING (index_name, metric_name)
