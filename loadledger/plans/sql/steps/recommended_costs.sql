SELECT index_name, metric_name, est_provisioned_cost, current_provisioned_cost, ondemand_cost,
    current_mode, recommended_mode, recommended_cost
FROM $recommendation_summary
