SELECT index_name, metric_name, current_mode, recommended_mode, status FROM $recommendation_summary
