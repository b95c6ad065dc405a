SELECT index_name, metric_name, current_mode, autoscaling_enabled FROM $recommendation_summary
