SELECT index_name, metric_name, current_mode, recommended_mode, current_cost, recommended_cost, savings_pct
FROM $recommendation_summary
