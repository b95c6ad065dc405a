SELECT DISTINCT index_name, current_mode FROM $recommendation_summary
