SELECT * EXCLUDE (base_table_name, number_of_days) FROM $mode_recommendation
