SELECT index_name, base_table_name, metric_name, e AS est_provisioned_cost, c AS current_provisioned_cost,
    o AS ondemand_cost, recommended_mode, number_of_days
FROM $run_advice
