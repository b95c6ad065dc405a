-- let run_minutes = gap_filled_minutes
SELECT index_name AS name, side, used_hours AS span_hours, e AS est_provisioned_cost, c AS current_provisioned_cost,
    o AS ondemand_cost, recommended_mode
FROM $run_advice
