SELECT name, side, ts, est_provisioned_cost, ondemand_cost FROM $run_hours
