SELECT name, side, ts, ondemand_unit, est_provisioned_unit, provisioned_unit FROM $run_hours
