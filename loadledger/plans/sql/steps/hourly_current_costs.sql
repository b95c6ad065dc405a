SELECT index_name, metric_name, ts, current_provisioned_cost, ondemand_cost, current_cost FROM $hourly_cost_ledger
