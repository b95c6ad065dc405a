SELECT name, side, ts, unit AS provisioned_unit, unit * unit_hour AS current_provisioned_cost
FROM $usage_history JOIN $sides ON metric_name = provisioned
