SELECT name AS index_name, ts, metric_name, est_provisioned_unit, provisioned_unit, ondemand_unit,
    current_provisioned_cost, est_provisioned_cost, ondemand_cost,
    CASE current_provisioned_cost WHEN 0 THEN ondemand_cost ELSE current_provisioned_cost END AS current_cost,
    1::BIGINT AS min_capacity, 70::BIGINT AS target_utilization, base_table_name
FROM $run_hours
