SELECT used.*, provisioned AS metric_name, 1::BIGINT AS min_capacity, 70::BIGINT AS target_utilization,
    unit_hour AS unit_hour_price, per_unit AS request_price
FROM $backtested_hours AS used JOIN $sides USING (side)
