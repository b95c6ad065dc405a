SELECT name, side, hour_start, coalesce(units * per_unit, 0) AS ondemand_cost, capacity * unit_hour AS provisioned_cost,
    coalesce(listed.throughput_mode, 'Ondemand') AS throughput_mode,
    if(listed.throughput_mode = 'Provisioned', provisioned_cost, ondemand_cost) AS billed_cost
FROM (FROM $hour_loads FULL JOIN $hour_capacities USING (name, base_table_name, side, hour_start))
LEFT JOIN $table_billing_modes AS listed USING (base_table_name)
