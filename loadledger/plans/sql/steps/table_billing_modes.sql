SELECT table_name AS base_table_name,
    CASE billing_mode WHEN 'PAY_PER_REQUEST' THEN 'Ondemand' ELSE 'Provisioned' END AS throughput_mode
FROM $stored_tables
