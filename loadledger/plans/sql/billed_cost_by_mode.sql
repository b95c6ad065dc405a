SELECT base_table_name, in_force AS throughput_mode, count(*) AS billed_hours, sum(cost) AS billed_cost,
    min(hour_start) AS first_hour, max(hour_start) AS last_hour
FROM $billed_hours GROUP BY ALL
