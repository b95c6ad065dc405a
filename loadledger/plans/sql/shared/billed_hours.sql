WITH charges AS (
    SELECT base_table_name, hour_start, units * per_unit AS requests, 0 AS held FROM $hour_loads
    UNION ALL
    SELECT base_table_name, hour_start, 0, capacity * unit_hour FROM $hour_capacities
),
hourly AS (SELECT base_table_name, hour_start, sum(requests) AS requests, sum(held) AS held FROM charges GROUP BY ALL),
described AS (
    SELECT hourly.*, coalesce((
        SELECT state FROM $logged_changes
        WHERE table_name = base_table_name AND state <> 'Deleted' AND changed_at < hour_start + INTERVAL 1 HOUR
        ORDER BY changed_at DESC, change_id DESC LIMIT 1
    ), throughput_mode, 'Ondemand') AS in_force
    FROM hourly LEFT JOIN $table_billing_modes USING (base_table_name)
)
SELECT *, if(in_force = 'Ondemand', requests, held) AS cost FROM described
