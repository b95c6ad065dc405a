WITH bills AS (
    SELECT table_name, throughput_mode, valid_from, valid_to, ended_by,
        coalesce(date_diff('hour', date_trunc('hour', valid_from), max(hour_start)) + 1, 0) AS elapsed_hours,
        coalesce(sum(requests), 0) AS requests_cost, coalesce(sum(held), 0) AS capacity_cost, avg(held) AS hourly
    FROM $billing_mode_history LEFT JOIN $billed_hours ON table_name = base_table_name
        AND valid_from < hour_start + INTERVAL 1 HOUR AND coalesce(valid_to >= hour_start + INTERVAL 1 HOUR, true)
    GROUP BY table_name, throughput_mode, valid_from, valid_to, ended_by
)
SELECT later.table_name AS base_table_name, later.valid_from AS switched_at, later.throughput_mode AS new_mode,
    later.elapsed_hours, if(new_mode = 'Ondemand', later.requests_cost, later.capacity_cost) AS billed_cost,
    CASE WHEN new_mode <> 'Ondemand' OR later.elapsed_hours = 0 THEN later.requests_cost
        ELSE earlier.hourly * later.elapsed_hours END AS cost_if_unchanged,
    cost_if_unchanged - billed_cost AS saving
FROM bills AS earlier JOIN bills AS later
    ON earlier.table_name = later.table_name AND earlier.valid_to = later.valid_from AND earlier.ended_by = 'switch'
