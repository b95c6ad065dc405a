SELECT name, side, min(ts) AS first_hour, max(ts) AS last_hour,
    date_diff('hour', first_hour, last_hour) // 24 + 1 AS number_of_days
FROM $run_hours GROUP BY name, side
