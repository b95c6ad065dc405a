SELECT name, base_table_name, side, unit_hour, date_trunc('hour', ts) AS hour_start,
    avg(unit) AS capacity, max(unit) AS highest
FROM $capacity_readings GROUP BY ALL
