SELECT name, date_trunc('minute', ts) AS ts,
    sum(unit) FILTER (side = 'read') AS read_units, sum(unit) FILTER (side = 'write') AS write_units
FROM $all_points JOIN $sides ON metric_name = consumed
GROUP BY ALL
