SELECT name, base_table_name, metric_name, side, per_unit, date_trunc('hour', ts) AS hour_start,
    sum(units) AS units, max(units) AS peak
FROM $minute_loads GROUP BY ALL
