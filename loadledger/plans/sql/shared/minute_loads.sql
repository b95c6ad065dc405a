SELECT name, base_table_name, metric_name, side, unit_hour, per_unit, date_trunc('minute', ts) AS ts, sum(unit) AS units
FROM $consumed_samples GROUP BY ALL
