SELECT name, side, date_trunc('hour', ts) AS ts, avg(unit) AS provisioned_unit
FROM $all_points JOIN $sides ON metric_name = provisioned
GROUP BY ALL
