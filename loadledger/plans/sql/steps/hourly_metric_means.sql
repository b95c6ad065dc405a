SELECT metric_name, date_trunc('hour', ts) AS ts, name, avg(unit) AS unit FROM $usage_history GROUP BY ALL
