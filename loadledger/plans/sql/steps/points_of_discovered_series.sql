SELECT metric_name, date_trunc(if(statistic = 'Sum', 'minute', 'hour'), ts) AS ts, name,
    if(any_value(statistic) = 'Sum', sum(unit), avg(unit)) AS unit
FROM $all_points JOIN $discover_series USING (name, metric_name)
GROUP BY 1, 2, 3
