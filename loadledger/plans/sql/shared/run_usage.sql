SELECT run, metric_name,
    CASE statistic WHEN 'Sum' THEN date_trunc('minute', ts) ELSE date_trunc('hour', ts) END AS ts, name,
    CASE any_value(statistic) WHEN 'Sum' THEN sum(unit) ELSE avg(unit) END AS unit
FROM $all_points
JOIN $discover_series USING (name, metric_name)
JOIN $runs ON ts < end_ts AND epoch_us(ts) >= epoch_us(end_ts) - lookback_days::HUGEINT * 86400000000
GROUP BY 1, 2, 3, 4
