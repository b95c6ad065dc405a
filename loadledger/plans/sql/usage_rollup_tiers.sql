SELECT name, metric_name, period_seconds, time_bucket(to_seconds(period_seconds), ts) AS bucket_start,
    sum(units) AS units, count(*) AS active_minutes, min(units) AS min_minute_units, max(units) AS max_minute_units
FROM (SELECT *, unnest([300, 3600, 86400])::BIGINT AS period_seconds FROM $minute_loads)
GROUP BY ALL
