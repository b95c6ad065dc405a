-- let counted_samples = on_time_samples
WITH minutes AS (SELECT base_table_name, metric_name, ts, sum(units) AS units FROM $minute_loads GROUP BY ALL)
SELECT base_table_name, metric_name, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(earlier) AS window_start,
    sum(units) AS units, sum(units) / 900 AS mean_rate, max(units) / 60 AS peak_rate
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM minutes)
GROUP BY ALL
