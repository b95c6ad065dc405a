-- let counted_samples = lookback_samples
WITH minutes AS (SELECT base_table_name, metric_name, ts, sum(units) AS units FROM $minute_loads GROUP BY ALL)
SELECT base_table_name, metric_name, isodow(ts) AS iso_weekday, hour(ts) AS hour_of_day,
    sum(units) / 7200 AS mean_rate, max(units) / 60 AS peak_rate,
    sum(units) / nullif(sum(sum(units)) OVER (PARTITION BY base_table_name, metric_name), 0) AS traffic_share
FROM minutes GROUP BY base_table_name, metric_name, iso_weekday, hour_of_day
