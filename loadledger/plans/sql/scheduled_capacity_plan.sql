-- let counted_samples = lookback_samples
WITH slots AS (
    SELECT *, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT name, metric_name, unit_hour FROM $minute_loads)
),
peaks AS (
    SELECT name, metric_name, hour(hour_start) AS hour_of_day, list(peak ORDER BY peak DESC) AS daily
    FROM $hour_loads GROUP BY ALL
),
sized AS (
    SELECT slots.*, coalesce(daily[2], 0) AS design_peak, greatest(ceil(design_peak / 42), 1)::BIGINT AS scheduled_units
    FROM slots LEFT JOIN peaks USING (name, metric_name, hour_of_day)
),
minutes AS (SELECT name, metric_name, hour(ts) AS hour_of_day, units FROM $minute_loads)
SELECT name, metric_name, hour_of_day, design_peak, scheduled_units, scheduled_units * 14 * unit_hour AS scheduled_cost,
    count(*) FILTER (units > 60 * scheduled_units) AS minutes_over
FROM sized LEFT JOIN minutes USING (name, metric_name, hour_of_day)
GROUP BY ALL
