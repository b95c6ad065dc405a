-- let counted_samples = on_time_samples
WITH hot AS (
    SELECT name, side, ts, units / (60 * highest) AS utilization,
        ts - to_minutes(row_number() OVER (PARTITION BY name, side ORDER BY ts)) AS episode
    FROM (SELECT *, date_trunc('hour', ts) AS hour_start FROM $minute_loads)
    JOIN $hour_capacities USING (name, side, hour_start)
    WHERE highest > 0 AND units > 42 * highest
)
SELECT name, side, min(ts) AS start_ts, max(ts) AS last_ts, count(*) AS hot_minutes,
    max(utilization) AS peak_utilization
FROM hot GROUP BY name, side, episode HAVING count(*) >= 2
