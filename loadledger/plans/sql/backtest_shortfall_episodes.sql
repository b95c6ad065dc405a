WITH short AS (
    SELECT *, ts - to_minutes(row_number() OVER (PARTITION BY name, metric_name ORDER BY ts)) AS episode
    FROM $capacity_backtest WHERE unitps > estunit
)
SELECT name, metric_name, min(ts) AS start_ts, max(ts) AS last_ts, count(*) AS short_minutes,
    sum((unitps - estunit) * 60) AS unserved_units, max(unitps / estunit) AS peak_ratio
FROM short GROUP BY name, metric_name, episode
