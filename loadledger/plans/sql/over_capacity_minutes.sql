WITH readings AS (SELECT name, side, ts, ts AS capacity_ts, max(unit) AS capacity FROM $capacity_readings GROUP BY ALL),
refusals AS (
    SELECT name, side, date_trunc('minute', ts) AS ts, sum(unit) AS events
    FROM $usable_samples JOIN $sides ON metric_name = throttled GROUP BY ALL
)
SELECT name, side, ts, units, capacity, capacity_ts, units - 60 * capacity AS excess_units,
    coalesce(events, 0) AS throttle_events
FROM $minute_loads ASOF JOIN readings USING (name, side, ts) LEFT JOIN refusals USING (name, side, ts)
WHERE capacity_ts >= ts - INTERVAL 2 HOUR AND capacity > 0 AND units > 60 * capacity
