WITH used AS (SELECT name, side, ts, unit FROM $usage_history JOIN $sides ON metric_name = consumed),
minutes AS (
    SELECT name,
        unnest(range(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)) + INTERVAL 1 HOUR, INTERVAL 1 MINUTE))
            AS ts
    FROM used GROUP BY name
)
SELECT 0 AS run, name, side, ts, coalesce(unit, 0) AS unit, 70::DOUBLE AS utilization, 1::DOUBLE AS minimum
FROM (SELECT *, unnest(['read', 'write']) AS side FROM minutes) LEFT JOIN used USING (name, side, ts)
