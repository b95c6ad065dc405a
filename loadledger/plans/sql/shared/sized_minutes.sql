-- The minutes of resources with both sides as they are, and those of the others with their gaps filled.
WITH used AS (
    SELECT name, side, ts, unit, count(DISTINCT side) OVER (PARTITION BY name) = 2 AS paired
    FROM $usage_history JOIN $sides ON metric_name = consumed
)
SELECT 0 AS run, name, side, ts, unit, 70::DOUBLE AS utilization, 1::DOUBLE AS minimum FROM used WHERE paired
UNION ALL
SELECT * FROM $gap_filled_minutes WHERE name IN (SELECT name FROM used WHERE NOT paired)
