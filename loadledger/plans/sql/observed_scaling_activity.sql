WITH readings AS (SELECT name, side, ts, max(unit) AS unit FROM $capacity_readings GROUP BY ALL),
moves AS (SELECT *, coalesce(unit - lag(unit) OVER (PARTITION BY name, side ORDER BY ts), 0) AS step FROM readings)
SELECT name, ts::DATE AS scaling_date,
    count(*) FILTER (side = 'read' AND step > 0) AS read_increases,
    count(*) FILTER (side = 'read' AND step < 0) AS read_decreases,
    count(*) FILTER (side = 'write' AND step > 0) AS write_increases,
    count(*) FILTER (side = 'write' AND step < 0) AS write_decreases,
    max(abs(step)) AS largest_step, read_decreases + write_decreases >= 4 AS quota_used
FROM moves GROUP BY name, scaling_date
