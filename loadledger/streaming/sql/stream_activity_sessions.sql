-- let counted_samples = on_time_samples
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY name ORDER BY ts) + INTERVAL 15 MINUTE AS after_gap
    FROM $consumed_samples WHERE unit > 0
),
numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY name ORDER BY ts) AS burst FROM marked)
SELECT name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS sample_count,
    sum(if(side = 'read', unit, 0)) AS read_units, sum(if(side = 'write', unit, 0)) AS write_units
FROM numbered GROUP BY name, burst
