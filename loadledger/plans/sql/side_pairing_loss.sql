-- let counted_samples = lookback_samples
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY name, side ORDER BY ts) AS step FROM $minute_loads)
SELECT name, count(r.ts) AS read_minutes, count(w.ts) AS write_minutes,
    least(read_minutes, write_minutes) AS pair_count,
    count(*) FILTER (r.ts <> w.ts) AS misaligned_pairs, max(abs(date_diff('minute', r.ts, w.ts))) AS max_offset_minutes,
    sum(if(r.ts IS NULL OR w.ts IS NULL, coalesce(r.units, w.units), 0)) AS dropped_units,
    sum(if(r.ts IS NULL OR w.ts IS NULL, coalesce(r.units * r.per_unit, w.units * w.per_unit), 0)) AS dropped_cost
FROM (FROM numbered WHERE side = 'read') AS r FULL JOIN (FROM numbered WHERE side = 'write') AS w USING (name, step)
GROUP BY name
