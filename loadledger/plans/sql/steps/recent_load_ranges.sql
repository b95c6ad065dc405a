SELECT name, consumed AS metric_name, ts, min(unitps) OVER recent AS min_prev2, max(unitps) OVER recent AS max_prev2
FROM $minute_rates JOIN $sides USING (side)
WINDOW recent AS (PARTITION BY name, side ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
