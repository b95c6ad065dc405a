SELECT name, consumed AS metric_name, ts,
    max(unitps) OVER (PARTITION BY name, side ORDER BY ts ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS peak_prev15
FROM $minute_rates JOIN $sides USING (side)
