SELECT name, metric_name, ts, row_number() OVER series - 1 AS series_position, units / 60 AS unitps,
    min(units / 60) OVER (series ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS min_prev2,
    max(units / 60) OVER (series ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS max_prev2,
    max(units / 60) OVER (series ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS peak_prev15
FROM $minute_loads
WINDOW series AS (PARTITION BY name, metric_name ORDER BY ts)
