WITH marked AS (
    SELECT name, metric_name, ts, estunit,
        coalesce(estunit < lag(estunit) OVER (PARTITION BY name, metric_name ORDER BY ts), false) AS fell
    FROM $capacity_backtest
)
SELECT *, coalesce(bool_or(fell) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), false) AS recent_fall_15,
    coalesce(bool_or(fell) OVER (series ROWS BETWEEN 59 PRECEDING AND 1 PRECEDING), false) AS recent_fall_60,
    count(*) FILTER (fell) OVER (PARTITION BY name, metric_name, ts::DATE ORDER BY ts) AS falls_today
FROM marked
WINDOW series AS (PARTITION BY name, metric_name ORDER BY ts)
