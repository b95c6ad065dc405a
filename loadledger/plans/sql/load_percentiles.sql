WITH series AS (
    SELECT name, metric_name, count(*) AS n, list(units / 60 ORDER BY units) AS rates FROM $minute_loads GROUP BY ALL
)
SELECT name, metric_name, n AS active_minutes, list_avg(rates) AS mean_rate, rates[(50 * n + 99) // 100] AS p50_rate,
    rates[(90 * n + 99) // 100] AS p90_rate, rates[(99 * n + 99) // 100] AS p99_rate, rates[n] AS max_rate,
    max_rate / nullif(mean_rate, 0) AS peak_to_mean
FROM series
