WITH spans AS (
    SELECT name, metric_name, arg_min(estunit, ts) AS first_capacity,
        unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
    FROM $capacity_backtest GROUP BY name, metric_name
),
minutes AS (
    SELECT spans.*, coalesce(unit, 0) AS demand, unnest([0, 2, 5, 10])::BIGINT AS delay_minutes
    FROM spans LEFT JOIN $capacity_backtest USING (name, metric_name, ts)
),
steps AS (
    SELECT minutes.name, minutes.metric_name, delay_minutes, count(*) AS span_minutes,
        list([demand, 60 * coalesce(held.estunit, first_capacity)] ORDER BY minutes.ts) AS loads
    FROM minutes ASOF LEFT JOIN $capacity_backtest AS held
        ON minutes.name = held.name AND minutes.metric_name = held.metric_name
            AND minutes.ts - to_minutes(delay_minutes) >= held.ts
    GROUP BY ALL
),
-- The state is the backlog, its current run, the minutes with one, the longest run and the peak.
folded AS (
    SELECT *, list_reduce(list_prepend([0, 0, 0, 0, 0]::DOUBLE[], loads), lambda s, m: CASE
        WHEN s[1] + m[1] - m[2] < 0.001 THEN [0, 0, s[3], s[4], s[5]]
        ELSE [s[1] + m[1] - m[2], s[2] + 1, s[3] + 1, greatest(s[4], s[2] + 1), greatest(s[5], s[1] + m[1] - m[2])]
    END) AS state
    FROM steps
)
SELECT name, metric_name, delay_minutes, span_minutes, state[3]::BIGINT AS backlog_minutes,
    state[4]::BIGINT AS longest_backlog_minutes, state[5] AS peak_backlog, state[1] AS final_backlog
FROM folded
