-- let counted_samples = lookback_samples
WITH RECURSIVE daily AS (SELECT base_table_name, day(ts) AS x, sum(unit) AS units FROM $consumed_samples GROUP BY ALL),
calendar AS (SELECT base_table_name, unnest(range(1, 15)) AS x FROM daily GROUP BY base_table_name),
segments(base_table_name, first_date, y) AS (
    SELECT base_table_name, DATE '2024-03-01', list(coalesce(units, 0) ORDER BY x)
    FROM calendar LEFT JOIN daily USING (base_table_name, x) GROUP BY base_table_name
    UNION ALL
    SELECT base_table_name, unnest([first_date, first_date + cut::INT]), unnest([y[:cut], y[cut + 1:]])
    FROM (
        SELECT *, 2 + list_position([one <= list_min(errors) * (1 + 1e-9) FOR one IN errors], true) AS cut
        FROM (
            SELECT *, [list_var_pop(y[:k]) * k + list_var_pop(y[k + 1:]) * (len(y) - k) FOR k IN range(3, len(y) - 2)]
                AS errors
            FROM segments WHERE len(y) >= 6
        )
    )
    WHERE list_max(y) > 0
        AND greatest(list_avg(y[:cut]), list_avg(y[cut + 1:])) >= 2 * least(list_avg(y[:cut]), list_avg(y[cut + 1:]))
)
-- A segment that was cut shares its first date with its shorter first half.
SELECT base_table_name, first_date, first_date + len(y)::INT - 1 AS last_date, list_avg(y) AS mean_daily_units
FROM segments
QUALIFY len(y) = min(len(y)) OVER (PARTITION BY base_table_name, first_date)
