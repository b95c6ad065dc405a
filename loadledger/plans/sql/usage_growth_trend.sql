-- let counted_samples = lookback_samples
WITH daily AS (
    SELECT name, metric_name, per_unit, day(ts) - 1 AS x, sum(unit) AS units
    FROM $consumed_samples GROUP BY ALL
),
calendar AS (SELECT *, unnest(range(14)) AS x FROM (SELECT DISTINCT name, metric_name, per_unit FROM daily)),
filled AS (SELECT *, coalesce(units, 0) AS y FROM calendar LEFT JOIN daily USING (name, metric_name, per_unit, x)),
fitted AS (
    SELECT name, metric_name, per_unit, avg(y) AS mean_daily_units,
        if(abs(regr_slope(y, x)) < 1e-6, 0, regr_slope(y, x)) AS slope,
        CASE WHEN min(y) = max(y) THEN NULL WHEN slope = 0 THEN 0 ELSE regr_r2(y, x) END AS r_squared
    FROM filled GROUP BY name, metric_name, per_unit
)
SELECT name, metric_name, mean_daily_units, slope, r_squared,
    list_sum([greatest(mean_daily_units + slope * (x - 6.5), 0) FOR x IN range(14, 44)]) AS projected_units,
    projected_units * per_unit AS projected_cost
FROM fitted
