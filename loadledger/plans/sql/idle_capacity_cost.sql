-- let counted_samples = lookback_samples
WITH last_use AS (SELECT name, side, max(ts) AS last_used_ts FROM $consumed_samples WHERE unit > 0 GROUP BY ALL)
SELECT name, side, count(*) AS billed_hours, count(*) FILTER (coalesce(units, 0) = 0) AS idle_hours,
    sum(capacity * unit_hour) AS provisioned_cost, sum(if(units > 0, 0, capacity * unit_hour)) AS idle_cost,
    coalesce(sum(units), 0) AS consumed_units, last_used_ts, 10 * idle_hours >= 9 * billed_hours AS mostly_idle
FROM $hour_capacities LEFT JOIN $hour_loads USING (name, side, hour_start) LEFT JOIN last_use USING (name, side)
GROUP BY name, side, last_used_ts
