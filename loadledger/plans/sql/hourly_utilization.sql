SELECT name, side, hour_start, capacity, coalesce(units, 0) AS consumed_units, coalesce(peak, 0) AS peak_minute_units,
    consumed_units / nullif(3600 * capacity, 0) AS mean_utilization,
    peak_minute_units / nullif(60 * capacity, 0) AS peak_utilization
FROM $hour_capacities LEFT JOIN $hour_loads USING (name, side, hour_start)
