-- let counted_samples = lookback_samples
WITH series AS (SELECT name, metric_name, unit_hour, per_unit, list(units) AS loads FROM $minute_loads GROUP BY ALL),
sized AS (
    SELECT *, list_sort(list_resize(loads, 20160, 0))[19959] AS p99_minute_units,
        greatest(ceil(p99_minute_units / 60), 1)::BIGINT AS fixed_units
    FROM series
)
SELECT name, metric_name, p99_minute_units, fixed_units, fixed_units * 336 * unit_hour AS fixed_cost,
    list_sum(loads) * per_unit AS ondemand_cost,
    len([1 FOR units IN loads IF units > 60 * fixed_units]) AS minutes_over,
    list_sum([greatest(units - 60 * fixed_units, 0) FOR units IN loads]) AS unserved_units
FROM sized
