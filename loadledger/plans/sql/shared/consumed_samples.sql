SELECT name, split_part(name, ':', 1) AS base_table_name, metric_name, side, ts, unit, received_at, unit_hour, per_unit
FROM $counted_samples JOIN $sides ON metric_name = consumed
