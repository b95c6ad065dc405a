SELECT DISTINCT name AS index_name, split_part(name, ':', 1) AS base_table_name FROM $discover_series
