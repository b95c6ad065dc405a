SELECT DISTINCT ON (index_name, metric_name) * EXCLUDE (base_table_name)
FROM $settings_inventory ORDER BY min_capacity DESC NULLS LAST, target_utilization DESC, max_capacity DESC NULLS LAST
