SELECT table_name, billing_mode_summary.billing_mode AS billing_mode,
    [listed.index_name FOR listed IN global_secondary_indexes] AS index_names
FROM table_catalog
