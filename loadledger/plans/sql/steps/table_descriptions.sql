SELECT table_name, billing_mode, coalesce(list_unique(index_names), 0)::BIGINT AS indexes FROM $stored_tables
