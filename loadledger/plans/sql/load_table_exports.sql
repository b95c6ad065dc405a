-- let stored_tables = exported_tables
SELECT resources.*, line_id FROM $catalog_resources AS resources JOIN $stored_tables ON table_name = base_table_name
