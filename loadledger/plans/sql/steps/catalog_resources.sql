WITH listed AS (
    SELECT table_name, NULL AS secondary FROM $stored_tables
    UNION
    SELECT table_name, unnest(index_names) FROM $stored_tables
)
SELECT base_table_name, table_name || coalesce(':' || secondary, '') AS index_name,
    'table/' || table_name || coalesce('/index/' || secondary, '') AS resource_id, throughput_mode
FROM listed JOIN $table_billing_modes ON base_table_name = table_name
