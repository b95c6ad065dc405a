WITH deciding AS (
    SELECT * FROM $logged_changes
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT table_name, state AS throughput_mode, coalesce(list_unique(index_names), 0)::BIGINT AS index_count,
    change_id AS last_change_id,
    if(table_name IN (SELECT table_name FROM table_catalog), 'replaced', 'inserted') AS outcome
FROM deciding WHERE state <> 'Deleted'
UNION ALL
SELECT table_name, throughput_mode, coalesce(list_unique(index_names), 0)::BIGINT, NULL, 'untouched'
FROM $stored_tables JOIN $table_billing_modes ON base_table_name = table_name ANTI JOIN deciding USING (table_name)
