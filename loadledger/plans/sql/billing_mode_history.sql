WITH instants AS (SELECT table_name, changed_at, arg_max(state, change_id) AS state FROM $logged_changes GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY changed_at)
        - row_number() OVER (PARTITION BY table_name, state ORDER BY changed_at) AS island
    FROM instants
),
periods AS (
    SELECT table_name, state, min(changed_at) AS valid_from, count(*) AS change_count
    FROM numbered GROUP BY table_name, state, island
)
SELECT table_name, state AS throughput_mode, valid_from, lead(valid_from) OVER history AS valid_to, change_count,
    lead(if(state = 'Deleted', 'delete', 'switch')) OVER history AS ended_by
FROM periods
WINDOW history AS (PARTITION BY table_name ORDER BY valid_from)
QUALIFY state <> 'Deleted'
