WITH totals AS (
    SELECT name, base_table_name, sum(if(side = 'read', unit, 0)) AS read_units,
        sum(if(side = 'write', unit, 0)) AS write_units, sum(unit * per_unit) AS ondemand_cost
    FROM $consumed_samples GROUP BY ALL
)
SELECT name, base_table_name, read_units, write_units,
    sum(if(name = base_table_name, write_units, 0)) OVER same_table AS table_write_units,
    write_units / nullif(table_write_units, 0) AS write_ratio, ondemand_cost,
    ondemand_cost / nullif(sum(ondemand_cost) OVER same_table, 0) AS cost_share,
    read_units = 0 AND write_units > 0 AS never_read
FROM totals
WINDOW same_table AS (PARTITION BY base_table_name)
QUALIFY name <> base_table_name
