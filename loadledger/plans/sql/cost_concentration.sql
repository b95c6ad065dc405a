WITH weighed AS (
    SELECT base_table_name, sum(unit * if(side = 'read', 1, 5)) AS weight
    FROM $consumed_samples GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER ranking AS cost_rank, sum(weight) OVER ranking AS so_far, sum(weight) OVER () AS fleet
    FROM weighed WINDOW ranking AS (ORDER BY weight DESC, base_table_name)
)
SELECT base_table_name, weight * 0.25 / 1e6 AS ondemand_cost, cost_rank, so_far / nullif(fleet, 0) AS cumulative_share,
    CASE WHEN 100 * (so_far - weight) < 80 * fleet THEN 'A'
        WHEN 100 * (so_far - weight) < 95 * fleet THEN 'B' ELSE 'C' END AS tier
FROM ranked
