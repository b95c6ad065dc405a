WITH changed AS (
    SELECT base_table_name, count(*) AS changes, sum(current_cost) AS current_cost,
        sum(recommended_cost) AS recommended_cost, sum(current_cost) - sum(recommended_cost) AS saving
    FROM $recommendation_summary WHERE status = 'Not Optimized' GROUP BY base_table_name HAVING saving > 0.000001
),
stepped AS (SELECT *, saving < lag(saving) OVER (ORDER BY saving DESC) * (1 - 1e-9) AS steps_down FROM changed),
tied AS (SELECT *, count(*) FILTER (steps_down) OVER (ORDER BY saving DESC) AS tie FROM stepped)
SELECT base_table_name, row_number() OVER ranking AS saving_rank, changes, current_cost, recommended_cost, saving,
    sum(saving) OVER ranking AS cumulative_saving
FROM tied
WINDOW ranking AS (ORDER BY tie, base_table_name)
QUALIFY saving_rank <= 100
