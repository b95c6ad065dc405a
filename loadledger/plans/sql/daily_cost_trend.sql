WITH daily AS (
    SELECT base_table_name, ts::DATE AS cost_date, sum(est_provisioned_cost) AS est_provisioned_cost,
        coalesce(sum(current_provisioned_cost), 0) AS current_provisioned_cost, sum(ondemand_cost) AS ondemand_cost
    FROM $hourly_cost_ledger GROUP BY ALL
)
SELECT today.*, sum(past.ondemand_cost) FILTER (today.cost_date - past.cost_date BETWEEN 0 AND 6) AS ondemand_cost_7d,
    max(today.ondemand_cost / nullif(past.ondemand_cost, 0)) FILTER (today.cost_date - past.cost_date = 7) AS week_ratio
FROM daily AS today JOIN daily AS past USING (base_table_name)
GROUP BY ALL
