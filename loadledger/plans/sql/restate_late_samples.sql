WITH loads AS (
    SELECT name, metric_name, per_unit, date_trunc('hour', ts) AS hour_start, received_at::DATE AS load_date,
        sum(unit) AS added
    FROM $consumed_samples GROUP BY ALL
)
SELECT name, metric_name, hour_start, sum(added) AS units, sum(added * per_unit) AS ondemand_cost,
    arg_min(added, load_date) AS first_units, count(*) - 1 AS restatements, max(load_date) AS last_load_date
FROM loads GROUP BY ALL
