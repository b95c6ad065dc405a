WITH used AS (
    SELECT run, name, side, date_trunc('hour', ts) AS ts, sum(unit) AS ondemand_unit,
        avg(estunit) AS est_provisioned_unit, count(*) AS minutes, count(*) FILTER (unitps > estunit) AS short_minutes
    FROM $run_estimates GROUP BY ALL
),
held AS (SELECT run, name, side, ts, unit AS provisioned_unit FROM $run_usage JOIN $sides ON metric_name = provisioned)
SELECT used.*, split_part(name, ':', 1) AS base_table_name, provisioned AS metric_name, provisioned_unit,
    est_provisioned_unit * unit_hour AS est_provisioned_cost,
    provisioned_unit * unit_hour AS current_provisioned_cost,
    ondemand_unit * per_unit AS ondemand_cost
FROM used LEFT JOIN held USING (run, name, side, ts) JOIN $sides USING (side)
