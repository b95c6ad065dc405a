SELECT metric_name, ts::DATE AS usage_date, name, sum(unit) AS est_units,
    sum(sum(unit)) OVER (PARTITION BY metric_name, usage_date) AS total_units
FROM $consumed_samples
GROUP BY metric_name, usage_date, name
QUALIFY total_units > 0 AND 100 * est_units >= total_units
