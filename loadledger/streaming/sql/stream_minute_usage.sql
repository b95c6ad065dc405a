-- let counted_samples = on_time_samples
SELECT metric_name, date_trunc('minute', ts) AS ts, name, sum(unit) AS unit, sum(unit) / 60 AS unitps,
    count(*) AS sample_count
FROM $consumed_samples GROUP BY ALL
