SELECT name, metric_name, sample_date, count(*) AS sample_count, sum(unit) AS units
FROM $ingest_metric_samples GROUP BY ALL
