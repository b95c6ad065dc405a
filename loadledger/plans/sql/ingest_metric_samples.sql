SELECT metric_name, ts, name, unit, min(received_at) AS first_received_at, count(*) AS copies, ts::DATE AS sample_date
FROM $usable_samples GROUP BY ALL
