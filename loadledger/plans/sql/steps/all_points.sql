SELECT metric_name, ts, name, unit FROM $usable_samples
UNION ALL
SELECT metric_name, ts, name, unit FROM $merge_metric_responses
