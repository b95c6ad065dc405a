-- let stored_results = exported_results
SELECT metric_name, ts, name, unit, response_id AS line_id FROM $merge_metric_responses
