SELECT response_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, dimensions, result.label AS metric_name,
    [make_timestamp(epoch_us(moment)) FOR moment IN result.timestamps] AS timestamps, result.units AS units
FROM (SELECT *, unnest(metric_data_results) AS result FROM metric_responses)
