WITH results AS (
    SELECT line_id, record -> 'Dimensions' AS listed,
        unnest(from_json(record -> 'MetricDataResults', '["JSON"]')) AS result
    FROM $judged_lines WHERE export_kind = 'metric_responses' AND verdict = 'ok'
)
SELECT line_id AS response_id, NULL::TIMESTAMP AS fetched_at,
    [{dim_name: one ->> 'Name', dim_value: one ->> 'Value'} FOR one IN from_json(listed, '["JSON"]')] AS dimensions,
    result ->> 'Label' AS metric_name,
    [make_timestamp(CASE
        WHEN json_type(moment) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(moment::DOUBLE * 1000 AS BIGINT)
        WHEN regexp_full_match(moment::VARCHAR, '"\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)"')
            THEN epoch_us(try_cast(trim(moment::VARCHAR, '"') AS TIMESTAMPTZ))
        END) FOR moment IN from_json(result -> 'Timestamps', '["JSON"]')] AS timestamps,
    from_json(result -> 'Values', '["DOUBLE"]') AS units
FROM results
