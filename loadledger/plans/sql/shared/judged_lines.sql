WITH parsed AS (
    -- DuckDB takes a bare NaN or Infinity for JSON, so they are looked for outside the strings.
    SELECT *, regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf') AS non_numeric,
        CASE WHEN json_valid(json_text) AND NOT non_numeric THEN json_text::JSON END AS record,
        CASE export_kind
            WHEN 'table_catalog' THEN ['TableName']
            WHEN 'scaling_targets' THEN ['ResourceId', 'ScalableDimension']
            WHEN 'scaling_policies' THEN ['ResourceId', 'ScalableDimension']
            WHEN 'metric_catalog' THEN ['Namespace', 'MetricName', 'Dimensions']
            WHEN 'metric_responses' THEN ['Dimensions', 'MetricDataResults']
        END AS required
    FROM export_lines
)
SELECT line_id, export_kind, record, CASE
    WHEN coalesce(regexp_full_match(json_text, '[ \t\r\n]*'), true) THEN 'empty'
    WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN required IS NULL THEN 'unknown_kind'
    WHEN len([field FOR field IN required IF json_extract_string(record, field) IS NULL]) > 0 THEN 'missing_field'
    ELSE 'ok' END AS verdict
FROM parsed
