SELECT record ->> 'Namespace' AS metric_namespace, record ->> 'MetricName' AS metric_name,
    [{dim_name: one ->> 'Name', dim_value: one ->> 'Value'} FOR one IN from_json(record -> 'Dimensions', '["JSON"]')]
        AS dimensions
FROM $judged_lines WHERE export_kind = 'metric_catalog' AND verdict = 'ok'
