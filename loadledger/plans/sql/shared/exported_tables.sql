SELECT record ->> 'TableName' AS table_name, record ->> '/BillingModeSummary/BillingMode' AS billing_mode,
    [listed ->> 'IndexName' FOR listed IN from_json(record -> 'GlobalSecondaryIndexes', '["JSON"]')] AS index_names,
    line_id
FROM $judged_lines WHERE export_kind = 'table_catalog' AND verdict = 'ok'
QUALIFY line_id = max(line_id) OVER (PARTITION BY table_name)
