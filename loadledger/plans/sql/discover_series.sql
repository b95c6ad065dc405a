SELECT name, consumed AS metric_name, 60::BIGINT AS period_seconds, 'Sum' AS statistic
FROM $catalog_series JOIN $sides ON metric_name = 'ConsumedReadCapacityUnits'
UNION
SELECT name, provisioned, 3600, 'Average'
FROM $catalog_series JOIN $sides ON metric_name = 'ProvisionedWriteCapacityUnits'
