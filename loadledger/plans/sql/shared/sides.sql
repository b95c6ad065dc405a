-- The metrics and the list prices of each side.
SELECT side, consumed, provisioned, throttled, unit_hour::DOUBLE AS unit_hour, per_million::DOUBLE / 1e6 AS per_unit
FROM (VALUES
    ('read', 'ConsumedReadCapacityUnits', 'ProvisionedReadCapacityUnits', 'ReadThrottleEvents', 0.00013, 0.25),
    ('write', 'ConsumedWriteCapacityUnits', 'ProvisionedWriteCapacityUnits', 'WriteThrottleEvents', 0.00065, 1.25)
) AS listed(side, consumed, provisioned, throttled, unit_hour, per_million)
