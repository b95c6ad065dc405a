SELECT plan_name, reserved_discount_pct, unnest(['read', 'write']) AS side,
    unnest([read_unit_hour, write_unit_hour]) AS unit_hour, unnest([read_per_million, write_per_million]) AS per_million
FROM price_plans
