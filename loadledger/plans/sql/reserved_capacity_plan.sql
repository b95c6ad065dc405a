WITH fleet AS (
    SELECT side, ts, sum(unit) AS held
    FROM $usage_history JOIN $sides ON metric_name = provisioned GROUP BY ALL
),
levels AS (SELECT side, list(coalesce(held, 0)) AS hourly FROM $sides LEFT JOIN fleet USING (side) GROUP BY side),
sizes AS (SELECT *, unnest(range(0, list_max(hourly)::BIGINT + 200, 100)) AS reserved FROM levels),
overflows AS (SELECT side, reserved, list_sum([greatest(held - reserved, 0) FOR held IN hourly]) AS above FROM sizes),
costs AS (
    SELECT plan_name, side, reserved, (reserved * 336 * (1 - reserved_discount_pct / 100) + above) * unit_hour AS cost,
        cost <= min(cost) OVER (PARTITION BY plan_name, side) * (1 + 1e-12) AS best
    FROM overflows JOIN $plan_prices USING (side)
    WHERE reserved_discount_pct BETWEEN 1 AND 99 AND unit_hour > 0
)
SELECT plan_name, side, min(reserved) FILTER (best) AS reserved_units,
    arg_min(cost, reserved) FILTER (best) AS cost_with, arg_min(cost, reserved) AS cost_without
FROM costs GROUP BY ALL
