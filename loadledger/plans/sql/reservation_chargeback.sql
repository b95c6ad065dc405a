WITH held AS (
    SELECT side, ts, split_part(name, ':', 1) AS base_table_name, sum(unit) AS capacity,
        sum(sum(unit)) OVER (PARTITION BY side, ts) AS fleet
    FROM $usage_history JOIN $sides ON metric_name = provisioned WHERE unit > 0 GROUP BY side, ts, base_table_name
),
covered AS (
    SELECT plan_name, side, base_table_name, reserved_units, sum(capacity) AS unit_hours,
        sum(least(reserved_units, fleet) * capacity / fleet) AS covered_unit_hours
    FROM held JOIN $reserved_capacity_plan USING (side) GROUP BY ALL
),
priced AS (
    SELECT *, unit_hour * (1 - reserved_discount_pct / 100) AS discounted,
        sum(covered_unit_hours) OVER (PARTITION BY plan_name, side) AS all_covered
    FROM covered JOIN $plan_prices USING (plan_name, side)
)
SELECT plan_name, side, base_table_name, unit_hours, covered_unit_hours,
    if(reserved_units = 0, 0, round(336 * reserved_units / all_covered - 1, 13) * covered_unit_hours * discounted)
        AS unused_cost,
    covered_unit_hours * discounted + (unit_hours - covered_unit_hours) * unit_hour + unused_cost AS charged_cost
FROM priced
