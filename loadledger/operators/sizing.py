"""Sizing of capacity that is set in advance rather than autoscaled: fixed, scheduled or reserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.config import Analysis, Lookback
from loadledger.functions.clock import HOUR, MINUTE, floor_time, hour_of_day
from loadledger.functions.metrics import CONSUMED, SIDES, select_by_side
from loadledger.functions.names import base_table
from loadledger.functions.numbers import array_sum, nearly_equal, coalesce_zero
from loadledger.functions.pricing import ondemand_cost, provisioned_cost
from loadledger.operators.joins import broadcast_or_salted_join
from loadledger.operators.usage import (
    CAPACITY_COLUMNS,
    unpivot_sides,
    aggregate_wide_loads,
)
from loadledger.operators.whatif import unpivot_prices
from loadledger.sources.workspace import checkpoint, write_staging_table

RESERVATION_STEP = 100.0
RESERVATION_TOLERANCE = 1e-12


def _collect_sorted_loads(minute_usage: DataFrame, *keys: Column | str) -> DataFrame:
    """Collect per-minute ``loads`` in descending order for each resource, ``keys`` and side.

    Array size is bounded by the number of minutes in the lookback window.
    """
    load_arrays = (
        F.sort_array(F.collect_list(f"{side}_units"), asc=False).alias(f"{side}_loads")
        for side in SIDES
    )
    wide = minute_usage.repartition("name").groupBy("name", *keys).agg(*load_arrays)
    return unpivot_sides(wide, "loads").filter(F.size("loads") > 0)


def _excess_loads(loads: Column | str, capacity: Column) -> Column:
    """Return the excess units of each per-minute load that exceeds ``capacity``."""
    limit = capacity * MINUTE
    return F.transform(
        F.filter(loads, lambda load: load > limit), lambda load: load - limit
    )


def size_fixed_capacity(samples: DataFrame, analysis: Analysis) -> DataFrame:
    """Size fixed capacity for the p99 per-minute load (idle minutes included) and compare its cost with on-demand."""
    lookback = analysis.lookback
    rates = analysis.rates
    max_minutes_over = lookback.minutes // 100
    units = F.col("fixed_units").cast("double")
    return (
        _collect_sorted_loads(aggregate_wide_loads(samples, MINUTE, lookback))
        .withColumn("p99_minute_units", coalesce_zero(F.get("loads", max_minutes_over)))
        .withColumn(
            "fixed_units",
            F.greatest(F.ceil(F.col("p99_minute_units") / MINUTE), F.lit(1)),
        )
        .withColumn(
            "excesses", _excess_loads(F.slice("loads", 1, max_minutes_over), units)
        )
        .select(
            "name",
            CONSUMED.of_side(),
            "p99_minute_units",
            "fixed_units",
            provisioned_cost(units * lookback.hours, rates).alias("fixed_cost"),
            ondemand_cost(array_sum("loads"), rates).alias("ondemand_cost"),
            F.size("excesses").cast("long").alias("minutes_over"),
            array_sum("excesses").alias("unserved_units"),
        )
    )


def schedule_capacity(samples: DataFrame, analysis: Analysis) -> DataFrame:
    """Size capacity for each hour of the day from its second-highest daily peak, to ignore a single outlier."""
    hourly = _collect_sorted_loads(
        aggregate_wide_loads(samples, MINUTE, analysis.lookback),
        floor_time("ts", HOUR).alias("ts"),
    )
    peak = F.get("loads", 0)
    slots = hourly.groupBy("name", "side", hour_of_day("ts").alias("hour_of_day")).agg(
        F.get(F.sort_array(F.collect_list(peak), asc=False), 1).alias("design_peak"),
        # All other days peak at or below the design peak, so only the busiest can exceed the capacity.
        F.max_by("loads", peak).alias("busiest_day"),
    )
    slots_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour_of_day", F.struct("design_peak", "busiest_day")))
    )
    slot = F.try_element_at("by_hour", "hour_of_day")
    load_per_unit = (
        select_by_side(
            analysis.policy.read_utilization, analysis.policy.write_utilization
        )
        * MINUTE
        / 100
    )
    units = F.col("scheduled_units").cast("double")
    return (
        slots.groupBy("name", "side")
        .agg(slots_by_hour.alias("by_hour"))
        .withColumn(
            "hour_of_day",
            F.explode(F.sequence(F.lit(0), F.lit(23)).cast("array<long>")),
        )
        .withColumn("design_peak", coalesce_zero(slot.design_peak))
        .withColumn(
            "scheduled_units",
            F.greatest(F.ceil(F.col("design_peak") / load_per_unit), F.lit(1)),
        )
        .select(
            "name",
            CONSUMED.of_side(),
            "hour_of_day",
            "design_peak",
            "scheduled_units",
            provisioned_cost(units * analysis.lookback.days, analysis.rates).alias(
                "scheduled_cost"
            ),
            coalesce_zero(F.array_size(_excess_loads(slot.busiest_day, units)))
            .cast("long")
            .alias("minutes_over"),
        )
    )


def offers_reservations() -> Column:
    """Return whether a row from ``unpivot_prices`` offers reserved capacity at a valid discount."""
    return F.col("reserved_discount_pct").between(1, 99) & (F.col("unit_hour") > 0)


def with_best_reservation(demand: DataFrame, hours: int) -> DataFrame:
    """Add ``reserved_units``, ``cost_with`` and ``cost_without`` to rows of prices and hourly ``levels``.

    Cost is convex and piecewise linear with breakpoints at the levels, so the optimal reservation is
    either zero or a multiple of ``RESERVATION_STEP`` adjacent to a level.
    """

    def evaluate(reserved: Column) -> Column:
        overage = F.aggregate(
            "levels",
            F.lit(0.0),
            lambda acc, level: acc + F.greatest(level - reserved, F.lit(0.0)),
        )
        committed = (
            reserved * hours * (1 - coalesce_zero("reserved_discount_pct") / 100)
        )
        return F.struct(
            reserved.alias("units"),
            ((committed + overage) * F.col("unit_hour")).alias("cost"),
        )

    baseline = F.array(F.lit(0.0))
    steps_below = F.transform(
        "levels", lambda level: F.floor(level / RESERVATION_STEP) * RESERVATION_STEP
    )
    steps_above = F.transform(steps_below, lambda step: step + RESERVATION_STEP)
    candidates = F.array_distinct(F.concat(baseline, steps_below, steps_above))
    cheapest = F.filter(
        "options",
        lambda option: nearly_equal(
            option.cost, F.col("lowest"), RESERVATION_TOLERANCE
        ),
    )
    return (
        demand.withColumn(
            "options",
            F.transform(
                F.when(offers_reservations(), candidates).otherwise(baseline), evaluate
            ),
        )
        .withColumn("lowest", F.array_min("options.cost"))
        .withColumn("best", F.array_min(cheapest))
        .select(
            *demand.columns,
            F.col("best.units").try_cast("long").alias("reserved_units"),
            F.col("best.cost").alias("cost_with"),
            F.get("options", 0).cost.alias("cost_without"),
        )
    )


def _sum_capacity(usage: DataFrame, *keys: Column | str) -> DataFrame:
    return usage.groupBy(*keys, "ts").agg(
        *(F.sum(column).alias(column) for column in CAPACITY_COLUMNS)
    )


def _evaluate_discounted_plans(
    usage: DataFrame, price_plans: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return the prices, fleet capacity ``levels`` and optimal reservation for each discounted plan and side."""
    fleet = _sum_capacity(usage).agg(
        *(F.collect_list(f"{side}_capacity").alias(f"{side}_levels") for side in SIDES)
    )
    # Small enough to broadcast: two rows, each with at most one value per hour of the lookback window.
    capacity_levels = F.broadcast(unpivot_sides(fleet, "levels"))
    discounted_plans = unpivot_prices(price_plans).filter(offers_reservations())
    return with_best_reservation(
        discounted_plans.join(capacity_levels, "side"), lookback.hours
    )


def plan_reservations(
    usage: DataFrame, price_plans: DataFrame, lookback: Lookback
) -> DataFrame:
    """Compute how much of the fleet's provisioned capacity to reserve for each discounted plan and side."""
    reservations = _evaluate_discounted_plans(usage, price_plans, lookback)
    return reservations.select(
        "plan_name", "side", "reserved_units", "cost_with", "cost_without"
    )


def allocate_reservation_costs(
    usage: DataFrame, price_plans: DataFrame, lookback: Lookback
) -> DataFrame:
    """Allocate the full cost of each ``plan_reservations`` result across the tables with provisioned capacity.

    In each hour the reservation covers the same fraction of every table's capacity. Unused reserved capacity
    is charged in proportion to the covered unit-hours. Each table's hours are collected into an array first,
    so the join with plans fans out per table rather than per table-hour.
    """
    table_capacity = write_staging_table(_sum_capacity(usage, base_table()))
    # Small enough to broadcast: one row per side and hour of the lookback window.
    fleet_capacity = unpivot_sides(
        _sum_capacity(table_capacity), "capacity"
    ).withColumnRenamed("capacity", "fleet")
    provisioned_tables = (
        unpivot_sides(table_capacity, "capacity")
        .filter(F.col("capacity") > 0)
        .join(F.broadcast(fleet_capacity), ["side", "ts"])
        .groupBy("base_table_name", "side")
        .agg(
            F.sum("capacity").alias("unit_hours"),
            F.collect_list(F.struct("capacity", "fleet")).alias("hours"),
        )
    )
    reserved = F.col("reserved_units").cast("double")
    covered = F.col("covered_unit_hours")
    total_covered = array_sum(
        F.transform("levels", lambda level: F.least(level, reserved))
    )
    reservations = _evaluate_discounted_plans(
        table_capacity, price_plans, lookback
    ).select(
        "plan_name",
        "side",
        "reserved_units",
        "unit_hour",
        (F.col("unit_hour") * (1 - F.col("reserved_discount_pct") / 100)).alias(
            "discounted"
        ),
        coalesce_zero(
            F.try_divide(reserved * lookback.hours - total_covered, total_covered)
        ).alias("unused_per_covered"),
    )
    covered_per_hour = F.transform(
        "hours", lambda hour: hour.capacity * F.least(reserved / hour.fleet, F.lit(1.0))
    )
    used_cost = covered * F.col("discounted") + (F.col("unit_hours") - covered) * F.col(
        "unit_hour"
    )
    return (
        broadcast_or_salted_join(
            provisioned_tables, checkpoint(reservations), "side", "base_table_name"
        )
        .withColumn("covered_unit_hours", array_sum(covered_per_hour))
        .withColumn(
            "unused_cost", covered * F.col("unused_per_covered") * F.col("discounted")
        )
        .withColumn("charged_cost", used_cost + F.col("unused_cost"))
        .select(
            "plan_name",
            "side",
            "base_table_name",
            "unit_hours",
            covered,
            "unused_cost",
            "charged_cost",
        )
    )
