"""Jobs that plan capacity, reservations and billing mode switches."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.config import DEFAULTS, Analysis, RateCard
from loadledger.functions.metrics import PROVISIONED
from loadledger.operators.joint_plan import Offer, build_joint_plan
from loadledger.operators.mode_schedule import schedule_modes
from loadledger.operators.sizing import (
    allocate_reservation_costs,
    plan_reservations,
    schedule_capacity,
    size_fixed_capacity,
)
from loadledger.plans.fleet import Fleet
from loadledger.sources.workspace import checkpoint


def fixed_capacity_sizing(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Size a fixed capacity per series to cover 99 percent of minutes, and compare its cost with on-demand."""
    return size_fixed_capacity(Fleet(spark, data_dir, analysis).samples(), analysis)


def scheduled_capacity_plan(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Plan capacity per series and hour of day, with its cost and under-provisioned minutes."""
    return schedule_capacity(Fleet(spark, data_dir, analysis).samples(), analysis)


def reserved_capacity_plan(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Compute how much of the fleet's provisioned capacity is worth reserving under each price plan."""
    fleet = Fleet(spark, data_dir, analysis)
    return plan_reservations(
        fleet.usage(PROVISIONED.matches()),
        fleet.table("price_plans"),
        analysis.lookback,
    )


def reservation_chargeback(
    spark: SparkSession, data_dir: str, analysis: Analysis = DEFAULTS
) -> DataFrame:
    """Allocate each reservation plan's provisioned cost to tables, including discounts and unused reservations."""
    fleet = Fleet(spark, data_dir, analysis)
    return allocate_reservation_costs(
        fleet.usage(PROVISIONED.matches()),
        fleet.table("price_plans"),
        analysis.lookback,
    )


def optimal_mode_schedule(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    wait_hours: int = 24,
) -> DataFrame:
    """Find each table's cheapest hourly billing mode schedule, with a ``wait_hours`` cooldown between switches."""
    return schedule_modes(
        Fleet(spark, data_dir, analysis).priced_hours(), analysis.lookback, wait_hours
    )


def joint_fleet_plan(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    plan_name: str | None = None,
    budget: float = 0.005,
) -> DataFrame:
    """Jointly choose billing modes, scaling policies and reservations to reduce cost.

    ``budget`` is the maximum fraction of active minutes that may be throttled. One plan is built per
    price plan, or only for ``plan_name`` if given. If there are no price plans, ``analysis.rates`` is used.
    """
    fleet = Fleet(spark, data_dir, analysis)
    price_plans = fleet.table("price_plans")
    if (
        plan_name is not None
        and (
            price_plans := price_plans.filter(F.col("plan_name") == plan_name)
        ).isEmpty()
    ):
        raise ValueError(f"there is no price list called {plan_name!r}")
    discount = F.when(
        F.col("reserved_discount_pct").between(1, 99), F.col("reserved_discount_pct")
    ).otherwise(0)
    plan_rows = price_plans.select(
        "plan_name", discount, *(field.name for field in fields(RateCard))
    ).toLocalIterator()
    offers = [
        Offer(name, RateCard(*prices), discount_pct)
        for name, discount_pct, *prices in plan_rows
    ]
    return build_joint_plan(
        fleet.timelines(), checkpoint(fleet.settings()), offers, analysis, budget
    )
