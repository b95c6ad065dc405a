"""Hourly costs under three billing scenarios: current provisioned, backtested provisioned and on-demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.config import RateCard, ScalingPolicy
from loadledger.functions.clock import HOUR, floor_time
from loadledger.functions.metrics import PROVISIONED, select_by_side, side_of_metric
from loadledger.functions.modes import COSTS
from loadledger.functions.names import base_table
from loadledger.functions.numbers import total
from loadledger.functions.pricing import ondemand_cost, provisioned_cost
from loadledger.operators.usage import unpivot_sides


def aggregate_hourly_usage(estimates: DataFrame) -> DataFrame:
    """Aggregate backtested minutes per resource, side and hour.

    Capacity is averaged over the minutes present, so a single minute can determine the whole hour's capacity.
    """
    return estimates.groupBy(
        "name", side_of_metric(), floor_time("ts", HOUR).alias("ts")
    ).agg(
        F.sum("unit").alias("ondemand_unit"),
        F.avg("estunit").alias("est_provisioned_unit"),
    )


def get_hourly_capacity(usage: DataFrame) -> DataFrame:
    """Return observed capacity as ``provisioned_unit`` for each resource, side and hour that has a reading."""
    readings = unpivot_sides(usage, "capacity").filter(F.col("capacity").isNotNull())
    return readings.select(
        "name", "side", "ts", F.col("capacity").alias("provisioned_unit")
    )


def attach_provisioned(hourly_usage: DataFrame, usage: DataFrame) -> DataFrame:
    """Left join observed capacity onto hourly usage. Hours without usage are not added."""
    return hourly_usage.join(get_hourly_capacity(usage), ["name", "side", "ts"], "left")


def price_hours(hourly_usage: DataFrame, rates: RateCard) -> DataFrame:
    """Add the three cost columns to backtested hours. The current cost is null without a capacity reading."""
    return hourly_usage.withColumns(
        {
            "est_provisioned_cost": provisioned_cost(
                F.col("est_provisioned_unit"), rates
            ),
            "current_provisioned_cost": provisioned_cost(
                F.col("provisioned_unit"), rates
            ),
            "ondemand_cost": ondemand_cost(F.col("ondemand_unit"), rates),
        }
    )


def cost_totals() -> list[Column]:
    """Return aggregate expressions that sum each of the three cost columns."""
    return [total(cost).alias(cost) for cost in COSTS]


def policy_columns(policy: ScalingPolicy) -> dict[str, Column]:
    """Return the policy settings for each row's ``side``, cast to long unless that would truncate a value."""

    def build_setting_column(*values: float) -> Column:
        return select_by_side(*values).cast(
            "long" if all(value == int(value) for value in values) else "double"
        )

    return {
        "min_capacity": build_setting_column(policy.read_min, policy.write_min),
        "target_utilization": build_setting_column(
            policy.read_utilization, policy.write_utilization
        ),
    }


def build_ledger_report(hourly_costs: DataFrame, policy: ScalingPolicy) -> DataFrame:
    """Project hourly costs onto the cost ledger schema.

    A capacity of exactly 0 means that the table had switched to on-demand, so the hour's current
    cost is its on-demand cost. The current cost is null for hours without a capacity reading.
    """
    capacity_cost = F.col("current_provisioned_cost")
    return hourly_costs.select(
        F.col("name").alias("index_name"),
        "ts",
        PROVISIONED.of_side(),
        "est_provisioned_unit",
        "provisioned_unit",
        "ondemand_unit",
        "current_provisioned_cost",
        "est_provisioned_cost",
        "ondemand_cost",
        F.when(capacity_cost == 0, F.col("ondemand_cost"))
        .otherwise(capacity_cost)
        .alias("current_cost"),
        *(value.alias(column) for column, value in policy_columns(policy).items()),
        base_table(),
    )
