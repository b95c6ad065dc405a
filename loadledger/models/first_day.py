"""What a resource's first day of traffic says about the advice that it will get."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.config import Analysis
from loadledger.functions.clock import DAY, HOUR, floor_time
from loadledger.functions.metrics import PROVISIONED, SIDES, select_by_side, per_second
from loadledger.functions.numbers import total
from loadledger.functions.pricing import ondemand_cost, provisioned_cost
from loadledger.operators.ranking import with_global_rank
from loadledger.operators.timeline import explode_timelines
from loadledger.operators.usage import unpivot_loads, unpivot_sides

FEATURES = (
    "has_load",
    "peak_cost_ratio",
    "mean_cost_ratio",
    "log_hours",
    "log_minutes",
    "log_pairs",
    "log_units",
)
_MEASURES = ("hours", "minutes", "units", "peak_unit_hours", "mean_unit_hours")


def _first_day_usage(timelines: DataFrame) -> DataFrame:
    """Wide usage of the 24 hours that begin with each resource's first consumed minute."""
    consumed = F.filter(
        "timeline",
        lambda minute: F.coalesce(minute.read_units, minute.write_units).isNotNull(),
    )
    # As a generator's output the first second is computed once, and not again for every minute.
    dated = timelines.withColumn(
        "first_second", F.explode(F.array(F.array_min(consumed["second"])))
    )
    early = F.filter(
        "timeline", lambda minute: minute["second"] < F.col("first_second") + DAY
    )
    return explode_timelines(dated.withColumn("timeline", early))


def first_day_features(timelines: DataFrame, analysis: Analysis) -> DataFrame:
    """``FEATURES`` for both sides of each resource, from its first day of consumption alone."""
    policy, rates = analysis.policy, analysis.rates

    def held_for(units: Column) -> Column:
        needed = (
            per_second(units)
            * 100
            / select_by_side(policy.read_utilization, policy.write_utilization)
        )
        return F.greatest(needed, select_by_side(policy.read_min, policy.write_min))

    hours = (
        unpivot_loads(_first_day_usage(timelines))
        .groupBy("name", "side", floor_time("ts", HOUR))
        .agg(
            F.lit(1).alias("hours"),
            F.count("*").alias("minutes"),
            F.sum("units").alias("units"),
            held_for(F.max("units")).alias("peak_unit_hours"),
            held_for(F.avg("units")).alias("mean_unit_hours"),
        )
    )
    sums = (
        total(F.when(F.col("side") == side, F.col(measure))).alias(f"{side}_{measure}")
        for side in SIDES
        for measure in _MEASURES
    )
    resources = (
        hours.groupBy("name")
        .agg(*sums)
        .withColumn("pairs", F.least("read_minutes", "write_minutes"))
    )

    def cost_ratio(unit_hours: str) -> Column:
        """The logarithm of request cost over capacity cost, bounded so that extremes don't steer the fit."""
        requests = ondemand_cost(F.col("units"), rates)
        capacity = provisioned_cost(F.col(unit_hours), rates)
        return F.greatest(
            F.least(F.log((requests + 1e-12) / (capacity + 1e-12)), F.lit(4.0)),
            F.lit(-4.0),
        )

    return unpivot_sides(resources, *_MEASURES).select(
        F.col("name").alias("index_name"),
        PROVISIONED.of_side(),
        (F.col("minutes") > 0).cast("double").alias("has_load"),
        cost_ratio("peak_unit_hours").alias("peak_cost_ratio"),
        cost_ratio("mean_unit_hours").alias("mean_cost_ratio"),
        *(
            F.log1p(measure).alias(f"log_{measure}")
            for measure in ("hours", "minutes", "pairs", "units")
        ),
    )


def with_folds(rows: DataFrame, folds: int) -> DataFrame:
    """Deal tables out to folds in hash order, so that folds are even and no table is in two."""
    tables = (
        rows.select("base_table_name")
        .distinct()
        .withColumn("draw", F.xxhash64("base_table_name"))
    )
    dealt = with_global_rank(tables, ["draw", "base_table_name"])
    return rows.join(
        dealt.select("base_table_name", ((F.col("rank") - 1) % folds).alias("fold")),
        "base_table_name",
    )
