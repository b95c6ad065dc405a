"""Table catalog change log processing: current state, billing mode history and billed costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.config import RateCard
from loadledger.functions.clock import HOUR, bucket_number, floor_time
from loadledger.functions.modes import ONDEMAND_MODE, mode_or_ondemand, throughput_mode
from loadledger.functions.names import base_table
from loadledger.functions.numbers import coalesce_zero, total
from loadledger.functions.pricing import ondemand_cost, provisioned_cost
from loadledger.operators.sequences import collapse_runs
from loadledger.operators.settings import index_names, get_table_modes
from loadledger.operators.usage import aggregate_side_hours
from loadledger.sources.workspace import checkpoint

DELETED = "Deleted"
_DESCRIPTION_COLUMNS = ("billing_mode_summary", "global_secondary_indexes")


def _is_delete() -> Column:
    return F.col("change_type") == "DELETE"


def _to_catalog_entries(
    changes: DataFrame, is_listed: bool, num_buckets: int
) -> DataFrame:
    return changes.select(
        "table_name",
        F.pmod(F.xxhash64("table_name"), F.lit(num_buckets)).alias("bucket"),
        F.lit(is_listed).alias("listed"),
        F.struct(
            "changed_at",
            "change_id",
            _is_delete().alias("deleted"),
            *_DESCRIPTION_COLUMNS,
        ).alias("version"),
    )


def changes_to_entries(catalog_changes: DataFrame, num_buckets: int) -> DataFrame:
    """Convert changes to entries of the stored catalog, which is partitioned by a hash ``bucket`` of the table name."""
    return _to_catalog_entries(catalog_changes, False, num_buckets)


def listings_to_entries(table_catalog: DataFrame, num_buckets: int) -> DataFrame:
    """Convert listed tables to catalog entries. They have no change timestamp, so any change takes precedence."""
    baseline_changes = table_catalog.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("long"),
            "change_type": F.lit(""),
        }
    )
    return _to_catalog_entries(baseline_changes, True, num_buckets)


def merge_entries(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Upsert entries, keeping each table's latest version. Deletes stay as tombstones so older changes can't undo them."""
    return (
        stored.unionByName(load)
        .groupBy("table_name", "bucket")
        .agg(F.bool_or("listed").alias("listed"), F.max("version").alias("version"))
    )


def get_active_tables(entries: DataFrame) -> DataFrame:
    """Return the stored catalog's non-deleted tables with their merge ``outcome``: untouched, replaced or inserted."""
    outcome = (
        F.when(F.col("change_id").isNull(), "untouched")
        .when(F.col("listed"), "replaced")
        .otherwise("inserted")
    )
    return (
        entries.select("table_name", "listed", "version.*")
        .filter(~F.col("deleted"))
        .select(
            "table_name",
            throughput_mode(),
            F.size(index_names()).cast("long").alias("index_count"),
            F.col("change_id").alias("last_change_id"),
            outcome.alias("outcome"),
        )
    )


def build_mode_periods(catalog_changes: DataFrame) -> DataFrame:
    """Build the validity periods of each table's billing modes, with the reason each period ended."""
    state = F.when(_is_delete(), DELETED).otherwise(throughput_mode())
    states = catalog_changes.groupBy("table_name", "changed_at").agg(
        F.max_by(state, "change_id").alias("state")
    )
    ended_by = F.when(F.col("next_state") == DELETED, "delete").when(
        F.col("next_state").isNotNull(), "switch"
    )
    return (
        collapse_runs(states, ["table_name"], "changed_at", "state")
        .filter(F.col("state") != DELETED)
        .select(
            "table_name",
            F.col("state").alias("throughput_mode"),
            F.col("run_start").alias("valid_from"),
            F.col("next_start").alias("valid_to"),
            F.col("run_length").alias("change_count"),
            ended_by.alias("ended_by"),
        )
    )


def compute_hourly_table_costs(samples: DataFrame, rates: RateCard) -> DataFrame:
    """Compute each table's on-demand request cost and provisioned capacity cost for every hour with a sample."""
    return (
        aggregate_side_hours(samples)
        .groupBy(base_table(), "hour_start")
        .agg(
            total(ondemand_cost(F.col("units"), rates)).alias("requests_cost"),
            total(provisioned_cost(F.col("capacity"), rates)).alias("capacity_cost"),
        )
    )


def compute_billed_hours(
    samples: DataFrame,
    catalog_changes: DataFrame,
    table_catalog: DataFrame,
    rates: RateCard,
) -> DataFrame:
    """Compute each table's hourly cost under the ``throughput_mode`` in effect at the end of the hour.

    Usage and changes are both aggregated to one row per table and hour, and the mode is forward-filled
    over their union. This avoids joining each hour against all of a table's changes.
    """
    hourly_costs = compute_hourly_table_costs(samples, rates)
    mode_changes = (
        catalog_changes.filter(~_is_delete())
        .groupBy(
            F.col("table_name").alias("base_table_name"),
            floor_time("changed_at", HOUR).alias("hour_start"),
        )
        .agg(
            F.max_by(throughput_mode(), F.struct("changed_at", "change_id")).alias(
                "logged_mode"
            )
        )
    )
    table_window = Window.partitionBy("base_table_name").orderBy("hour_start")
    is_ondemand = F.col("throughput_mode") == ONDEMAND_MODE
    return (
        hourly_costs.unionByName(mode_changes, allowMissingColumns=True)
        .withColumn(
            "logged_mode", F.last("logged_mode", ignorenulls=True).over(table_window)
        )
        .filter(F.col("requests_cost").isNotNull())
        .join(get_table_modes(table_catalog), "base_table_name", "left")
        .withColumn(
            "throughput_mode", mode_or_ondemand("logged_mode", "throughput_mode")
        )
        .withColumn(
            "cost",
            F.when(is_ondemand, F.col("requests_cost")).otherwise(
                F.col("capacity_cost")
            ),
        )
    )


def aggregate_bill_by_mode(billed_hours: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_billed_hours`` by table and billing mode."""
    return billed_hours.groupBy("base_table_name", "throughput_mode").agg(
        F.count("*").alias("billed_hours"),
        F.sum("cost").alias("billed_cost"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
    )


def _aggregate_period_costs(hourly_costs: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate hourly costs by the period in effect at the end of each hour. Periods with no such hour are omitted."""
    period_starts = periods.groupBy(
        "base_table_name", floor_time("valid_from", HOUR).alias("hour_start")
    ).agg(
        F.max(
            F.struct("valid_from", floor_time("valid_to", HOUR).alias("until"))
        ).alias("period")
    )
    table_window = Window.partitionBy("base_table_name").orderBy("hour_start")
    return (
        hourly_costs.unionByName(period_starts, allowMissingColumns=True)
        .withColumn("period", F.last("period", ignorenulls=True).over(table_window))
        .filter(
            "requests_cost is not null and (period.until is null or hour_start < period.until)"
        )
        .groupBy("base_table_name", "period.valid_from")
        .agg(
            F.max("hour_start").alias("last_hour"),
            F.sum("requests_cost").alias("requests_cost"),
            F.sum("capacity_cost").alias("capacity_cost"),
            F.avg("capacity_cost").alias("hourly_capacity_cost"),
        )
    )


def evaluate_mode_switches(hourly_costs: DataFrame, periods: DataFrame) -> DataFrame:
    """Compare the cost billed after each switch found by ``build_mode_periods`` with the cost of not switching.

    ``elapsed_hours`` runs from the switch to the new period's last sample. The cost of staying on demand is
    that of the actual requests. The cost of staying provisioned is the previous period's mean hourly
    cost times the elapsed hours, which is unknown if that period has no samples.
    """
    join_keys = ["base_table_name", "valid_from"]
    periods = checkpoint(periods.withColumnRenamed("table_name", "base_table_name"))
    period_costs = checkpoint(
        periods.join(_aggregate_period_costs(hourly_costs, periods), join_keys, "left")
    )
    previous_periods = period_costs.filter(F.col("ended_by") == "switch").select(
        "base_table_name",
        F.col("valid_to").alias("valid_from"),
        F.col("hourly_capacity_cost").alias("earlier_cost"),
    )
    to_ondemand = F.col("throughput_mode") == ONDEMAND_MODE
    elapsed = coalesce_zero(
        bucket_number("last_hour", HOUR) - bucket_number("valid_from", HOUR) + 1
    )
    billed_cost = coalesce_zero(
        F.when(to_ondemand, F.col("requests_cost")).otherwise(F.col("capacity_cost"))
    )
    baseline_cost = F.when(
        to_ondemand & (elapsed > 0), F.col("earlier_cost") * elapsed
    ).otherwise(coalesce_zero("requests_cost"))
    return period_costs.join(previous_periods, join_keys).select(
        "base_table_name",
        F.col("valid_from").alias("switched_at"),
        F.col("throughput_mode").alias("new_mode"),
        elapsed.alias("elapsed_hours"),
        billed_cost.alias("billed_cost"),
        baseline_cost.alias("cost_if_unchanged"),
        (baseline_cost - billed_cost).alias("saving"),
    )
