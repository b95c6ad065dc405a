"""Billing and autoscaling settings of tables and indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.functions import names
from loadledger.functions.modes import ONDEMAND_MODE, PROVISIONED_MODE, throughput_mode
from loadledger.functions.numbers import coalesce_zero
from loadledger.operators.joins import join_totals

TARGET_KEY = ["resource_id", "scalable_dimension"]

# Values of the autoscaling_enabled column.
AUTOSCALED = "True"
NOT_AUTOSCALED = "False"
POLICY_MISSING = "policy_missing"


def index_names() -> Column:
    """Return a table's distinct index names, or an empty array (never null) if it has none."""
    distinct_names = F.array_distinct(
        F.array_compact("global_secondary_indexes.index_name")
    )
    return F.coalesce(distinct_names, F.array().cast("array<string>"))


def filter_table_catalog(table_catalog: DataFrame, table_name: str | None) -> DataFrame:
    """Filter the catalog to ``table_name``, or return all tables if the name is empty or None."""
    return (
        table_catalog.filter(F.col("table_name") == table_name)
        if table_name
        else table_catalog
    )


def get_table_modes(table_catalog: DataFrame) -> DataFrame:
    """Return the ``base_table_name`` and ``throughput_mode`` of every table."""
    return table_catalog.select(
        F.col("table_name").alias("base_table_name"), throughput_mode()
    )


def explode_resources(table_catalog: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per table and one per index. Indexes inherit their table's throughput mode."""
    table, index = F.col("table_name"), F.col("index")
    table_and_indexes = F.array_prepend(index_names(), F.lit(None).cast("string"))
    return table_catalog.withColumn("index", F.explode(table_and_indexes)).select(
        table.alias("base_table_name"),
        names.resource_name(table, index).alias("index_name"),
        names.resource_id(table, index).alias("resource_id"),
        throughput_mode(),
        *passthrough_cols,
    )


def get_first_policies(scaling_policies: DataFrame) -> DataFrame:
    """Return each target's first policy (the only one in effect) and whether any of its policies has a target value."""
    target_values = F.col("policies.target_tracking.target_value")
    return scaling_policies.select(
        *TARGET_KEY,
        coalesce_zero(F.array_size(target_values)).cast("long").alias("policy_count"),
        F.get(target_values, 0).alias("target_utilization"),
        F.coalesce(F.exists(target_values, F.isnotnull), F.lit(False)).alias(
            "has_usable_policy"
        ),
    ).distinct()


def attach_policies(
    scaling_targets: DataFrame, scaling_policies: DataFrame
) -> DataFrame:
    """Deduplicate scaling targets, left join each to its first policy and add the ``autoscaling_enabled`` flag."""
    has_target_utilization = F.col("target_utilization").isNotNull()
    return (
        scaling_targets.distinct()
        .join(get_first_policies(scaling_policies), TARGET_KEY, "left")
        .select(
            *TARGET_KEY,
            "min_capacity",
            "max_capacity",
            coalesce_zero("policy_count").alias("policy_count"),
            "target_utilization",
            F.when(has_target_utilization, AUTOSCALED)
            .otherwise(POLICY_MISSING)
            .alias("autoscaling_enabled"),
        )
    )


def attach_targets(resources: DataFrame, targets: DataFrame) -> DataFrame:
    """Left join provisioned resources to their scaling targets, keeping a single row for every other resource.

    On-demand resources ignore stale targets from when they were provisioned, and have a null ``autoscaling_enabled``.
    """
    is_provisioned = F.col("throughput_mode") == PROVISIONED_MODE
    join_condition = (F.col("resource_id") == F.col("target_id")) & is_provisioned
    return (
        resources.join(
            targets.withColumnRenamed("resource_id", "target_id"),
            join_condition,
            "left",
        )
        .withColumn(
            "autoscaling_enabled",
            F.coalesce("autoscaling_enabled", F.when(is_provisioned, NOT_AUTOSCALED)),
        )
        .drop("target_id")
    )


def flatten_settings(
    table_catalog: DataFrame,
    scaling_targets: DataFrame,
    scaling_policies: DataFrame,
    service: str,
) -> DataFrame:
    """Return the settings of every table and index. Bounds and metric are null unless autoscaling is active."""
    settings = attach_targets(
        explode_resources(table_catalog),
        attach_policies(scaling_targets, scaling_policies),
    )
    is_autoscaled = F.col("autoscaling_enabled") == AUTOSCALED
    return settings.select(
        "base_table_name",
        "index_name",
        F.when(is_autoscaled, names.metric_from_dimension(service)).alias(
            "metric_name"
        ),
        F.when(is_autoscaled, F.col("min_capacity")).alias("min_capacity"),
        F.when(is_autoscaled, F.col("max_capacity")).alias("max_capacity"),
        "target_utilization",
        "autoscaling_enabled",
        "throughput_mode",
    )


def audit_scaling_config(
    table_catalog: DataFrame, scaling_targets: DataFrame, scaling_policies: DataFrame
) -> DataFrame:
    """Check scaling targets and policies for misconfigurations, returning one row per finding."""
    scales_reads = F.col("scalable_dimension").endswith(names.READ_DIMENSION)
    scales_writes = F.col("scalable_dimension").endswith(names.WRITE_DIMENSION)
    side_coverage = scaling_targets.groupBy("resource_id").agg(
        (F.bool_or(scales_reads) & F.bool_or(scales_writes)).alias("scales_both_sides")
    )
    resource_modes = (
        explode_resources(table_catalog)
        .groupBy("resource_id")
        .agg(F.bool_or(F.col("throughput_mode") == ONDEMAND_MODE).alias("on_demand"))
    )
    targets_and_policies = (
        join_totals(
            scaling_targets.distinct(),
            side_coverage.join(resource_modes, "resource_id", "left"),
            "resource_id",
        )
        .withColumn("is_target", F.lit(True))
        .join(get_first_policies(scaling_policies), TARGET_KEY, "full")
    )

    min_capacity = F.col("min_capacity")
    max_capacity = F.col("max_capacity")
    has_usable_policy = F.col("has_usable_policy").eqNullSafe(True)
    checks = {
        "orphan_target": F.col("on_demand").isNull(),
        "target_on_ondemand": F.col("on_demand"),
        "policy_missing": ~has_usable_policy,
        "policy_shadowed": has_usable_policy & F.col("target_utilization").isNull(),
        "bad_bounds": min_capacity.isNull()
        | max_capacity.isNull()
        | (min_capacity > max_capacity),
        "pinned": min_capacity == max_capacity,
        "one_sided": (scales_reads | scales_writes) & ~F.col("scales_both_sides"),
    }
    target_findings = F.array_compact(
        F.array(*(F.when(condition, finding) for finding, condition in checks.items()))
    )
    findings = F.when(F.col("is_target"), target_findings).otherwise(
        F.array(F.lit("orphan_policy"))
    )
    return targets_and_policies.select(
        *TARGET_KEY, F.explode(findings).alias("finding")
    )
