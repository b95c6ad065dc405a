"""Aggregation of raw samples into minute and hour buckets.

Nearly every job starts here, and this step removes the skew caused by hot resources: the aggregates
combine on the map side and shuffle on resource *and* time, leaving at most one row per resource
per minute, regardless of the number of samples.

The *wide* format holds both sides (read and write) of a resource in one row, which halves the
shuffled rows. The *long* format has one row per side and is used in reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.config import Lookback
from loadledger.functions.clock import HOUR, MINUTE, floor_time, in_lookback
from loadledger.functions.metrics import (
    CONSUMED,
    PROVISIONED,
    SIDES,
    MetricFamily,
    in_families,
    is_valid_sample,
    side_of_metric,
    unit_for_metrics,
)
from loadledger.functions.names import belongs_to_table
from loadledger.operators.partitioning import repartition_by_size

UNIT_COLUMNS = ("read_units", "write_units")
CAPACITY_COLUMNS = ("read_capacity", "write_capacity")


def filter_valid_samples(
    samples: DataFrame, *families: MetricFamily, lookback: Lookback | None = None
) -> DataFrame:
    """Return valid samples, optionally restricted to the given metric families and lookback window."""
    predicate = is_valid_sample()
    if families:
        predicate &= in_families(*families)
    if lookback:
        predicate &= in_lookback("ts", lookback)
    return samples.filter(predicate)


def filter_by_table(df: DataFrame, table_name: str | None) -> DataFrame:
    """Return the rows for one table and its indexes, or all rows if ``table_name`` is empty or None."""
    return df.filter(belongs_to_table(table_name)) if table_name else df


def unit_sums() -> list[Column]:
    """Return sum expressions for ``read_units`` and ``write_units``; null for a side without samples."""
    return [
        F.sum(unit_for_metrics(metric)).alias(column)
        for metric, column in zip(CONSUMED, UNIT_COLUMNS)
    ]


def capacity_means() -> list[Column]:
    """Return mean expressions for ``read_capacity`` and ``write_capacity``; null for a side without samples."""
    return [
        F.avg(unit_for_metrics(metric)).alias(column)
        for metric, column in zip(PROVISIONED, CAPACITY_COLUMNS)
    ]


def unpivot_sides(df: DataFrame, *measures: str) -> DataFrame:
    """Unpivot ``read_x`` and ``write_x`` into a single column ``x``, with one row per ``side``."""
    side_columns = {f"{side}_{measure}" for side in SIDES for measure in measures}
    side_structs = (
        f"struct({side!r} AS side, {', '.join(f'{side}_{measure} AS {measure}' for measure in measures)})"
        for side in SIDES
    )
    id_columns = (column for column in df.columns if column not in side_columns)
    return df.selectExpr(*id_columns, f"inline(array({', '.join(side_structs)}))")


def aggregate_wide_loads(
    samples: DataFrame,
    bucket_seconds: int = MINUTE,
    lookback: Lookback | None = None,
    by: Column | str = "name",
) -> DataFrame:
    """Sum ``read_units`` and ``write_units`` per resource (or other key) and time bucket ``ts``."""
    consumed = filter_valid_samples(samples, CONSUMED, lookback=lookback)
    return consumed.groupBy(by, floor_time("ts", bucket_seconds).alias("ts")).agg(
        *unit_sums()
    )


def unpivot_loads(wide_loads: DataFrame) -> DataFrame:
    """Unpivot wide loads into ``side`` and ``units``, dropping sides without samples."""
    return unpivot_sides(wide_loads, "units").filter(F.col("units").isNotNull())


def aggregate_side_loads(
    samples: DataFrame,
    bucket_seconds: int = MINUTE,
    lookback: Lookback | None = None,
    by: Column | str = "name",
) -> DataFrame:
    """Sum ``units`` per resource (or other key), ``side`` and time bucket ``ts``, omitting empty buckets."""
    return unpivot_loads(aggregate_wide_loads(samples, bucket_seconds, lookback, by))


def aggregate_series_minutes(
    samples: DataFrame, lookback: Lookback | None = None
) -> DataFrame:
    """Like ``aggregate_side_loads`` by minute, but repartition by resource before unpivoting, for per-series work."""
    return unpivot_loads(
        repartition_by_size(aggregate_wide_loads(samples, MINUTE, lookback), "name")
    )


def aggregate_side_hours(
    samples: DataFrame, *aggregates: Column, lookback: Lookback | None = None
) -> DataFrame:
    """Sum ``units`` and average ``capacity`` per resource, ``side`` and ``hour_start``; null where absent."""
    return (
        filter_valid_samples(samples, CONSUMED, PROVISIONED, lookback=lookback)
        .groupBy("name", side_of_metric(), floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.sum(unit_for_metrics(*CONSUMED)).alias("units"),
            F.avg(unit_for_metrics(*PROVISIONED)).alias("capacity"),
            *aggregates,
        )
    )


def build_dense_curves(
    consumed: DataFrame, keys: Sequence[Column | str], slot: Column, length: int
) -> DataFrame:
    """Build a zero-filled ``curve`` array per key, summing ``unit`` in each ``slot`` from 0 to ``length - 1``."""
    slot_totals = consumed.groupBy(*keys, slot.cast("int").alias("slot")).agg(
        F.sum("unit").alias("units")
    )
    key_names = slot_totals.columns[: len(keys)]
    sparse = slot_totals.groupBy(*key_names).agg(
        F.sort_array(F.collect_list(F.struct("slot", "units"))).alias("used")
    )

    def zero_fill_gap(entry: Column, previous_slot: Column) -> Column:
        gap_length = F.coalesce(entry["slot"], F.lit(length)) - previous_slot - 1
        return F.array_append(F.array_repeat(F.lit(0.0), gap_length), entry["units"])

    # The second array is one element longer, so the last pair adds trailing zeros and a null that is sliced off.
    padded = F.flatten(
        F.zip_with("used", F.array_prepend("used.slot", -1), zero_fill_gap)
    )
    return sparse.select(*key_names, F.slice(padded, 1, length).alias("curve"))


def bucket_usage(points: DataFrame, lookback: Lookback | None = None) -> DataFrame:
    """Aggregate points into wide usage in one pass, summing units per minute and averaging capacity per hour.

    Hourly capacity is stored in the row for the first minute of the hour.
    """
    return (
        filter_valid_samples(points, CONSUMED, PROVISIONED, lookback=lookback)
        .withColumn("period", F.when(CONSUMED.matches(), MINUTE).otherwise(HOUR))
        .groupBy("name", floor_time("ts", "period").alias("ts"))
        .agg(*unit_sums(), *capacity_means())
    )


def filter_discovered(usage: DataFrame, discovered: DataFrame) -> DataFrame:
    """Filter wide usage to discovered resources and null out metric families that are ineligible in the catalog."""
    return usage.join(discovered, "name").selectExpr(
        "name",
        "ts",
        *(f"if(consumed, {column}, NULL) AS {column}" for column in UNIT_COLUMNS),
        *(
            f"if(provisioned, {column}, NULL) AS {column}"
            for column in CAPACITY_COLUMNS
        ),
    )


def fill_missing_usage(usage: DataFrame, fallback: DataFrame) -> DataFrame:
    """Fill missing rows and values in wide ``usage`` from ``fallback``, preferring ``usage`` where they overlap."""
    values = (
        F.coalesce(f"usage.{name}", f"reserve.{name}").alias(name)
        for name in UNIT_COLUMNS + CAPACITY_COLUMNS
    )
    return (
        usage.alias("usage")
        .join(fallback.alias("reserve"), ["name", "ts"], "full")
        .select("name", "ts", *values)
    )


def unpivot_usage_by_metric(usage: DataFrame) -> DataFrame:
    """Unpivot wide usage into ``metric_name``, ``ts``, ``name`` and ``unit``, dropping null values."""
    values = [
        F.col(column).alias(metric)
        for column, metric in zip(
            UNIT_COLUMNS + CAPACITY_COLUMNS, CONSUMED + PROVISIONED
        )
    ]
    return (
        usage.unpivot(["name", "ts"], values, "metric_name", "unit")
        .filter(F.col("unit").isNotNull())
        .select("metric_name", "ts", "name", "unit")
    )
