"""Global ranking without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.functions.numbers import nearly_equal, coalesce_zero, total
from loadledger.operators.joins import create_literal_df
from loadledger.sources.workspace import checkpoint


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], weight_column: str | None = None
) -> DataFrame:
    """Add a 1-based global ``rank`` by ``order_by``, which must be deterministic and have no ties.

    If ``weight_column`` is given, also add its sum over preceding rows (``weight_before``) and over
    all rows (``total_weight``). Rows are range-partitioned and ranked within each partition, and only one
    subtotal per partition is collected. The checkpoint fixes the range boundaries, which Spark picks by sampling.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    weight = F.col(weight_column).cast("double") if weight_column else F.lit(0.0)
    offsets, row_count, total_weight = [], 0, 0.0
    for range_id, count, subtotal in sorted(
        partitioned.groupBy("range").agg(F.count("*"), total(weight)).collect()
    ):
        offsets.append((range_id, row_count, total_weight))
        row_count = row_count + count
        total_weight = total_weight + subtotal

    range_window = Window.partitionBy("range").orderBy(*order_by)
    new_columns = [
        (F.col("row_offset") + F.row_number().over(range_window)).alias("rank")
    ]
    if weight_column:
        prefix_sum = coalesce_zero(
            F.sum(weight).over(range_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        new_columns += [
            (F.col("weight_offset") + prefix_sum).alias("weight_before"),
            F.lit(total_weight).alias("total_weight"),
        ]
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "range int, row_offset bigint, weight_offset double"
    )
    return partitioned.join(offsets_df, "range").select(*df.columns, *new_columns)


def top_n_with_tolerance(
    df: DataFrame, value_column: str, name_column: str, top_n: int, tolerance: float
) -> DataFrame:
    """Return the ``top_n`` rows by ``value_column`` with their ``rank``, breaking near-ties by ``name_column``.

    Any number of rows may tie at the cutoff, so a second top-N query selects the first of them by
    name. At most ``2 * top_n`` rows reach the final sort.
    """
    df = checkpoint(df)
    top_rows = df.orderBy(F.desc(value_column), name_column).limit(top_n)
    cutoff = F.lit(top_rows.agg(F.min(value_column)).first()[0]).cast("double")
    cutoff_ties = (
        df.filter(nearly_equal(F.col(value_column), cutoff, tolerance))
        .orderBy(name_column)
        .limit(top_n)
    )

    value_window = Window.orderBy(F.desc(value_column), name_column)
    return (
        top_rows.unionByName(cutoff_ties)
        .distinct()
        .withColumn(
            "steps_down",
            ~nearly_equal(
                F.col(value_column), F.lag(value_column).over(value_window), tolerance
            ),
        )
        .withColumn("tie", F.count_if("steps_down").over(value_window))
        .select(
            *df.columns,
            F.row_number()
            .over(Window.orderBy("tie", name_column))
            .cast("long")
            .alias("rank"),
        )
        .filter(F.col("rank") <= top_n)
    )
