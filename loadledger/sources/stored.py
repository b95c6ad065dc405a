"""Partitioned Parquet tables that jobs update incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from loadledger.sources.folders import exists


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with an explicit schema, updated at the partition level.

    Writes use Spark's dynamic partition overwrite: tasks write to a staging directory and partitions
    are swapped only after all tasks succeed, so losing an executor never corrupts the table.
    Files are sorted by ``sort_by`` so that filters on those columns can skip most pages.
    Disabling ``rebalance`` skips the shuffle before writing, which suits data that has just been shuffled.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    rebalance: bool = True

    @classmethod
    def like(cls, df: DataFrame, path: str, *partition_by: str) -> ParquetTable:
        """Define a table at ``path`` with the same schema as ``df``."""
        return cls(df.sparkSession, path, df.schema, partition_by)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has not been written yet."""
        if not exists(self.spark, self.path):
            return self.empty()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def read_touched(self, incoming_df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in ``incoming_df``. All other partitions are pruned."""
        if not exists(self.spark, self.path):
            return self.empty()
        (partition_col,) = self.partition_by
        # Collect dates as epoch days, since Python cannot represent dates beyond the year 9999.
        partition_expr = (
            F.unix_date(partition_col)
            if self.schema[partition_col].dataType == DateType()
            else F.col(partition_col)
        )
        return self.read().filter(
            partition_expr.isin(
                [
                    row[0]
                    for row in incoming_df.select(partition_expr).distinct().collect()
                ]
            )
        )

    def has_partition(self, value: object) -> bool:
        return exists(self.spark, self._partition_path(value))

    def read_partition(self, value: object) -> DataFrame:
        """Read one partition without listing the others, or return an empty DataFrame if it doesn't exist."""
        path = self._partition_path(value)
        if not exists(self.spark, path):
            return self.empty()
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(path)
        )

    def write_partition(self, value: object, df: DataFrame) -> None:
        """Write the partition for a date or numeric ``value``, overwriting any previous attempt."""
        df.drop(*self.partition_by).write.mode("overwrite").parquet(
            self._partition_path(value)
        )

    def overwrite(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions present in ``incoming_df`` with ``merge_fn(existing rows, incoming_df)``."""
        self.replace_partitions(merge_fn(self.read_touched(incoming_df), incoming_df))

    def empty(self) -> DataFrame:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_cols).limit(0)

    def _partition_path(self, value: object) -> str:
        (partition_col,) = self.partition_by
        return f"{self.path}/{partition_col}={value}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = df.select(*self.schema.names)
        if self.rebalance:
            # Rebalancing produces one file per small partition and splits large partitions across tasks.
            output_df = output_df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        return output_df.write.partitionBy(*self.partition_by)


def overwrite_table(
    df: DataFrame, path: str, *partition_by: str, rebalance: bool = True
) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``df`` and read it back."""
    table = replace(ParquetTable.like(df, path, *partition_by), rebalance=rebalance)
    table.overwrite(df)
    return table.read()
