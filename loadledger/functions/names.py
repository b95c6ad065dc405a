"""Build and parse the table and index identifiers used in metrics, catalogs and scaling settings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadledger.functions.metrics import select_by_side

SEPARATOR = ":"
TABLE_DIMENSION = "TableName"
READ_DIMENSION = "ReadCapacityUnits"
WRITE_DIMENSION = "WriteCapacityUnits"


def name_from_dimensions(dimensions_col: str) -> Column:
    """Build ``table`` or ``table:index`` from a metric's dimensions in any order; null if none has a value."""
    parts = F.expr(
        f"""array_compact(concat(
            filter({dimensions_col}, one -> one.dim_name <=> {TABLE_DIMENSION!r}).dim_value,
            filter({dimensions_col}, one -> NOT one.dim_name <=> {TABLE_DIMENSION!r}).dim_value))"""
    )
    return F.when(F.size(parts) > 0, F.array_join(F.slice(parts, 1, 2), SEPARATOR))


def base_table(name_col: Column | str = "name") -> Column:
    """Extract the base table name, which is the resource name up to the first separator."""
    return F.substring_index(name_col, SEPARATOR, 1).alias("base_table_name")


def is_index(name_col: str = "name") -> Column:
    return F.col(name_col).contains(SEPARATOR)


def belongs_to_table(table_name: str, name_col: str = "name") -> Column:
    """Check whether the resource is this table or one of its indexes. The prefix filter allows predicate pushdown."""
    return F.col(name_col).startswith(table_name) & (base_table(name_col) == table_name)


def resource_name(table: Column, index: Column) -> Column:
    """Build the resource key used in reports; ``index`` is null for the table itself."""
    return F.concat_ws(SEPARATOR, table, index)


def resource_id(table: Column, index: Column) -> Column:
    """Build the resource key used by the autoscaling service; ``index`` is null for the table itself."""
    return F.concat(F.lit("table/"), F.concat_ws("/index/", table, index))


def resource_id_from_name(name_col: str = "name") -> Column:
    parts = F.split(name_col, SEPARATOR, 2)
    return resource_id(F.get(parts, 0), F.get(parts, 1))


def scalable_dimension_from_name(service: str, name_col: str = "name") -> Column:
    """Build the scalable dimension for the row's resource type and ``side``."""
    prefix = F.when(is_index(name_col), f"{service}:index:").otherwise(
        f"{service}:table:"
    )
    return F.concat(
        prefix, select_by_side(F.lit(READ_DIMENSION), F.lit(WRITE_DIMENSION))
    )


def metric_from_dimension(
    service: str, dimension_col: str = "scalable_dimension"
) -> Column:
    """Map a scalable dimension to its Provisioned metric name; other dimensions pass through unchanged."""
    prefix_pattern = (
        f"{re.escape(service)}:(?:table|index):(?={READ_DIMENSION}|{WRITE_DIMENSION})"
    )
    return F.regexp_replace(dimension_col, prefix_pattern, "Provisioned")
