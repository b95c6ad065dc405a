"""Compare results, ignoring row order and floating-point differences caused by summation order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadledger.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = {
        f.name: pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    columns_floats_last = sorted(
        types, key=lambda name: pa.types.is_floating(types[name])
    )
    sort_keys = [
        (name, "ascending")
        for name in columns_floats_last
        if not pa.types.is_nested(types[name])
    ]
    return table.cast(pa.schema(types)).sort_by(sort_keys)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match; doubles may differ by the relative ``tolerance``."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance / 1e3,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = (
                [True]
                if actual_col.equals(expected_col)
                else [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not np.all(matches):
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{field.name} differs in {np.count_nonzero(~np.array(matches))} rows, first in\n"
                f"{actual.slice(first_mismatch, 1).to_pylist()}\nexpected\n{expected.slice(first_mismatch, 1).to_pylist()}"
            )
