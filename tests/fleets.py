"""Helpers for writing small fleet datasets in tests. Rows are tuples in the column order of the declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadledger.functions.metrics import CONSUMED, PROVISIONED

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
NAMESPACE = "Cloud/KeyValueDB"

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_DIMENSIONS_TYPE = pa.list_(pa.struct({"dim_name": _TEXT, "dim_value": _TEXT}))
_RESULTS_TYPE = pa.list_(
    pa.struct(
        {"label": _TEXT, "timestamps": pa.list_(_TIME), "units": pa.list_(_DOUBLE)}
    )
)
_POLICIES_TYPE = pa.list_(
    pa.struct(
        {"policy_name": _TEXT, "target_tracking": pa.struct({"target_value": _DOUBLE})}
    )
)
_TARGET_KEY_FIELDS = {"resource_id": _TEXT, "scalable_dimension": _TEXT}
_TABLE_DESCRIPTION_FIELDS = {
    "table_name": _TEXT,
    "billing_mode_summary": pa.struct({"billing_mode": _TEXT}),
    "global_secondary_indexes": pa.list_(pa.struct({"index_name": _TEXT})),
}
_SCENARIO_COLUMNS = (
    "scenario_id",
    "read_utilization",
    "write_utilization",
    "read_min",
    "write_min",
    "lookback_days",
)
_PRICE_COLUMNS = (
    "read_unit_hour",
    "write_unit_hour",
    "read_per_million",
    "write_per_million",
)
_FIELDS_BY_TABLE = {
    "metric_samples": {
        "metric_name": _TEXT,
        "ts": _TIME,
        "name": _TEXT,
        "unit": _DOUBLE,
        "received_at": _TIME,
    },
    "usage_archive": {
        "metric_name": _TEXT,
        "ts": _TIME,
        "name": _TEXT,
        "unit": _DOUBLE,
    },
    "metric_responses": {
        "response_id": _LONG,
        "fetched_at": _TIME,
        "dimensions": _DIMENSIONS_TYPE,
        "metric_data_results": _RESULTS_TYPE,
    },
    "metric_catalog": {
        "metric_namespace": _TEXT,
        "metric_name": _TEXT,
        "dimensions": _DIMENSIONS_TYPE,
    },
    "table_catalog": _TABLE_DESCRIPTION_FIELDS,
    "scaling_targets": {
        **_TARGET_KEY_FIELDS,
        "min_capacity": _LONG,
        "max_capacity": _LONG,
    },
    "scaling_policies": {**_TARGET_KEY_FIELDS, "policies": _POLICIES_TYPE},
    "catalog_changes": {
        "change_id": _LONG,
        "changed_at": _TIME,
        "change_type": _TEXT,
        **_TABLE_DESCRIPTION_FIELDS,
    },
    "export_lines": {"line_id": _LONG, "export_kind": _TEXT, "json_text": _TEXT},
    "policy_scenarios": dict.fromkeys(_SCENARIO_COLUMNS, _LONG),
    "price_plans": {
        "plan_name": _TEXT,
        **dict.fromkeys(_PRICE_COLUMNS, _DOUBLE),
        "reserved_discount_pct": _LONG,
    },
}


def write_fleet(data_dir: Path, **tables: Iterable[tuple]) -> str:
    assert tables.keys() <= _FIELDS_BY_TABLE.keys()
    for table, columns in _FIELDS_BY_TABLE.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(table, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at ``offset`` from the start of the default lookback window."""
    return START + timedelta(**offset)


def sample(
    metric: str | None,
    ts: datetime,
    name: str | None,
    unit: float | None,
    delay_seconds: float = 5,
) -> tuple:
    return metric, ts, name, unit, ts + timedelta(seconds=delay_seconds)


def make_minute_samples(
    name: str,
    read_rates: Iterable[float],
    write_rates: Iterable[float],
    start: datetime = START,
) -> list[tuple]:
    """Build per-minute read and write samples from rates in units per second."""
    return [
        sample(metric, start + timedelta(minutes=minute), name, rate * 60.0)
        for metric, rates in zip(CONSUMED, (read_rates, write_rates))
        for minute, rate in enumerate(rates)
    ]


def make_dimensions(name: str) -> list[tuple]:
    return list(zip(("TableName", "GlobalSecondaryIndexName"), name.split(":", 1)))


def make_catalog_entries(*names: str) -> list[tuple]:
    """Build metric catalog entries that let all four metrics of each resource pass the catalog filter."""
    return [
        (NAMESPACE, metric, make_dimensions(name))
        for name in names
        for metric in (CONSUMED.read, PROVISIONED.write)
    ]


def get_file_mtimes(data_dir: str) -> dict[str, int]:
    """Return each data file's modification time, to detect which files a job has rewritten."""
    return {
        str(file.relative_to(data_dir)): file.stat().st_mtime_ns
        for file in Path(data_dir).rglob("part-*")
    }
