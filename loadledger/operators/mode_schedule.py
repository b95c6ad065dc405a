"""Find the cheapest billing mode schedule for each table, subject to a cooldown between switches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.config import Lookback
from loadledger.functions.clock import HOUR, bucket_number
from loadledger.functions.names import base_table

_SCHEDULE_COLUMNS = (
    "base_table_name string, best_cost double, provisioned_only_cost double, ondemand_only_cost double, "
    "mode_schedule string, switch_count bigint"
)
_MODE_LETTERS = np.array(["P", "O"])
_TABLE_BATCH_SIZE = 2_000
# A switch must save more than floating-point noise.
_MIN_GAIN = 1e-12


def find_cheapest_modes(costs: np.ndarray, cooldown_hours: int) -> np.ndarray:
    """Return the optimal mode (0 or 1) per hour and table, given ``costs`` indexed by hour, mode and table.

    Uses backward dynamic programming: ``cost_to_go[h, m]`` is the minimum cost from hour ``h`` onward for a
    table in mode ``m`` that is allowed to switch. A switch locks in the other mode for the whole cooldown.
    """
    num_hours, _, num_tables = costs.shape
    cost_to_go = np.zeros((num_hours + 1, 2, num_tables))
    should_switch = np.zeros(costs.shape, dtype=bool)
    for hour in range(num_hours - 1, 0, -1):
        cooldown_end = min(hour + cooldown_hours, num_hours)
        stay_cost = costs[hour] + cost_to_go[hour + 1]
        switch_cost = (costs[hour:cooldown_end].sum(axis=0) + cost_to_go[cooldown_end])[
            ::-1
        ]
        should_switch[hour] = switch_cost < stay_cost * (1 - _MIN_GAIN)
        cost_to_go[hour] = np.where(should_switch[hour], switch_cost, stay_cost)

    # If both initial modes tie, start with the one that is cheaper overall to avoid an unnecessary switch.
    total_costs = costs[0] + cost_to_go[1]
    is_tied = np.isclose(total_costs[0], total_costs[1], rtol=_MIN_GAIN, atol=0)
    modes = np.empty((num_hours, num_tables), dtype=np.int64)
    modes[0] = np.where(
        is_tied, costs.sum(axis=0).argmin(axis=0), total_costs.argmin(axis=0)
    )
    next_allowed_hour = np.zeros(num_tables, dtype=np.int64)
    table_indices = np.arange(num_tables)
    for hour in range(1, num_hours):
        switch_mask = (next_allowed_hour <= hour) & should_switch[
            hour, modes[hour - 1], table_indices
        ]
        modes[hour] = modes[hour - 1] ^ switch_mask
        next_allowed_hour[switch_mask] = hour + cooldown_hours
    return modes


def _schedule_batch(
    batch: pa.RecordBatch, num_hours: int, cooldown_hours: int
) -> pa.RecordBatch:
    hour_indices, *mode_costs = (
        field.to_numpy() for field in batch["hours"].flatten().flatten()
    )
    table_indices = np.repeat(
        np.arange(batch.num_rows), batch["hours"].value_lengths().to_numpy()
    )
    costs = np.zeros((num_hours, 2, batch.num_rows))
    costs[hour_indices, :, table_indices] = np.column_stack(mode_costs)

    modes = find_cheapest_modes(costs, cooldown_hours)
    single_mode_costs = costs.sum(axis=0)
    schedule_costs = np.take_along_axis(costs, modes[:, None], axis=1).sum(axis=(0, 1))
    return pa.record_batch(
        {
            "base_table_name": batch["base_table_name"],
            "best_cost": np.minimum(schedule_costs, single_mode_costs.min(axis=0)),
            "provisioned_only_cost": single_mode_costs[0],
            "ondemand_only_cost": single_mode_costs[1],
            "mode_schedule": np.ascontiguousarray(_MODE_LETTERS[modes.T])
            .view(f"U{num_hours}")
            .ravel(),
            "switch_count": np.count_nonzero(np.diff(modes, axis=0), axis=0),
        }
    )


def schedule_modes(
    hourly_costs: DataFrame, lookback: Lookback, cooldown_hours: int
) -> DataFrame:
    """Return each table's cheapest hourly modes over the lookback, with switches at least ``cooldown_hours`` apart."""
    if cooldown_hours < 1:
        raise ValueError(f"the wait must be at least one hour, got {cooldown_hours!r}")
    start_second = lookback.start_second // HOUR * HOUR
    num_hours = len(range(start_second, lookback.end_second, HOUR))

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _TABLE_BATCH_SIZE):
                yield _schedule_batch(
                    batch.slice(offset, _TABLE_BATCH_SIZE), num_hours, cooldown_hours
                )

    return (
        hourly_costs.groupBy(
            base_table(), bucket_number("ts", HOUR, start_second).alias("hour")
        )
        .agg(
            F.sum("est_provisioned_cost").alias("provisioned"),
            F.sum("ondemand_cost").alias("on_demand"),
        )
        .groupBy("base_table_name")
        .agg(
            F.collect_list(F.struct("hour", "provisioned", "on_demand")).alias("hours")
        )
        .mapInArrow(schedule_partition, _SCHEDULE_COLUMNS)
    )
