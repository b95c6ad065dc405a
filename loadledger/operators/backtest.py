"""Backtest autoscaling policies against the fleet's historical usage.

All operators take the output of ``pack_timelines`` and do not shuffle it again. Hourly operators
aggregate their per-minute results within the task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.config import Lookback, ScalingPolicy
from loadledger.functions.clock import HOUR, MINUTE
from loadledger.functions.metrics import CONSUMED, READ, WRITE, per_second
from loadledger.operators.scaling_rule import simulate_autoscaling
from loadledger.operators.timeline import Pairs, Timeline, flat_map_timelines
from loadledger.operators.usage import unpivot_sides

PAIR_COLUMNS = (
    "read_second bigint, write_second bigint, read_unit double, write_unit double, "
    "read_estunit double, write_estunit double"
)
HOUR_COLUMNS = (
    "side_number tinyint, second bigint, backtest_minutes bigint, short_minutes bigint, "
    "ondemand_unit double, est_provisioned_unit double, est_peak_unit double, provisioned_unit double"
)


class Trial(NamedTuple):
    """A scaling policy and lookback window that define one independent backtest."""

    policy: ScalingPolicy
    lookback: Lookback


def unpivot_pairs(pairs: DataFrame) -> DataFrame:
    """Unpivot backtested read/write pairs to long format, preserving each side's timestamp."""
    return unpivot_sides(pairs, "second", "unit", "estunit").select(
        CONSUMED.of_side(),
        F.timestamp_seconds("second").alias("ts"),
        "name",
        "unit",
        per_second(F.col("unit")).alias("unitps"),
        "estunit",
    )


def backtest_minutes(timelines: DataFrame, policy: ScalingPolicy) -> DataFrame:
    """Return the consumption rate ``unitps`` and simulated capacity ``estunit`` per side and paired minute."""

    def process_timeline(timeline: Timeline) -> Iterator[tuple]:
        pairs = timeline.paired_by_position()
        capacity, _ = simulate_autoscaling(pairs.demand(), policy)
        yield *pairs.seconds, *pairs.units, *capacity

    return unpivot_pairs(flat_map_timelines(timelines, process_timeline, PAIR_COLUMNS))


def aggregate_hourly_blocks(
    timeline: Timeline, pairs: Pairs, capacity: np.ndarray
) -> Iterator[tuple]:
    """Aggregate a backtest by hour into one ``HOUR_COLUMNS`` block per side. Hours without a pair are omitted."""
    if not pairs.length:
        return
    for side, (seconds, units, side_capacity) in enumerate(
        zip(pairs.seconds, pairs.units, capacity)
    ):
        hour_buckets = seconds // HOUR * HOUR
        edges = np.flatnonzero(
            np.concatenate([[True], hour_buckets[1:] != hour_buckets[:-1], [True]])
        )
        starts = edges[:-1]
        minutes = edges[1:] - edges[:-1]
        hours = hour_buckets[starts]
        shortfall_minutes = np.add.reduceat(
            units / MINUTE > side_capacity, starts, dtype=np.int64
        )
        consumed = np.add.reduceat(units, starts)
        est_mean = np.add.reduceat(side_capacity, starts) / minutes
        est_peak = np.maximum.reduceat(side_capacity, starts)
        yield side, hours, minutes, shortfall_minutes, consumed, est_mean, est_peak, timeline.capacity_at(
            side, hours
        )


def decode_hour_keys(hourly: DataFrame) -> DataFrame:
    """Convert ``side_number`` and ``second`` in ``HOUR_COLUMNS`` rows to ``side`` and ``ts``."""
    side = F.when(F.col("side_number") == 0, READ).otherwise(WRITE)
    return hourly.withColumns({"side": side, "ts": F.timestamp_seconds("second")}).drop(
        "side_number", "second"
    )


def _backtest_hours(
    timeline: Timeline, pairs: Pairs, policy: ScalingPolicy
) -> Iterator[tuple]:
    return aggregate_hourly_blocks(
        timeline, pairs, simulate_autoscaling(pairs.demand(), policy)[0]
    )


def backtest_hours(
    timelines: DataFrame, policy: ScalingPolicy, fill_gaps: bool = False
) -> DataFrame:
    """Return consumed units, mean simulated capacity and observed capacity per resource, side and hour.

    Reads and writes are paired by position, or by timestamp (including idle minutes) if ``fill_gaps`` is set.
    """

    def process_timeline(timeline: Timeline) -> Iterator[tuple]:
        pairs = (
            timeline.paired_by_clock() if fill_gaps else timeline.paired_by_position()
        )
        return _backtest_hours(timeline, pairs, policy)

    return decode_hour_keys(
        flat_map_timelines(timelines, process_timeline, HOUR_COLUMNS)
    )


def backtest_resource_policies(timelines: DataFrame, policies: DataFrame) -> DataFrame:
    """Run an hourly backtest for each resource in ``policies``, using its columns as ``ScalingPolicy`` fields."""

    def process_timeline(timeline: Timeline, **settings: float) -> Iterator[tuple]:
        return _backtest_hours(
            timeline, timeline.paired_by_position(), ScalingPolicy(**settings)
        )

    return decode_hour_keys(
        flat_map_timelines(
            timelines.join(policies, "name"), process_timeline, HOUR_COLUMNS
        )
    )


def generate_trial_blocks(
    timeline: Timeline, pairs: Pairs, policies: Mapping[int, ScalingPolicy]
) -> Iterator[tuple]:
    """Yield each policy's hourly blocks, prefixed with its key. Identical policies are simulated only once."""
    if not pairs.length:
        return
    demand = pairs.demand()
    get_blocks = cache(
        lambda policy: list(
            aggregate_hourly_blocks(
                timeline, pairs, simulate_autoscaling(demand, policy)[0]
            )
        )
    )
    for key, policy in policies.items():
        for block in get_blocks(policy):
            yield key, *block


def backtest_trials(timelines: DataFrame, trials: Mapping[int, Trial]) -> DataFrame:
    """Run hourly backtests for multiple trials in one pass, with each trial's key in the ``trial`` column."""
    policies_by_window = defaultdict(dict)
    for key, trial in trials.items():
        policies_by_window[trial.lookback.whole_hours][key] = trial.policy

    def process_timeline(timeline: Timeline) -> Iterator[tuple]:
        for window, policies in policies_by_window.items():
            yield from generate_trial_blocks(
                timeline, timeline.between(*window).paired_by_position(), policies
            )

    return decode_hour_keys(
        flat_map_timelines(timelines, process_timeline, f"trial bigint, {HOUR_COLUMNS}")
    )
