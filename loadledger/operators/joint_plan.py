"""Jointly optimize billing modes, scaling policies and reservations within a throttling budget.

Tables are coupled by the shared budget and by reservations, which only pay off for capacity that
the fleet provisions most of the time. Lagrangian relaxation replaces each with a price: a *penalty*
per under-provisioned minute, and a *rebate*, the fraction of the reserved discount that capacity is
expected to earn. At fixed prices, each table can be optimized independently. For each rebate, the
search finds a low penalty that satisfies the budget and computes the exact cost of that plan with its
optimal reservation. The cheapest plan is selected. It always satisfies the budget, but is not
guaranteed to be optimal.

A policy's capacity and shortfall don't depend on prices, so all rate cards share one set of backtests
and the same few search passes.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, fields
from functools import reduce
from itertools import batched, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadledger.config import Analysis, Lookback, RateCard, ScalingPolicy
from loadledger.functions.clock import HOUR
from loadledger.functions.metrics import SIDES, select_by_side
from loadledger.functions.modes import ONDEMAND_MODE, PROVISIONED_MODE, mode_or_ondemand
from loadledger.functions.names import base_table
from loadledger.functions.numbers import total
from loadledger.functions.pricing import MILLION
from loadledger.operators.backtest import decode_hour_keys
from loadledger.operators.backtest_audit import get_configured_policies
from loadledger.operators.joins import join_totals, create_literal_df
from loadledger.operators.partitioning import repartition_if_small
from loadledger.operators.scaling_rule import simulate_autoscaling
from loadledger.operators.sizing import with_best_reservation
from loadledger.operators.timeline import Timeline, flat_map_timelines, unpack_timelines
from loadledger.sources.workspace import checkpoint

TARGETS = (50.0, 70.0, 90.0)
MINIMUM_QUANTILES = (0.5, 0.95, 0.995, 1.0)
REBATES = (0.0, 0.5, 0.8, 1.0)
PENALTY_RANGE = (1e-9, 1e15)
PENALTIES_PER_PASS = 9
PENALTY_PASSES = 3
OFFER_BATCH_SIZE = 16

_POLICY_FIELDS = [field.name for field in fields(ScalingPolicy)]
_OPTION_FIELDS = [
    "short_minutes",
    "read_unit_hours",
    "write_unit_hours",
    *_POLICY_FIELDS,
]
_RESOURCE_FIELDS = [
    "read_units",
    "write_units",
    "read_held",
    "write_held",
    "active_minutes",
]
_PRICE_FIELDS = [
    *(field.name for field in fields(RateCard)),
    "reserved_discount_pct",
    "factor",
    "penalty",
]


class Offer(NamedTuple):
    """A rate card and its reserved capacity discount, which is 0 if reservations aren't offered."""

    name: str | None
    rates: RateCard
    discount_pct: int


class _PricingCase(NamedTuple):
    """An offer, a multiplier on its capacity list price, and a penalty per under-provisioned minute."""

    offer: Offer
    factor: float
    penalty: float


def generate_candidate_policies(
    minute_rates: np.ndarray, default_policy: ScalingPolicy
) -> list[ScalingPolicy]:
    """Return the scaling policies to evaluate for a resource with the given per-minute rates.

    Each side independently uses any target with the default minimum, or the highest target with a minimum
    that covers its peak. Lower load quantiles are also tried as the minimums for both sides together.
    """
    default_minimums = (default_policy.read_min, default_policy.write_min)
    floors = np.maximum(
        np.ceil(np.quantile(minute_rates, MINIMUM_QUANTILES, axis=1)), default_minimums
    ).tolist()
    side_options = [
        [(TARGETS[-1], peak), *((target, minimum) for target in TARGETS if load.any())]
        for load, minimum, peak in zip(minute_rates, default_minimums, floors[-1])
    ]
    policies = (
        ScalingPolicy(read[0], write[0], read[1], write[1])
        for read, write in product(*side_options)
    )
    return list(
        dict.fromkeys(
            [
                *policies,
                *(ScalingPolicy(TARGETS[-1], TARGETS[-1], *floor) for floor in floors),
            ]
        )
    )


def _evaluate_candidate_policies(timelines: DataFrame, analysis: Analysis) -> DataFrame:
    """Return each resource's consumed units, provisioned unit-hours and candidate backtests over the lookback.

    For a side with no capacity reading, capacity is estimated from the configured or default policy.
    """
    span = analysis.lookback.whole_hours

    def backtest_policies(
        timeline: Timeline, current_policy: ScalingPolicy
    ) -> tuple[dict, np.ndarray, int]:
        pairs = timeline.paired_by_clock(span)
        demand, results = pairs.demand(), {}
        for policy in dict.fromkeys(
            [current_policy, *generate_candidate_policies(demand.rate, analysis.policy)]
        ):
            capacity, _ = simulate_autoscaling(demand, policy)
            results[policy] = (
                np.count_nonzero(demand.rate > capacity),
                *capacity.sum(axis=1) / 60,
            )
        return results, pairs.units.sum(axis=1), np.count_nonzero(pairs.units)

    # Idle resources all produce the same results for a given policy, so cache them.
    idle_cache = {}

    def evaluate_resource(
        timeline: Timeline, policy_config: dict | None
    ) -> Iterator[tuple]:
        current_policy = (
            ScalingPolicy(**policy_config) if policy_config else analysis.policy
        )
        cache = {} if (timeline.units > 0).any() else idle_cache
        if current_policy not in cache:
            cache[current_policy] = backtest_policies(timeline, current_policy)
        results, units, active_minutes = cache[current_policy]
        observed_unit_hours = np.array(
            [timeline.capacity_throughout(side, span).sum() for side in (0, 1)]
        )
        unit_hours = np.where(
            np.isnan(observed_unit_hours),
            results[current_policy][1:],
            observed_unit_hours,
        )
        resource_totals = (*units, *unit_hours, active_minutes)
        yield from (
            (*resource_totals, *result, *astuple(policy))
            for policy, result in results.items()
        )

    column_names = (*_RESOURCE_FIELDS, *_OPTION_FIELDS)
    schema = ", ".join(
        f"{name} {'bigint' if name.endswith('minutes') else 'double'}"
        for name in column_names
    )
    options = F.sort_array(F.collect_list(F.struct(*_OPTION_FIELDS))).alias("options")
    return (
        flat_map_timelines(
            timelines.select("name", "timeline", "configured"),
            evaluate_resource,
            schema,
        )
        .groupBy("name", base_table())
        .agg(*(F.max(name).alias(name) for name in _RESOURCE_FIELDS), options)
    )


def _case_prices_literal(cases: Sequence[_PricingCase]) -> Column:
    """Return a literal array with one struct of ``_PRICE_FIELDS`` per case."""
    rows = [
        (*astuple(case.offer.rates), case.offer.discount_pct, case.factor, case.penalty)
        for case in cases
    ]
    prices_json = json.dumps([dict(zip(_PRICE_FIELDS, row)) for row in rows])
    return F.from_json(
        F.lit(prices_json),
        f"array<struct<{', '.join(f'{name}: double' for name in _PRICE_FIELDS)}>>",
    )


def _cost_at_list_price(read_unit_hours: Column, write_unit_hours: Column) -> Column:
    return read_unit_hours * F.col("prices.read_unit_hour") + write_unit_hours * F.col(
        "prices.write_unit_hour"
    )


def _cheapest_option_indices(cases: Sequence[_PricingCase]) -> Column:
    """Return the index of the lowest-scoring entry in ``options`` for each case, taking the first on ties."""
    coefficients = [
        (offer.rates.read_unit_hour, offer.rates.write_unit_hour, *weights)
        for offer, *weights in cases
    ]
    read_price, write_price, factor, penalty = np.array(coefficients, dtype=float).T

    @F.arrow_udf("array<int>")
    def find_cheapest_indices(options: pa.Array) -> pa.Array:
        short_minutes, reads, writes = (
            field.to_numpy()[:, None] for field in options.flatten().flatten()[:3]
        )
        indices = np.empty((len(options), len(factor)), np.int32)
        for row, bounds in enumerate(
            pairwise([0, *np.cumsum(options.value_lengths().to_numpy()).tolist()])
        ):
            span = slice(*bounds)
            scores = (
                reads[span] * read_price + writes[span] * write_price
            ) * factor + short_minutes[span] * penalty
            indices[row] = (scores == np.fmin.reduce(scores)).argmax(axis=0)
        return pa.ListArray.from_arrays(
            np.arange(len(options) + 1) * len(factor), indices.ravel()
        )

    return find_cheapest_indices("options")


def _choose_policies_and_modes(
    resources: DataFrame, cases: Sequence[_PricingCase]
) -> tuple[DataFrame, DataFrame]:
    """Choose each resource's policy and each table's billing mode, keyed by ``case`` (an index into ``cases``)."""

    def score_option(option: Column) -> Column:
        cost = _cost_at_list_price(option.read_unit_hours, option.write_unit_hours)
        score = cost * F.col("prices.factor") + option.short_minutes * F.col(
            "prices.penalty"
        )
        return F.struct(score.alias("score"), option.alias("option"))

    costs = {
        "best": score_option(F.col("options")[F.col("place")]),
        "ondemand_cost": sum(
            F.col(f"{side}_units") * F.col(f"prices.{side}_per_million")
            for side in SIDES
        )
        / MILLION,
        "held_cost": _cost_at_list_price(F.col("read_held"), F.col("write_held")),
    }
    exploded = resources.select(
        "*", F.posexplode(_cheapest_option_indices(cases)).alias("case", "place")
    )
    priced = exploded.withColumn(
        "prices", _case_prices_literal(cases)[F.col("case")]
    ).withColumns(costs)
    choices = priced.select(
        "case",
        "name",
        "base_table_name",
        "ondemand_cost",
        "held_cost",
        "active_minutes",
        "best.*",
    )
    table_modes = choices.groupBy("case", "base_table_name").agg(
        (F.sum("score") < F.sum("ondemand_cost")).alias("provisioned"),
        F.sum("option.short_minutes").alias("table_short_minutes"),
    )
    return choices, table_modes


def _find_cases_within_budget(
    resources: DataFrame, offers: Sequence[Offer], allowed_minutes: float
) -> list[_PricingCase]:
    """Find the lowest penalty that satisfies the budget for each offer and rebate, by coarse-to-fine grid search."""
    offer_factors = (
        (offer, 1 - rebate * offer.discount_pct / 100)
        for offer in offers
        for rebate in REBATES
    )
    brackets = dict.fromkeys(offer_factors, PENALTY_RANGE)
    for _ in range(PENALTY_PASSES):
        grids = {
            key: np.geomspace(*bracket, PENALTIES_PER_PASS).tolist()
            for key, bracket in brackets.items()
        }
        cases = [
            _PricingCase(*key, penalty)
            for key, grid in grids.items()
            for penalty in grid
        ]
        _, table_modes = _choose_policies_and_modes(resources, cases)
        shortfalls = (
            table_modes.filter("provisioned")
            .groupBy("case")
            .agg(F.sum("table_short_minutes"))
            .collect()
        )
        over_budget = {
            cases[case] for case, minutes in shortfalls if minutes > allowed_minutes
        }
        for offer_factors, grid in grids.items():
            first_feasible = next(
                i
                for i, penalty in enumerate(grid)
                if _PricingCase(*offer_factors, penalty) not in over_budget
            )
            brackets[offer_factors] = (
                grid[max(first_feasible - 1, 0)],
                grid[first_feasible],
            )
    return [
        _PricingCase(*key, upper_bound) for key, (_, upper_bound) in brackets.items()
    ]


def aggregate_fleet_capacity(
    batches: Iterable[pa.RecordBatch], span: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Simulate packed timelines under their policy ``choices`` and sum the capacity per case, side and hour."""
    hours = np.arange(*span, HOUR)
    capacity_by_case = defaultdict(lambda: np.zeros(2 * len(hours)))
    for batch in batches:
        for timeline, choices in zip(
            unpack_timelines(batch["timeline"]), batch["choices"]
        ):
            demand = timeline.paired_by_clock(span).demand()
            cache = {}
            cases, *policy_columns = (
                field.to_numpy().tolist() for field in choices.values.flatten()
            )
            for case, policy in zip(cases, zip(*policy_columns)):
                if policy not in cache:
                    cache[policy] = (
                        simulate_autoscaling(demand, ScalingPolicy(*policy))[0]
                        .reshape(-1, 60)
                        .mean(axis=1)
                    )
                capacity_by_case[case] += cache[policy]
    key_columns = {
        "side_number": np.repeat([0, 1], len(hours)),
        "second": np.tile(hours, 2),
    }
    for case, capacity in capacity_by_case.items():
        yield pa.record_batch(
            {
                "trial": np.full(len(capacity), case, np.int32),
                **key_columns,
                "level": capacity,
            }
        )


def _optimize_reservations(
    timelines: DataFrame,
    provisioned_plans: DataFrame,
    cases: Sequence[_PricingCase],
    lookback: Lookback,
) -> dict[tuple[int, str], Row]:
    """Return the optimal reservation for each case and side, based on the case's simulated hourly capacity."""
    choice = F.struct("case", *(f"option.{field}" for field in _POLICY_FIELDS))
    choices = provisioned_plans.groupBy("name").agg(
        F.collect_list(choice).alias("choices")
    )
    chosen_timelines = timelines.select("name", "timeline").join(choices, "name")
    prices = _case_prices_literal(cases)[F.col("trial")]
    schema = "trial int, side_number bigint, second bigint, level double"
    span = lookback.whole_hours
    demand = (
        decode_hour_keys(
            chosen_timelines.mapInArrow(
                lambda batches: aggregate_fleet_capacity(batches, span), schema
            )
        )
        .groupBy("trial", "side", "ts")
        .agg(F.sum("level").alias("level"))
        .groupBy("trial", "side")
        .agg(F.collect_list("level").alias("levels"))
        .withColumn(
            "unit_hour", select_by_side(prices.read_unit_hour, prices.write_unit_hour)
        )
        .withColumn("reserved_discount_pct", prices.reserved_discount_pct)
    )
    reservations = with_best_reservation(demand, lookback.hours).drop("levels")
    return {(row.trial, row.side): row for row in reservations.collect()}


def _plan_offers(
    timelines: DataFrame,
    resources: DataFrame,
    offers: Sequence[Offer],
    lookback: Lookback,
    allowed_minutes: float,
) -> DataFrame:
    """Return each resource's plan for the cheapest case per offer, with that case's reservations and blended rates."""
    cases = _find_cases_within_budget(resources, offers, allowed_minutes)
    plans = checkpoint(
        join_totals(
            *_choose_policies_and_modes(resources, cases), "case", "base_table_name"
        )
    )
    reservations = _optimize_reservations(
        timelines, plans.filter("provisioned"), cases, lookback
    )
    costs = dict(
        plans.groupBy("case")
        .agg(total(F.when(~F.col("provisioned"), F.col("ondemand_cost"))))
        .collect()
    )
    for (case, _), reservation in reservations.items():
        costs[case] += reservation.cost_with

    def get_rate_and_units(row: Row | None) -> tuple[float, int]:
        if not row or not row.cost_without:
            return 0.0, 0
        return row.unit_hour * row.cost_with / row.cost_without, row.reserved_units

    best_cases = []
    for offer in offers if costs else ():
        case = min(
            (case for case in sorted(costs) if cases[case].offer == offer),
            key=costs.get,
        )
        best_cases.append(
            (
                case,
                offer.name,
                *(
                    value
                    for side in SIDES
                    for value in get_rate_and_units(reservations.get((case, side)))
                ),
            )
        )
    side_fields = "".join(
        f", {side}_paid double, fleet_reserved_{side}_units bigint" for side in SIDES
    )
    best_cases_df = create_literal_df(
        resources.sparkSession, best_cases, f"case int, plan_name string{side_fields}"
    )
    return plans.join(F.broadcast(best_cases_df), "case")


def build_joint_plan(
    timelines: DataFrame,
    settings: DataFrame,
    offers: Iterable[Offer],
    analysis: Analysis,
    budget: float,
) -> DataFrame:
    """Return the mode, policy, and current and planned costs per offer and resource with usage or settings.

    ``budget`` is the maximum fraction of the fleet's active minutes that may be under-provisioned. A
    provisioned resource is billed for every hour of the lookback, even when idle. ``current_cost`` prices the
    current mode and capacity at the offer's list prices. If ``offers`` is empty, ``analysis.rates`` is used.
    """
    if not 0 <= budget <= 1:
        raise ValueError(
            f"the budget is a share of minutes between 0 and 1, got {budget!r}"
        )
    modes = settings.groupBy(F.col("index_name").alias("name")).agg(
        F.max("throughput_mode").alias("current_mode")
    )
    policies = get_configured_policies(settings).select(
        "name", F.struct(*_POLICY_FIELDS).alias("configured")
    )
    timelines = checkpoint(
        timelines.join(modes.join(policies, "name", "left"), "name", "full")
    )
    resources = repartition_if_small(
        checkpoint(_evaluate_candidate_policies(timelines, analysis)), "name"
    )
    allowed_minutes = budget * resources.agg(total("active_minutes")).first()[0]
    offer_batches = list(batched(offers, OFFER_BATCH_SIZE)) or [
        [Offer(None, analysis.rates, 0)]
    ]
    plans = (
        _plan_offers(timelines, resources, batch, analysis.lookback, allowed_minutes)
        for batch in offer_batches
    )

    is_provisioned = F.col("provisioned")
    ondemand_cost = F.col("ondemand_cost")
    capacity_cost = sum(
        F.col(f"option.{side}_unit_hours") * F.col(f"{side}_paid") for side in SIDES
    )
    current_cost = F.when(
        F.col("current_mode") == PROVISIONED_MODE, F.col("held_cost")
    ).otherwise(ondemand_cost)
    return (
        reduce(DataFrame.unionByName, plans)
        .join(modes, "name", "left")
        .select(
            "plan_name",
            F.col("name").alias("index_name"),
            "base_table_name",
            mode_or_ondemand("current_mode").alias("current_mode"),
            F.when(is_provisioned, PROVISIONED_MODE)
            .otherwise(ONDEMAND_MODE)
            .alias("planned_mode"),
            *(
                F.when(is_provisioned, F.col(f"option.{field}")).alias(field)
                for field in _POLICY_FIELDS
            ),
            "active_minutes",
            F.when(is_provisioned, F.col("option.short_minutes"))
            .otherwise(0)
            .alias("short_minutes"),
            "ondemand_cost",
            current_cost.alias("current_cost"),
            F.when(is_provisioned, capacity_cost)
            .otherwise(ondemand_cost)
            .alias("planned_cost"),
            *(f"fleet_reserved_{side}_units" for side in SIDES),
        )
    )
