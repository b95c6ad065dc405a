"""Tests that compare optimizers and planners with exhaustive search or reference implementations."""

import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from loadledger import Analysis, Lookback, ScalingPolicy
from loadledger.functions.metrics import PROVISIONED
from loadledger.operators import correlation
from loadledger.operators.correlation import group_correlated_curves
from loadledger.operators.joins import create_literal_df
from loadledger.operators.joint_plan import generate_candidate_policies
from loadledger.operators.mode_schedule import find_cheapest_modes
from loadledger.operators.whatif import validate_scenarios
from loadledger.plans import planning, whatif
from loadledger.plans.fleet import Fleet
from loadledger.statements import build_statement
from tests.brute_force import reference_backtest
from tests.compare import assert_same_rows, run_sql
from tests.fleets import (
    START,
    timestamp_at,
    make_catalog_entries,
    make_minute_samples,
    sample,
)


def respects_cooldown(modes, cooldown_hours):
    return bool((np.diff(np.flatnonzero(np.diff(modes))) >= cooldown_hours).all())


@pytest.mark.parametrize("wait", [1, 3, 4, 20])
def test_mode_schedule_cost_matches_exhaustive_search(wait):
    hours = np.arange(10)
    costs = np.random.default_rng(wait).choice(
        [0.0, 0.0, 1.0, 2.0, 9.0], (len(hours), 2, 300)
    )
    valid_schedules = [
        modes
        for modes in product((0, 1), repeat=len(hours))
        if respects_cooldown(modes, wait)
    ]
    min_costs = np.min(
        [costs[hours, modes].sum(axis=0) for modes in valid_schedules], axis=0
    )
    for table, modes in enumerate(find_cheapest_modes(costs, wait).T):
        assert respects_cooldown(modes, wait)
        assert costs[hours, modes, table].sum() == min_costs[table]


def test_mode_schedule_minimizes_total_cost_per_table(spark, awkward_dir):
    costs = defaultdict(lambda: np.zeros((336, 2)))
    for row in run_sql(awkward_dir, build_statement("hourly_cost_ledger")).to_pylist():
        hour = int((row["ts"] - START.replace(tzinfo=None)).total_seconds() // 3600)
        costs[row["base_table_name"]][hour] += (
            row["est_provisioned_cost"],
            row["ondemand_cost"],
        )
    schedules = planning.optimal_mode_schedule(spark, awkward_dir).collect()
    assert sorted(row.base_table_name for row in schedules) == sorted(costs)
    assert any(row.switch_count for row in schedules)
    for row in schedules:
        hourly_costs, modes = costs[row.base_table_name], [
            "PO".index(letter) for letter in row.mode_schedule
        ]
        # Minimum cumulative cost for each (mode, hours since the last switch) state.
        states = {(mode, 24): hourly_costs[0, mode] for mode in (0, 1)}
        for mode_costs in hourly_costs[1:]:
            transitions = [
                ((mode, min(age + 1, 24)), cost) for (mode, age), cost in states.items()
            ]
            transitions += [
                ((1 - mode, 1), cost)
                for (mode, age), cost in states.items()
                if age == 24
            ]
            states = {
                state: cost + mode_costs[state[0]]
                for state, cost in sorted(transitions, reverse=True)
            }
        assert respects_cooldown(modes, 24)
        assert row.switch_count == np.count_nonzero(np.diff(modes))
        assert [row.best_cost] * 2 == pytest.approx(
            [min(states.values()), hourly_costs[np.arange(336), modes].sum()]
        )
        assert (row.provisioned_only_cost, row.ondemand_only_cost) == pytest.approx(
            hourly_costs.sum(axis=0)
        )


def test_utilization_tuning_matches_reference_binary_search(spark, awkward_dir):
    backtest_pdf = (
        run_sql(awkward_dir, build_statement("capacity_backtest"))
        .to_pandas()
        .sort_values("ts")
    )
    tuned = {
        row.name: row
        for row in whatif.tune_target_utilization(spark, awkward_dir).collect()
    }
    assert tuned.keys() == set(backtest_pdf["name"])
    assert len({row.target_utilization for row in tuned.values()}) > 2

    def simulate_target(metric_pdfs, target):
        is_midnight = metric_pdfs[0]["ts"] == metric_pdfs[0]["ts"].dt.normalize()
        capacity = reference_backtest(
            [pdf["unitps"].tolist() for pdf in metric_pdfs],
            is_midnight,
            ScalingPolicy(target, target),
        )
        return [pdf.assign(held=values) for pdf, values in zip(metric_pdfs, capacity)]

    def count_shortfall_minutes(metric_pdfs):
        return sum(int((pdf["unitps"] > pdf["held"]).sum()) for pdf in metric_pdfs)

    for name, resource_pdf in backtest_pdf.groupby("name"):
        metric_pdfs, low, high = (
            [pdf for _, pdf in resource_pdf.groupby("metric_name")],
            20,
            90,
        )
        while low < high:
            mid = -(-(low + high) // 2)
            low, high = (
                (mid, high)
                if count_shortfall_minutes(simulate_target(metric_pdfs, mid))
                <= len(resource_pdf) / 50
                else (low, mid - 1)
            )
        metric_pdfs = simulate_target(metric_pdfs, low)
        unit_hours = [
            pdf.groupby(pdf["ts"].dt.floor("h"))["held"].mean().sum()
            for pdf in metric_pdfs
        ]
        assert tuned[name][1:4] == (
            low,
            count_shortfall_minutes(metric_pdfs) <= len(resource_pdf) / 50,
            count_shortfall_minutes(metric_pdfs),
        )
        assert tuned[name].est_provisioned_cost == pytest.approx(
            np.dot(unit_hours, [0.00013, 0.00065])
        )


def test_sweep_reports_invalid_scenarios_and_is_independent_of_batch_size(
    spark, awkward_dir, out
):
    single_pass_df = whatif.run_policy_scenario_sweep(
        spark, awkward_dir, output_dir=out
    )
    rejected_df = spark.read.csv(f"{out}/rejected_scenarios", header=True).select(
        "scenario_id", "reason"
    )
    assert dict(rejected_df.collect()) == {
        "6": "utilization_out_of_range",
        "7": "utilization_out_of_range",
        "8": "negative_minimum",
        "9": "lookback_too_short",
    }
    fleet = Fleet(spark, awkward_dir)
    validated_df = validate_scenarios(fleet.table("policy_scenarios"), fleet.analysis)
    assert_same_rows(
        whatif.sweep_scenarios(fleet, validated_df, per_pass=3), single_pass_df
    )


@pytest.mark.parametrize("block_size", [2, 25, 2_000])
def test_correlated_groups_match_all_pairs_comparison(spark, block_size):
    rng = np.random.default_rng(4)
    hours = np.arange(72)
    phases = rng.choice([0, 1, 1.4, 3, 5], (330, 1))
    noise = rng.choice([0.2, 0.35, 0.5, 3], (330, 1))
    curves = (
        20 + np.sin(hours * np.pi / 12 + phases) + noise * rng.normal(size=(330, 72))
    )
    curves[:30] = 20 + np.sin(hours / 9 + np.linspace(0, 4, 30)[:, None])
    curves = np.vstack([curves, curves[7] * rng.integers(1, 4, (170, 1))])

    adjacency = np.corrcoef(curves) >= 0.8
    reachable = adjacency
    for _ in range(10):
        reachable = reachable.astype(float) @ reachable > 0
    expected = [
        (
            f"t{n:03}",
            f"t{reachable[n].argmax():03}",
            reachable[n].sum(),
            adjacency[n].sum() - 1,
        )
        for n in range(len(curves))
    ]
    rows = [(f"t{n:03}", curve.tolist()) for n, curve in enumerate(curves)]
    curves_df = create_literal_df(
        spark, rows, "base_table_name string, curve array<double>"
    )
    assert (
        sorted(group_correlated_curves(curves_df, 0.8, block_size).collect())
        == expected
    )


def test_tile_count_grows_at_most_linearly_for_clustered_fleet(spark, monkeypatch):
    compare_tiles = correlation._compare_tiles
    tile_counts = []

    def compare_tiles_spy(tiles, threshold):
        tile_counts.append(tiles.count())
        return compare_tiles(tiles, threshold)

    monkeypatch.setattr(correlation, "_compare_tiles", compare_tiles_spy)
    for num_tables in (400, 800):
        phases = np.arange(num_tables)[:, None] % 4 * np.pi / 2
        curves = np.random.default_rng(5).normal(
            9 + np.sin(np.arange(72) * np.pi / 12 + phases), 0.15
        )
        rows = [(f"t{n:03}", curve.tolist()) for n, curve in enumerate(curves)]
        groups_df = group_correlated_curves(
            create_literal_df(
                spark, rows, "base_table_name string, curve array<double>"
            ),
            0.8,
            25,
        )
        expected = [
            (f"t{n:03}", f"t{n % 4:03}", num_tables / 4, num_tables / 4 - 1)
            for n in range(num_tables)
        ]
        assert sorted(groups_df.collect()) == expected
    # Comparing all pairs of blocks would take 136 and 528 tiles, respectively.
    assert tile_counts[1] <= 2 * tile_counts[0] <= 32


class TestJointPlan:
    ONE_DAY = Analysis(lookback=Lookback(1, timestamp_at(days=1)))
    PRICES = np.array([0.0002, 0.001])

    @pytest.fixture
    def rates(self):
        rng = random.Random(6)

        def make_noisy_rates(base_rate, sigma):
            return [
                [
                    float(int(base_rate * rng.lognormvariate(0, sigma)))
                    for _ in range(1440)
                ]
                for _ in "rw"
            ]

        sparse_rates = [[500.0] + [0.0] * 1439] * 2
        return {
            "calm": make_noisy_rates(900, 0.1),
            "calm:by_x": make_noisy_rates(80, 0.3),
            "wild": make_noisy_rates(300, 0.9),
            "rare": sparse_rates,
        }

    @pytest.fixture
    def data_dir(self, make_fleet, rates):
        return make_fleet(
            metric_samples=[
                row
                for name, read_write_rates in rates.items()
                for row in make_minute_samples(name, *read_write_rates)
            ],
            metric_catalog=make_catalog_entries(*rates),
            table_catalog=[
                ("calm", None, [("by_x",), ("idle",)]),
                ("unused", None, None),
            ],
            price_plans=[
                ("list", *self.PRICES, 0.3, 1.5, None),
                ("deal", *self.PRICES, 0.3, 1.5, 40),
            ],
        )

    def test_respects_shortfall_budget_and_matches_reference_cost(
        self, spark, data_dir, rates
    ):
        plans = planning.joint_fleet_plan(spark, data_dir, self.ONE_DAY).collect()
        plan = {row.index_name: row for row in plans if row.plan_name == "deal"}
        assert sorted(
            row.index_name for row in plans if row.plan_name == "list"
        ) == sorted(plan)
        provisioned = {
            name for name, row in plan.items() if row.planned_mode == "Provisioned"
        }
        assert provisioned == {"calm", "calm:by_x", "calm:idle", "wild"}
        assert plan.keys() - provisioned == {"rare", "unused"}
        shortfall_budget = 0.005 * sum(row.active_minutes for row in plan.values())
        assert sum(row.short_minutes for row in plan.values()) <= shortfall_budget

        fleet_capacity = np.zeros((2, 24))
        for name in provisioned:
            row, load = plan[name], rates.get(name, [[0.0] * 1440] * 2)
            policy = ScalingPolicy(
                row.read_utilization, row.write_utilization, row.read_min, row.write_min
            )
            capacity = np.array(reference_backtest(load, [False] * 1440, policy))
            assert row.short_minutes == (np.array(load) > capacity).sum()
            fleet_capacity += capacity.reshape(2, 24, 60).mean(axis=2)
        reservation_sizes = np.arange(0, 20_000, 100)
        costs = (
            reservation_sizes * 24 * 0.6
            + np.maximum(fleet_capacity[:, :, None] - reservation_sizes, 0).sum(axis=1)
        ) * self.PRICES[:, None]
        reserved_units = (
            plan["calm"].fleet_reserved_read_units,
            plan["calm"].fleet_reserved_write_units,
        )
        assert reserved_units == tuple(reservation_sizes[costs.argmin(axis=1)])
        expected = costs.min(axis=1).sum() + plan["rare"].ondemand_cost
        assert sum(row.planned_cost for row in plan.values()) == pytest.approx(expected)

    def test_larger_shortfall_budget_and_discount_each_reduce_cost(
        self, spark, data_dir
    ):
        def compute_plan_totals(plan_name, budget):
            plan_df = planning.joint_fleet_plan(
                spark, data_dir, self.ONE_DAY, plan_name, budget
            )
            return (
                plan_df.groupBy()
                .sum("planned_cost", "short_minutes", "ondemand_cost")
                .first()
            )

        strict = compute_plan_totals("list", 0)
        relaxed = compute_plan_totals("list", 0.05)
        discounted = compute_plan_totals("deal", 0.05)
        assert strict[1] == 0
        assert strict[2] > strict[0] > relaxed[0] > discounted[0]

    def test_cost_is_within_five_percent_of_exhaustive_search_for_each_price_plan(
        self, spark, make_fleet, rates
    ):
        loads = {name: np.array(rates[name]) for name in ("calm", "wild", "rare")}
        loads["wild"][1] = loads["calm"][1] / 4
        price_plans = [
            ("list", *self.PRICES, 0.3, 1.5, 0),
            ("deal", *self.PRICES, 0.3, 1.5, 40),
        ]
        price_plans.append(("flat", *self.PRICES, 1, 1, 10))
        samples = [
            row
            for name, read_write_rates in loads.items()
            for row in make_minute_samples(name, *read_write_rates)
        ]
        data_dir = make_fleet(
            metric_samples=samples
            + [
                sample(metric, timestamp_at(), "calm", 2_000.0)
                for metric in PROVISIONED
            ],
            metric_catalog=make_catalog_entries(*loads),
            table_catalog=[("calm", None, None)],
            price_plans=price_plans,
        )
        plans_pdf = planning.joint_fleet_plan(
            spark, data_dir, self.ONE_DAY, budget=0.02
        ).toPandas()

        options_per_table = []
        for load in loads.values():
            policies = generate_candidate_policies(load, ScalingPolicy())
            capacities = [
                np.array(reference_backtest(load.tolist(), [False] * 1440, policy))
                for policy in policies
            ]
            provisioned_options = [
                (
                    (load > capacity).sum(),
                    capacity.reshape(2, 24, 60).mean(axis=2),
                    np.zeros(2),
                )
                for capacity in capacities
            ]
            options_per_table.append(
                [
                    (0, np.zeros((2, 24)), load.sum(axis=1) * 60 / 1e6),
                    *provisioned_options,
                ]
            )
        shortfall_budget = 0.02 * np.count_nonzero(list(loads.values()))
        reservation_sizes = np.arange(0, 12_000, 100)
        candidate_totals = [
            [sum(values) for values in zip(*combination)]
            for combination in product(*options_per_table)
        ]
        for name, _, _, *prices_per_million, discount in price_plans:
            min_cost = min(
                (
                    reservation_sizes * 0.24 * (100 - discount)
                    + np.maximum(hourly_capacity[..., None] - reservation_sizes, 0).sum(
                        axis=1
                    )
                ).min(axis=1)
                @ self.PRICES
                + ondemand_millions @ prices_per_million
                for shortfall_minutes, hourly_capacity, ondemand_millions in candidate_totals
                if shortfall_minutes <= shortfall_budget
            )
            plan_pdf = plans_pdf[plans_pdf["plan_name"] == name].set_index("index_name")
            assert (
                min_cost * (1 - 1e-9)
                <= plan_pdf["planned_cost"].sum()
                <= 1.05 * min_cost
            )
            assert plan_pdf["current_cost"]["calm"] == pytest.approx(
                2_000 * 24 * self.PRICES.sum()
            )
            assert plan_pdf["current_cost"]["wild"] == plan_pdf["ondemand_cost"]["wild"]

    def test_edge_case_resources_use_base_table_billing_mode(self, spark, awkward_dir):
        plan_pdf = planning.joint_fleet_plan(spark, awkward_dir).toPandas()
        assert (
            plan_pdf["plan_name"].nunique() > 1
            and not plan_pdf.duplicated(["plan_name", "index_name"]).any()
        )
        assert (
            plan_pdf.groupby(["plan_name", "base_table_name"])["planned_mode"].nunique()
            == 1
        ).all()
        assert plan_pdf["planned_cost"].sum() <= plan_pdf["ondemand_cost"].sum()
