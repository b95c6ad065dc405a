"""Tests that approximate results stay within their documented error bounds."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loadledger.operators.approximate import (
    DIGEST_POINTS,
    estimate_quantiles_from_digests,
)
from loadledger.plans import advice, costs, traffic
from loadledger.statements import build_statement
from tests.awkward_fleet import make_edge_case_tables
from tests.compare import assert_same_rows, run_sql
from tests.fleets import timestamp_at, make_catalog_entries, make_minute_samples


def assert_within_two_percent_of_rank(estimates, minute_loads):
    rates = defaultdict(list)
    for load in minute_loads:
        rates[load["name"], load["metric_name"]].append(load["units"] / 60)
    assert sorted(row[:2] for row in estimates) == sorted(rates)
    for row in estimates:
        exact = sorted(rates[row[:2]])
        assert row.active_minutes == len(exact)
        assert row.p50_rate <= row.p95_rate <= row.p99_rate
        for quantile, estimate in (
            (0.5, row.p50_rate),
            (0.95, row.p95_rate),
            (0.99, row.p99_rate),
        ):
            min_rank = math.floor((quantile - 0.02) * len(exact))
            max_rank = math.ceil((quantile + 0.02) * len(exact))
            assert (
                exact[max(min_rank, 1) - 1]
                <= estimate
                <= exact[min(max_rank, len(exact)) - 1]
            )


def test_bounded_digests_estimate_quantiles_for_any_subset_of_days(
    spark, make_fleet, out
):
    rng = random.Random(2)
    dense_samples = make_minute_samples(
        "dense", (rng.lognormvariate(0, 2) for _ in range(5_000)), range(1_541)
    )
    data_dir = make_fleet(
        metric_samples=dense_samples + make_edge_case_tables()["metric_samples"]
    )
    minute_loads = run_sql(data_dir, build_statement("minute_loads")).to_pylist()
    assert_within_two_percent_of_rank(
        traffic.approx_load_quantiles(spark, data_dir, out).collect(), minute_loads
    )

    digests_df = spark.read.parquet(f"{out}/digests")
    assert digests_df.agg(F.max(F.size("digest"))).first()[0] <= DIGEST_POINTS
    days = [timestamp_at(days=1).date(), timestamp_at(days=3).date()]
    subset_estimates = estimate_quantiles_from_digests(
        digests_df.filter(F.col("day").isin(days))
    ).collect()
    assert_within_two_percent_of_rank(
        subset_estimates, [load for load in minute_loads if load["ts"].date() in days]
    )


def test_active_resource_counts_are_within_tolerance(spark, make_fleet):
    samples = [
        row
        for n in range(30_000)
        for row in make_minute_samples(
            f"t{n % 9_000}", [n % 7], [], timestamp_at(days=n % 11 * 2)
        )
    ]
    data_dir = make_fleet(
        metric_samples=samples + make_edge_case_tables()["metric_samples"]
    )
    active_names = defaultdict(list)
    for row in run_sql(data_dir, build_statement("consumed_samples")).to_pylist():
        if row["unit"] > 0:
            active_names[row["metric_name"], row["ts"].date()].append(row["name"])
    estimates = traffic.approx_active_resources(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(active_names)
    for metric, day, sample_count, daily_count, weekly_count in estimates:
        weekly_names = [
            names
            for (other_metric, other_day), names in active_names.items()
            if other_metric == metric and 0 <= (day - other_day).days < 7
        ]
        assert sample_count == len(active_names[metric, day])
        assert daily_count == pytest.approx(
            len(set(active_names[metric, day])), rel=0.05, abs=2
        )
        assert weekly_count == pytest.approx(
            len(set().union(*weekly_names)), rel=0.05, abs=2
        )


def compute_exact_fleet_cost(spark, data_dir):
    totals_df = (
        advice.mode_recommendation(spark, data_dir)
        .groupBy("metric_name")
        .sum("est_provisioned_cost")
    )
    return [cost for _, cost in sorted(totals_df.collect())]


def test_small_fleet_is_backtested_without_sampling(spark, awkward_dir):
    estimates = sorted(costs.sampled_fleet_cost(spark, awkward_dir).collect())
    assert all(row.sampled_resources == row.resource_count for row in estimates)
    assert [row.est_provisioned_cost for row in estimates] == pytest.approx(
        compute_exact_fleet_cost(spark, awkward_dir)
    )


def test_sampled_cost_is_within_tolerance_for_heavy_tailed_fleet(spark, make_fleet):
    rng = random.Random(3)
    names = [f"t{i}" for i in range(2_500)]
    samples = []
    for name in names:
        scale, burstiness = rng.paretovariate(0.9), rng.choice([0.1, 1.5])
        read_write_rates = (
            [
                scale * rng.lognormvariate(0, burstiness)
                for _ in range(rng.randint(1, 90))
            ]
            for _ in "rw"
        )
        samples += make_minute_samples(
            name, *read_write_rates, timestamp_at(minutes=rng.randrange(9_000))
        )
    data_dir = make_fleet(
        metric_samples=samples, metric_catalog=make_catalog_entries(*names)
    )

    estimates = costs.sampled_fleet_cost(spark, data_dir).orderBy("side").toArrow()
    assert estimates["resource_count"].to_pylist() == [2_500, 2_500]
    assert estimates["sampled_resources"].to_pylist() == [250, 250]
    assert estimates["est_provisioned_cost"].to_pylist() == pytest.approx(
        compute_exact_fleet_cost(spark, data_dir), rel=0.1
    )
    assert_same_rows(costs.sampled_fleet_cost(spark, data_dir), estimates)
