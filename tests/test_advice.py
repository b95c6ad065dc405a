"""End-to-end tests for the recommendation job: decision rules, parameters and output reports."""

import csv
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadledger import Analysis, Lookback, RateCard, ScalingPolicy
from loadledger.functions import modes
from loadledger.functions.metrics import PROVISIONED
from loadledger.operators.joins import create_literal_df
from loadledger.plans import advice, steps
from loadledger.plans.fleet import Fleet
from loadledger.sources.csv_reports import read_report
from loadledger.statements import build_statement
from tests.awkward_fleet import HOT_TABLE, make_edge_case_tables
from tests.compare import assert_same_rows, run_sql
from tests.fleets import timestamp_at, make_catalog_entries, make_minute_samples, sample

P = modes.PROVISIONED_MODE
M = modes.RETUNE_MODE
O = modes.ONDEMAND_MODE


def make_steady_fleet(make_fleet, start):
    """Build a fleet with two hours at 70 units per second and one idle hour, provisioned at 200 units throughout."""
    capacity_samples = [
        sample(m, start + timedelta(hours=hour), "t", 200.0)
        for m in PROVISIONED
        for hour in range(3)
    ]
    samples = make_minute_samples("t", [70] * 120, [70] * 120, start) + capacity_samples
    return make_fleet(
        metric_samples=samples,
        metric_catalog=make_catalog_entries("t"),
        table_catalog=[("t", None, None)],
    )


def test_decision_rules(spark):
    cases = {
        (50, 100, 200, P): (M, "Not Optimized", 0.5, 100, 50),
        (85, 100, 200, P): (P, "Optimized", None, 100, 100),
        (50, 0, 200, O): (P, "Not Optimized", 0.75, 200, 50),
        (50, 100, 20, P): (O, "Not Optimized", 0.8, 100, 20),
        (50, 0, 20, O): (O, "Optimized", None, 20, 20),
        (50, 0, 50, O): (O, "Optimized", None, 50, 50),
        (90, 100, 95, P): (P, "Optimized", None, 100, 100),
        (50, 100, 200, O): (M, "Not Optimized", None, 200, 50),
        (300, 100, 200, O): (P, "Not Optimized", -0.5, 200, 300),
        (50, 0, 20, P): (O, "Not Optimized", None, 0, 20),
    }
    schema = (
        ", ".join(f"{cost} double" for cost in modes.COSTS) + ", current_mode string"
    )
    decisions_df = (
        create_literal_df(spark, list(cases), schema)
        .withColumn("recommended_mode", modes.recommended_mode(0.15))
        .select(
            "*",
            modes.optimization_status(),
            modes.savings_fraction(),
            modes.current_cost(),
            modes.recommended_cost(),
        )
    )
    assert {row[:4]: row[4:] for row in decisions_df.collect()} == cases


@pytest.mark.parametrize(
    "start",
    [timestamp_at(), timestamp_at(hours=23)],
    ids=["within a day", "across midnight"],
)
def test_summary_matches_hand_computed_costs(spark, make_fleet, start):
    read, write = (
        advice.recommendation_summary(spark, make_steady_fleet(make_fleet, start))
        .orderBy("metric_name")
        .collect()
    )
    assert [read[cost] for cost in modes.COSTS] == pytest.approx([0.026, 0.052, 0.126])
    assert [write[cost] for cost in modes.COSTS] == pytest.approx([0.13, 0.26, 0.63])
    for row in (read, write):
        assert (row.recommended_mode, row.number_of_days, row.autoscaling_enabled) == (
            M,
            1,
            "False",
        )
        assert row.savings_pct == pytest.approx(0.5)


def test_policy_prices_and_end_time_are_configurable(spark, make_fleet):
    analysis = Analysis(
        policy=ScalingPolicy(35, 70, 1, 500),
        rates=RateCard(1, 2, 3, 4),
        lookback=Lookback(1, timestamp_at(minutes=30)),
    )
    ledger_df = advice.hourly_cost_ledger(
        spark, make_steady_fleet(make_fleet, timestamp_at()), analysis
    )
    read, write = (
        ledger_df.orderBy("metric_name")
        .select(*modes.COSTS, "min_capacity", "target_utilization")
        .collect()
    )
    assert tuple(read) == pytest.approx((200, 200, 30 * 4200 * 3e-6, 1, 35))
    assert tuple(write) == pytest.approx((1000, 400, 30 * 4200 * 4e-6, 500, 70))


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (ScalingPolicy, {"read_utilization": 0}),
        (ScalingPolicy, {"write_utilization": 100.5}),
        (ScalingPolicy, {"read_utilization": float("nan")}),
        (ScalingPolicy, {"write_min": -1}),
        (Lookback, {"days": 0}),
        (Lookback, {"days": 1.5}),
        (RateCard, {"read_per_million": -0.1}),
    ],
)
def test_parameters_out_of_range_are_rejected(kind, values):
    with pytest.raises(ValueError):
        kind(**values)


def test_end_time_is_timezone_aware_and_defaults_to_utc():
    utc_plus_two = timezone(timedelta(hours=2))
    assert (
        Lookback(end=datetime(2024, 3, 15))
        == Lookback(end=datetime(2024, 3, 15, 2, tzinfo=utc_plus_two))
        == Lookback()
    )
    assert Lookback.until_today().end_second % 86_400 == 0


def test_single_table_advice_matches_fleet_run(spark, awkward_dir, out):
    fleet = Fleet(spark, awkward_dir, replace(advice.CHECKOUT_ANALYSIS, table_name=""))
    is_hot_table = F.col("base_table_name") == HOT_TABLE
    assert_same_rows(
        advice.single_table_advice(spark, awkward_dir, output_dir=out),
        fleet.summary().filter(is_hot_table),
    )
    assert_same_rows(
        read_report(spark, f"{out}/table_info", fleet.settings().schema),
        fleet.settings().filter(is_hot_table),
    )


def test_unknown_table_returns_no_rows(spark, awkward_dir):
    assert advice.single_table_advice(
        spark, awkward_dir, Analysis(table_name=HOT_TABLE.upper())
    ).isEmpty()


def test_summary_is_independent_of_input_row_order(spark, awkward_dir, make_fleet):
    reversed_dir = make_fleet(
        **{table: rows[::-1] for table, rows in make_edge_case_tables().items()}
    )
    assert_same_rows(
        Fleet(spark, reversed_dir).summary(),
        Fleet(spark, awkward_dir).summary(),
        tolerance=0,
    )


def test_rerun_overwrites_reports_and_summary_is_sorted_by_key(
    spark, awkward_dir, make_fleet, out
):
    advice.recommendation_summary(
        spark, make_steady_fleet(make_fleet, timestamp_at()), output_dir=out
    )
    summary_df = advice.recommendation_summary(spark, awkward_dir, output_dir=out)
    assert {report_dir.name for report_dir in Path(out).iterdir()} == {
        "table_info",
        "recommendation_summary",
    }
    keys = []
    for part_file in sorted(Path(out, "recommendation_summary").glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            keys += [
                (row["index_name"], row["metric_name"])
                for row in csv.DictReader(csv_file)
            ]
    assert keys == sorted(
        map(tuple, summary_df.select("index_name", "metric_name").collect())
    )


def test_debug_reports_match_stage_outputs(spark, awkward_dir, out):
    stages = {
        "metrics": "usage_history",
        "estimate": "capacity_backtest",
        "cost_estimate": "hourly_cost_ledger",
        "table_info": "settings_inventory",
        "recommendation_summary": "recommendation_summary",
    }
    reports = advice.publish_advice(Fleet(spark, awkward_dir), out, debug=True)
    assert reports.keys() == stages.keys()
    for name, report_df in reports.items():
        saved_report = read_report(spark, f"{out}/{name}", report_df.schema).toArrow()
        assert_same_rows(saved_report, report_df, tolerance=0)
        assert_same_rows(
            saved_report, run_sql(awkward_dir, build_statement(stages[name]))
        )


def test_unions_settings_from_both_accounts_without_deduplicating(spark, awkward_dir):
    combined_df = steps.settings_of_both_accounts(spark, awkward_dir)
    table_settings_df = combined_df.filter("origin = 'tables'").drop("origin")
    assert_same_rows(
        table_settings_df, run_sql(awkward_dir, build_statement("settings_inventory"))
    )
    exported_settings = (
        combined_df.filter("origin = 'exports'")
        .select("index_name", "autoscaling_enabled", "min_capacity")
        .collect()
    )
    assert sorted(map(tuple, exported_settings)) == [
        ("café", "True", 5),
        ("café", "policy_missing", None),
        ("café:g", "False", None),
    ]
