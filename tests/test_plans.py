"""Tests for physical query plans, with automatic broadcast joins disabled to simulate large tables."""

import re

import pytest
from pyspark.sql import functions as F
from loadledger.operators.joins import join_totals
from loadledger.operators.timeline import pack_timelines
from loadledger.plans.advice import CHECKOUT_ANALYSIS
from loadledger.plans.exports import unpack_exports
from loadledger.plans.fleet import Fleet
from tests.fleets import timestamp_at, make_catalog_entries, sample


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def find_sample_scans(plan):
    return re.findall(
        r"metric_samples\.parquet]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )


def test_unpacked_exports_are_not_revalidated_on_read(spark, awkward_dir, out, capsys):
    plan = get_query_plan(unpack_exports(spark, awkward_dir, out).summary(), capsys)
    assert len(re.findall(r"^\(\d+\) Scan json", plan, re.MULTILINE)) == 5
    assert "from_json" not in plan and "json_text" not in plan


def test_table_name_and_lookback_filters_are_pushed_down(spark, awkward_dir, capsys):
    ((pushed_filters, _),) = find_sample_scans(
        get_query_plan(Fleet(spark, awkward_dir, CHECKOUT_ANALYSIS).summary(), capsys)
    )
    for expected_filter in (
        "StringStartsWith(name,prod-checkout-sessions)",
        "GreaterThanOrEqual(ts",
        "LessThan(ts",
    ):
        assert expected_filter in pushed_filters


def test_hot_resource_is_preaggregated_to_one_row_per_minute(spark, make_fleet):
    samples = [
        sample(
            "ConsumedReadCapacityUnits", timestamp_at(milliseconds=10 * n), "hot", 1.0
        )
        for n in range(30_000)
    ]
    usage_df = Fleet(
        spark,
        make_fleet(metric_samples=samples, metric_catalog=make_catalog_entries("hot")),
    ).usage()
    assert pack_timelines(usage_df).select(F.size("timeline")).collect() == [(5,)]


def test_join_totals_uses_skew_join_for_hot_key(spark, capsys):
    threshold_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    skewed_df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(0)
    )
    totals_df = skewed_df.groupBy("key").count()
    joined_df = join_totals(skewed_df, totals_df, "key")
    try:
        for threshold_key in threshold_keys:
            spark.conf.set(f"spark.sql.adaptive.{threshold_key}", "10k")
        assert sorted(joined_df.collect()) == sorted(
            skewed_df.join(totals_df, "key").collect()
        )
    finally:
        for threshold_key in threshold_keys:
            spark.conf.unset(f"spark.sql.adaptive.{threshold_key}")
    assert "skew=true" in get_query_plan(joined_df, capsys)
