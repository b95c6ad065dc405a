"""Tests that stored tables stay correct after crashes, reruns and out-of-order loads."""

from datetime import date

import pytest
from loadledger.plans import upkeep
from loadledger.sources.folders import Progress
from loadledger.sources.tables import read_samples
from loadledger.statements import build_statement
from tests.awkward_fleet import make_edge_case_tables
from tests.compare import assert_same_rows, run_sql
from tests.fleets import timestamp_at, get_file_mtimes, sample

READ_METRIC = "ConsumedReadCapacityUnits"


class Crash(Exception):
    pass


def crash_before_marking(monkeypatch, step):
    """Simulate a single crash after ``step`` writes its output but before it is marked as done."""
    mark_done = Progress.mark_done

    def mark_done_or_crash(tracker, completed_step):
        if completed_step == step:
            monkeypatch.setattr(Progress, "mark_done", mark_done)
            raise Crash
        mark_done(tracker, completed_step)

    monkeypatch.setattr(Progress, "mark_done", mark_done_or_crash)


def get_rewritten_partitions(mtimes_before, mtimes_after):
    """Return the partitions with added, removed or modified files."""
    return {
        file.rsplit("/", 1)[0]
        for file, _ in mtimes_before.items() ^ mtimes_after.items()
    }


def test_ingest_accounts_for_every_row_and_is_idempotent(spark, awkward_dir, out):
    upkeep.ingest_metric_samples(spark, awkward_dir, out)
    stored_df = upkeep.ingest_metric_samples(spark, awkward_dir, out)
    quarantine_counts = dict(
        spark.read.parquet(f"{out}/quarantine").groupBy("reason").count().collect()
    )
    assert quarantine_counts.keys() == {"no_name", "no_metric", "no_time", "bad_unit"}
    assert (
        stored_df.groupBy().sum("copies").first()[0] + sum(quarantine_counts.values())
        == read_samples(spark, awkward_dir).count()
    )
    assert all(
        file.startswith("sample_date=") for file in get_file_mtimes(f"{out}/samples")
    )


@pytest.mark.parametrize(
    ("job", "log"),
    [
        (upkeep.merge_metric_responses, "metric_responses"),
        (upkeep.merge_catalog_changes, "catalog_changes"),
    ],
)
def test_merge_handles_out_of_order_and_replayed_loads(
    spark, awkward_dir, make_fleet, out, job, log
):
    tables = make_edge_case_tables()
    newest_first = sorted(tables[log], key=lambda row: row[1], reverse=True)
    midpoint = len(newest_first) // 2
    newer_dir, older_dir = (
        make_fleet(table_catalog=tables["table_catalog"], **{log: rows})
        for rows in (newest_first[:midpoint], newest_first[midpoint:])
    )
    for data_dir in (newer_dir, older_dir, older_dir):
        stored_df = job(spark, data_dir, out, loads=1)
    assert_same_rows(stored_df, run_sql(awkward_dir, build_statement(job.__name__)))


def test_restatement_resumes_after_crash_without_double_counting(
    spark, make_fleet, out, monkeypatch
):
    delays = {0: (5, 86_400, 86_401, 3 * 86_400), 1: (5,), 2: (5, 86_400)}
    samples = [
        sample(READ_METRIC, timestamp_at(days=day), "t", 2.0, delay)
        for day in delays
        for delay in delays[day]
    ]
    data_dir = make_fleet(metric_samples=samples)

    crash_before_marking(monkeypatch, date(2024, 3, 2))
    with pytest.raises(Crash):
        upkeep.restate_late_samples(spark, data_dir, output_dir=out, loads_per_merge=1)
    partial_df = upkeep.restate_late_samples(
        spark, data_dir, output_dir=out, through=date(2024, 3, 3)
    )
    assert [row.units for row in partial_df.orderBy("hour_start").collect()] == [
        6,
        2,
        2,
    ]

    mtimes_before = get_file_mtimes(f"{out}/hourly_usage")
    stored_df = upkeep.restate_late_samples(spark, data_dir, output_dir=out)
    assert_same_rows(
        stored_df, run_sql(data_dir, build_statement("restate_late_samples"))
    )
    assert get_rewritten_partitions(
        mtimes_before, get_file_mtimes(f"{out}/hourly_usage")
    ) == {"day=2024-03-01", "day=2024-03-03"}


def test_partial_load_is_completed_by_next_run(spark, make_fleet, out):
    samples = [
        sample(READ_METRIC, timestamp_at(), "t", 2.0, delay)
        for delay in (5, 86_400, 100_000)
    ]
    upkeep.restate_late_samples(
        spark, make_fleet(metric_samples=samples[:2]), output_dir=out
    )
    stored_df = upkeep.restate_late_samples(
        spark, make_fleet(metric_samples=samples), output_dir=out
    )
    assert stored_df.select("units", "first_units", "restatements").collect() == [
        (6, 2, 1)
    ]


def test_rollup_rebuild_overwrites_only_requested_date_partitions(
    spark, awkward_dir, out
):
    upkeep.usage_rollup_tiers(spark, awkward_dir, out)
    mtimes_before = get_file_mtimes(f"{out}/tiers")
    rollups_df = upkeep.usage_rollup_tiers(
        spark, awkward_dir, out, only_date=date(2024, 3, 10)
    )
    assert_same_rows(
        rollups_df, run_sql(awkward_dir, build_statement("usage_rollup_tiers"))
    )
    expected_partitions = {
        f"period_seconds={period}/day=2024-03-10" for period in (300, 3600, 86400)
    }
    assert (
        get_rewritten_partitions(mtimes_before, get_file_mtimes(f"{out}/tiers"))
        == expected_partitions
    )


def test_backfill_skips_completed_dates_unless_rerun_is_requested(
    spark, awkward_dir, out
):
    upkeep.advice_history_backfill(spark, awkward_dir, output_dir=out, runs=6)
    mtimes_before = get_file_mtimes(f"{out}/history")
    history_df = upkeep.advice_history_backfill(
        spark, awkward_dir, output_dir=out, rerun=[date(2024, 3, 12)]
    )
    assert_same_rows(
        history_df, run_sql(awkward_dir, build_statement("advice_history_backfill"))
    )
    assert get_rewritten_partitions(
        mtimes_before, get_file_mtimes(f"{out}/history")
    ) == {f"run_date=2024-03-{day}" for day in ("08", "09", "12")}
