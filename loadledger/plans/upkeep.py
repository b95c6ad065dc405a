"""Jobs that maintain stored tables. Each can be safely interrupted and rerun with the same ``output_dir``."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadledger.config import DEFAULTS, Analysis, Lookback, RateCard
from loadledger.functions.clock import DAY, next_midnight, utc_date, in_lookback
from loadledger.functions.metrics import CONSUMED
from loadledger.operators.advice import (
    recommend_by_run_date,
    with_recommendation_changes,
)
from loadledger.operators.catalog import (
    changes_to_entries,
    listings_to_entries,
    get_active_tables,
    merge_entries,
)
from loadledger.operators.quality import deduplicate_samples, get_rejected_samples
from loadledger.operators.responses import FETCH_ORDER, POINT_KEY, flatten_responses
from loadledger.operators.resumable import (
    INSTALMENT_COLUMNS,
    backtest_instalment,
    instalment_totals,
)
from loadledger.operators.rollups import (
    RESTATED_COLUMNS,
    aggregate_hourly_by_load_date,
    restate_hours,
    build_rollup_tiers,
)
from loadledger.operators.timeline import pack_timelines
from loadledger.operators.upserts import make_latest_version_upsert
from loadledger.plans.fleet import Fleet
from loadledger.sources.folders import Progress
from loadledger.sources.loads import split_into_loads
from loadledger.sources.stored import ParquetTable, overwrite_table
from loadledger.sources.tables import read_samples, read_table
from loadledger.sources.workspace import (
    checkpoint,
    resolve_output_dir,
    write_staging_table,
)

WEEKLY_ANALYSIS = Analysis(lookback=Lookback(days=7))

_ADVICE_HISTORY_COLUMNS = (
    "run_date date, index_name string, metric_name string, est_provisioned_cost double, "
    "current_provisioned_cost double, ondemand_cost double, recommended_mode string"
)


def _collect_distinct_dates(df: DataFrame, date_col: str) -> list[date]:
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def _get_last_completed_date(progress: Progress) -> date | None:
    return max(map(date.fromisoformat, progress.done()), default=None)


def _is_pending_date(ts_col: str, progress: Progress, through: date | None) -> Column:
    """Build a predicate that ``ts_col`` falls after the last completed date and no later than ``through``."""
    is_pending = F.lit(True)
    if last_completed_date := _get_last_completed_date(progress):
        is_pending &= F.col(ts_col) >= next_midnight(last_completed_date)
    if through:
        is_pending &= F.col(ts_col) < next_midnight(through)
    return is_pending


def ingest_metric_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated valid samples partitioned by UTC date, and quarantine rejected rows with a reason.

    Both tables are rebuilt from all raw samples, so reruns are idempotent.
    """
    base_dir = resolve_output_dir(spark, "ingest", output_dir)
    samples = read_samples(spark, data_dir)
    overwrite_table(get_rejected_samples(samples), f"{base_dir}/quarantine")
    return overwrite_table(
        deduplicate_samples(samples),
        f"{base_dir}/samples",
        "sample_date",
        rebalance=False,
    )


def merge_metric_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert polled responses into the data point history, keeping the latest fetch of each point."""

    def flatten_with_date(responses: DataFrame) -> DataFrame:
        return flatten_responses(responses).withColumn("day", utc_date("ts"))

    responses = read_table(spark, data_dir, "metric_responses")
    history = ParquetTable.like(
        flatten_with_date(responses),
        f"{resolve_output_dir(spark, 'responses', output_dir)}/history",
        "day",
    )
    for batch in split_into_loads(responses, "response_id", loads):
        history.merge(
            flatten_with_date(batch),
            make_latest_version_upsert(POINT_KEY, [*FETCH_ORDER, "unit"]),
        )
    return history.read().drop("day")


def merge_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = 2,
    buckets: int = 8,
) -> DataFrame:
    """Apply the change log of inserts, updates and deletes to the stored catalog.

    Each load rewrites only the hash buckets it touches. ``buckets`` must not change once the catalog exists.
    """
    snapshot = listings_to_entries(
        read_table(spark, data_dir, "table_catalog"), buckets
    )
    catalog = ParquetTable.like(
        snapshot,
        f"{resolve_output_dir(spark, 'catalog', output_dir)}/catalog",
        "bucket",
    )
    catalog.merge(snapshot, merge_entries)
    for batch in split_into_loads(
        read_table(spark, data_dir, "catalog_changes"), "change_id", loads
    ):
        catalog.merge(changes_to_entries(batch, buckets), merge_entries)
    return get_active_tables(catalog.read())


def restate_late_samples(
    spark: SparkSession,
    data_dir: str,
    rates: RateCard = DEFAULTS.rates,
    output_dir: str | None = None,
    through: date | None = None,
    loads_per_merge: int = 7,
) -> DataFrame:
    """Merge daily loads into the hourly usage table, restating the hours affected by late-arriving samples.

    A load is all samples received on one UTC date. Pending loads are merged oldest first, up to
    ``through``. The latest load may be incomplete, so the next run merges it again. A backlog is
    processed in batches of ``loads_per_merge`` to avoid rewriting a day's partition once per load.
    """
    base_dir = resolve_output_dir(spark, "restate", output_dir)
    progress = Progress(spark, f"{base_dir}/applied_loads")
    hourly_table = ParquetTable(
        spark, f"{base_dir}/hourly_usage", StructType.fromDDL(RESTATED_COLUMNS), ["day"]
    )
    samples = read_samples(spark, data_dir).filter(
        _is_pending_date("received_at", progress, through)
    )
    staged_usage = write_staging_table(
        aggregate_hourly_by_load_date(samples), "load_date"
    )
    pending_dates = _collect_distinct_dates(staged_usage, "load_date")
    for load_dates in batched(pending_dates, loads_per_merge):
        hourly_table.merge(
            staged_usage.filter(F.col("load_date").isin(*load_dates)),
            partial(restate_hours, rates=rates),
        )
        for load_date in load_dates:
            if load_date < pending_dates[-1]:
                progress.mark_done(load_date)
    return hourly_table.read().drop("loads", "day")


def usage_rollup_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Write five-minute, hourly and daily totals and peaks. If ``only_date`` is set, rebuild only that date."""
    samples = read_samples(spark, data_dir)
    if only_date:
        samples = samples.filter(
            in_lookback("ts", Lookback.until(only_date + timedelta(days=1), days=1))
        )
    rollups = build_rollup_tiers(samples).withColumn("day", utc_date("bucket_start"))
    table = ParquetTable.like(
        rollups,
        f"{resolve_output_dir(spark, 'rollup', output_dir)}/tiers",
        "period_seconds",
        "day",
    )
    table.replace_partitions(rollups)
    return table.read().drop("day")


def get_daily_backtest_table(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Return the table written by ``resume_daily_backtest``, which holds estimates and state per day and resource."""
    schema = StructType.fromDDL(f"{INSTALMENT_COLUMNS}, run_date date")
    return ParquetTable(spark, f"{output_dir}/backtest", schema, ["run_date"])


def resume_daily_backtest(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Run the backtest incrementally, one UTC day at a time up to ``through``, and return daily totals.

    Each day reads its own usage, the previous day's state, and any stored read or write minutes that are
    still unpaired. A day's estimates and state are written together as one partition, and completed days
    are skipped.
    """
    if analysis.lookback.end_second % DAY:
        raise ValueError(
            "only whole days can be finished, so the look-back must end at UTC midnight"
        )
    base_dir = resolve_output_dir(spark, "daily-backtest", output_dir)
    progress = Progress(spark, f"{base_dir}/finished_days")
    table = get_daily_backtest_table(spark, base_dir)
    usage = Fleet(spark, data_dir, analysis).usage(
        CONSUMED.matches() & _is_pending_date("ts", progress, through)
    )
    timelines = write_staging_table(
        pack_timelines(usage.withColumn("run_date", utc_date("ts")), "run_date"),
        "run_date",
    )

    last_completed_date = _get_last_completed_date(progress)
    for run_date in _collect_distinct_dates(timelines, "run_date"):
        day_timelines = timelines.filter(F.col("run_date") == run_date).drop("run_date")
        previous_state = table.read_partition(last_completed_date)
        history = table.read().filter(F.col("run_date") < run_date)
        table.write_partition(
            run_date,
            backtest_instalment(
                day_timelines, previous_state, history, analysis.policy
            ),
        )
        progress.mark_done(run_date)
        last_completed_date = run_date
    return instalment_totals(table.read(), "run_date")


def advice_history_backfill(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = WEEKLY_ANALYSIS,
    output_dir: str | None = None,
    runs: int = 8,
    rerun: Collection[date] = (),
) -> DataFrame:
    """Backfill the advice for the last ``runs`` daily runs, and flag day-over-day recommendation changes.

    ``analysis`` configures the latest run. Completed dates are skipped unless listed in ``rerun``. Pending
    runs share one scan and one shuffle, but each pairs and backtests its own window independently.
    """
    base_dir = resolve_output_dir(spark, "advice-history", output_dir)
    progress = Progress(spark, f"{base_dir}/finished_runs")
    history = ParquetTable(
        spark,
        f"{base_dir}/history",
        StructType.fromDDL(_ADVICE_HISTORY_COLUMNS),
        ["run_date"],
    )
    run_dates = (
        analysis.lookback.end.date() - timedelta(days=offset) for offset in range(runs)
    )
    pending_dates = sorted(
        {
            *rerun,
            *(run_date for run_date in run_dates if not progress.is_done(run_date)),
        }
    )
    if pending_dates:
        combined_lookback = Lookback.until(
            pending_dates[-1],
            (pending_dates[-1] - pending_dates[0]).days + analysis.lookback.days,
        )
        timelines = Fleet(spark, data_dir, analysis).over(combined_lookback).timelines()
        advice = checkpoint(recommend_by_run_date(timelines, pending_dates, analysis))
        history.replace_partitions(advice)
        for run_date in rerun:
            if advice.filter(F.col("run_date") == run_date).isEmpty():
                history.write_partition(run_date, advice.limit(0))
        for run_date in pending_dates:
            progress.mark_done(run_date)
    return with_recommendation_changes(history.read())
