"""Jobs that train models on the fleet's history. Results are deterministic for the same input data."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.config import DEFAULT_END, DEFAULTS, Analysis, Lookback
from loadledger.functions.clock import timestamp_literal
from loadledger.functions.modes import ONDEMAND_MODE
from loadledger.functions.names import base_table
from loadledger.models import first_day, forecast, logistic, outlook, shapes, throttling
from loadledger.operators.advice import ADVICE_KEY, recommend_modes
from loadledger.operators.backtest import backtest_hours
from loadledger.operators.ledger import price_hours
from loadledger.operators.timeline import pack_timelines
from loadledger.operators.usage import fill_missing_usage
from loadledger.plans.fleet import Fleet
from loadledger.sources.csv_reports import write_report
from loadledger.sources.tables import has_table, read_samples
from loadledger.sources.workspace import checkpoint, resolve_output_dir
from loadledger.threads import run_concurrently

FORECAST_TRAINING = Lookback(days=12, end=DEFAULT_END - timedelta(days=2))
THROTTLING_TRAINED_UNTIL = DEFAULT_END - timedelta(days=4)
ARCHIVE_ANALYSIS = Analysis(lookback=Lookback(days=72))


def forecast_hourly_load(
    spark: SparkSession,
    data_dir: str,
    lookback: Lookback = FORECAST_TRAINING,
    horizon_days: int = 2,
    output_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Forecast each busy series' hourly units for the days after ``lookback``, and return them with the actuals.

    Also reports the mean error of the forecast and of a naive baseline that repeats the last training day.
    """
    forecasts = checkpoint(
        forecast.forecast_series(
            read_samples(spark, data_dir, table_name), lookback, horizon_days
        )
    )
    write_report(
        forecast.forecast_errors(forecasts),
        f"{resolve_output_dir(spark, 'forecast', output_dir)}/quality",
    )
    return forecast.explode_forecast_hours(forecasts, lookback)


def cluster_workload_shapes(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 6,
    output_dir: str | None = None,
    table_name: str | None = None,
    lookback: Lookback | None = None,
) -> DataFrame:
    """Cluster resources by daily load shape, so that each cluster can share a scaling policy.

    The centroids are saved so that new resources can be assigned with ``shapes.assign_clusters``.
    """
    day_shapes = checkpoint(
        shapes.compute_day_shapes(read_samples(spark, data_dir, table_name, lookback))
    )
    centroids = shapes.fit_centres(day_shapes, clusters)
    shapes.save_centres(
        spark, centroids, f"{resolve_output_dir(spark, 'clusters', output_dir)}/centres"
    )
    return shapes.with_distance_to_mean(
        checkpoint(shapes.assign_clusters(day_shapes, centroids))
    )


def predict_throttling(
    spark: SparkSession,
    data_dir: str,
    trained_until: datetime = THROTTLING_TRAINED_UNTIL,
    output_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Predict the throttling risk of each provisioned hour from ``trained_until`` onwards.

    Features use only data available before the hour starts. The model is saved and reloaded for
    scoring, and its evaluation metrics on the holdout hours are written as a report.
    """
    base_dir = resolve_output_dir(spark, "throttling", output_dir)
    examples = checkpoint(
        throttling.build_throttling_cases(read_samples(spark, data_dir, table_name))
    )
    feature_cols = [
        column for column in examples.columns if column not in throttling.CASE_COLUMNS
    ]
    is_holdout = F.col("hour_start") >= timestamp_literal(
        Lookback(end=trained_until).end_second
    )
    logistic.save_weights(
        spark,
        logistic.fit(examples.filter(~is_holdout), feature_cols, "throttled"),
        f"{base_dir}/model",
    )

    risk = logistic.predict_probability(
        logistic.load_weights(spark, f"{base_dir}/model")
    )
    predictions = examples.filter(is_holdout).select(
        *throttling.CASE_COLUMNS, risk.alias("risk")
    )
    write_report(
        logistic.evaluate_predictions(predictions, "risk", "throttled"),
        f"{base_dir}/quality",
    )
    return predictions


def early_mode_classifier(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    folds: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that the full analysis recommends on-demand, from a resource's first day of traffic.

    Predictions and reported metrics are out-of-fold, with cross-validation folds grouped by table.
    A model fitted on all rows is saved for scoring new resources.
    """
    base_dir = resolve_output_dir(spark, "early-advice", output_dir)
    timelines = checkpoint(Fleet(spark, data_dir, analysis).timelines())
    hourly_costs = price_hours(
        backtest_hours(timelines, analysis.policy), analysis.rates
    )
    labelled = (
        recommend_modes(hourly_costs, analysis.retune_threshold)
        .withColumn("ondemand_advised", F.col("recommended_mode") == ONDEMAND_MODE)
        .join(first_day.first_day_features(timelines, analysis), ADVICE_KEY)
    )
    examples = checkpoint(first_day.with_folds(checkpoint(labelled), folds))

    fold = F.col("fold")
    training_sets = [
        examples,
        *(examples.filter(fold != fold_id) for fold_id in range(folds)),
    ]
    fit_tasks = (
        partial(logistic.fit, train_df, first_day.FEATURES, "ondemand_advised")
        for train_df in training_sets
    )
    full_model, *fold_models = run_concurrently(spark, *fit_tasks)
    logistic.save_weights(spark, full_model, f"{base_dir}/model")

    probability = F.coalesce(
        *(
            F.when(fold == fold_id, logistic.predict_probability(model))
            for fold_id, model in enumerate(fold_models)
        )
    )
    predictions = examples.select(
        *ADVICE_KEY,
        "base_table_name",
        "ondemand_advised",
        fold,
        probability.alias("ondemand_probability"),
    )
    write_report(
        logistic.evaluate_predictions(
            predictions, "ondemand_probability", "ondemand_advised"
        ),
        f"{base_dir}/quality",
    )
    return predictions


def forward_looking_advice(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = DEFAULTS,
    horizon_days: int = 30,
    months: int = 200,
) -> DataFrame:
    """Recommend each table's billing mode for the coming month from forecast traffic.

    Includes the confidence that the recommendation saves money. Minutes missing from the metrics
    are filled from the usage archive, if one exists.
    """
    fleet = Fleet(spark, data_dir, analysis)
    usage = fleet.usage()
    if has_table(spark, data_dir, "usage_archive"):
        usage = fill_missing_usage(usage, fleet.archived_usage())
    return outlook.forecast_advice(
        pack_timelines(usage),
        checkpoint(fleet.settings()),
        analysis,
        horizon_days,
        months,
    )


def forward_advice_outcomes(
    spark: SparkSession,
    data_dir: str,
    analysis: Analysis = ARCHIVE_ANALYSIS,
    horizon_days: int = 30,
    months: int = 200,
) -> DataFrame:
    """Backtest the forward-looking advice on the usage archive, and compare it with actual outcomes.

    The last ``horizon_days`` of the lookback window are held out, and the advice uses only the earlier days.
    """
    fleet = Fleet(spark, data_dir, analysis)
    lookback = analysis.lookback
    train_fleet = fleet.over(
        Lookback(
            lookback.days - horizon_days, lookback.end - timedelta(days=horizon_days)
        )
    )
    holdout_fleet = fleet.over(Lookback(horizon_days, lookback.end))
    train_timelines = checkpoint(pack_timelines(train_fleet.archived_usage()))
    settings = checkpoint(
        fleet.settings().join(
            train_timelines.select(base_table()), "base_table_name", "left_semi"
        )
    )
    advice = outlook.forecast_advice(
        train_timelines, settings, train_fleet.analysis, horizon_days, months
    )
    holdout_timelines = pack_timelines(holdout_fleet.archived_usage()).join(
        train_timelines.select("name"), "name", "full"
    )
    return outlook.with_outcomes(
        advice, holdout_timelines, settings, holdout_fleet.analysis
    )
