"""Tests for model quality on held-out data, absence of data leakage, and reproducibility."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadledger import Analysis, Lookback
from loadledger.config import DEFAULTS
from loadledger.functions.metrics import CONSUMED, PROVISIONED, THROTTLED
from loadledger.models import first_day, logistic, shapes
from loadledger.plans import predictions
from loadledger.plans.fleet import Fleet
from loadledger.statements import build_statement
from tests.awkward_fleet import make_edge_case_tables
from tests.compare import assert_same_rows, run_sql
from tests.fleets import timestamp_at, make_catalog_entries, make_minute_samples, sample

EDGE_CASE_TABLES = make_edge_case_tables()


def roc_auc(scores, labels):
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def read_quality_report(spark, output_dir):
    return spark.read.csv(
        f"{output_dir}/quality", header=True, inferSchema=True
    ).first()


def filter_samples_before(samples, cutoff):
    return [row for row in samples if row[1] and row[1] < cutoff]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, make_fleet, out):
    rng = random.Random(7)
    samples = EDGE_CASE_TABLES["metric_samples"] + [
        sample(
            CONSUMED.read,
            timestamp_at(hours=hour),
            f"t{n}",
            (2 + math.sin(hour * math.pi / 12 + n)) * rng.randint(50, 150),
        )
        for n in range(30)
        for hour in range(336)
        if rng.random() < 0.9
    ]
    samples += [
        sample(CONSUMED.read, timestamp_at(hours=hour), f"only-{n}", 5.0)
        for n in (143, 144)
        for hour in range(n)
    ]
    data_dir = make_fleet(metric_samples=samples)
    forecast_df = predictions.forecast_hourly_load(spark, data_dir, output_dir=out)
    forecast_pdf = forecast_df.toArrow().to_pandas()
    assert set(forecast_pdf["name"]) >= {
        "t0",
        "tide-a",
        "only-144",
    } and "only-143" not in set(forecast_pdf["name"])
    assert (forecast_pdf.groupby(["name", "metric_name"]).size() == 48).all()
    assert (
        np.isfinite(forecast_pdf["predicted_units"]).all()
        and (forecast_pdf["predicted_units"] >= 0).all()
    )

    hourly_pdf = run_sql(data_dir, build_statement("hour_loads")).to_pandas()
    hourly_pdf["hour"] = (
        hourly_pdf["hour_start"] - timestamp_at().replace(tzinfo=None)
    ).dt.total_seconds() // 3600
    curves = hourly_pdf.pivot(
        index=["name", "metric_name"], columns="hour", values="units"
    ).reindex(columns=range(336))
    actual, predicted = (
        forecast_pdf.pivot(
            index=["name", "metric_name"], columns="hour_start", values=column
        )
        for column in ("actual_units", "predicted_units")
    )
    curves = curves.loc[actual.index].fillna(0).to_numpy()
    assert actual.to_numpy() == pytest.approx(curves[:, 288:])
    model_error, baseline_error = (
        (
            np.abs(forecast - curves[:, 288:]).mean(axis=1)
            / curves[:, :288].mean(axis=1)
        ).mean()
        for forecast in (predicted.to_numpy(), np.tile(curves[:, 264:288], 2))
    )
    assert model_error < baseline_error
    assert read_quality_report(spark, out) == pytest.approx(
        (len(curves), model_error, baseline_error)
    )

    train_only_forecast_df = predictions.forecast_hourly_load(
        spark,
        make_fleet(
            metric_samples=filter_samples_before(samples, timestamp_at(days=12))
        ),
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_units"),
        forecast_df.drop("actual_units"),
        tolerance=0,
    )


def test_clustering_groups_daily_shapes_regardless_of_scale(spark, make_fleet, out):
    rng = random.Random(8)
    samples = EDGE_CASE_TABLES["metric_samples"] + [
        sample(
            CONSUMED.write,
            timestamp_at(hours=n % 4 * 6 + hour),
            f"t{n}",
            float(rng.randint(90, 110) * 10 ** (n % 3)),
        )
        for n in range(160)
        for hour in range(4)
    ]
    data_dir = make_fleet(metric_samples=samples)
    clustered_df = predictions.cluster_workload_shapes(spark, data_dir, output_dir=out)
    clustered_pdf = clustered_df.toPandas().set_index("name")
    points = np.stack(clustered_pdf["day_shape"])
    labels = clustered_pdf["cluster_id"].to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert "zeroes" not in clustered_pdf.index
    assert points.sum(axis=1) == pytest.approx(1)
    assert clustered_pdf["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(clustered_pdf)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (clustered_pdf["distance"] ** 2).sum() <= 0.75 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert len({(n % 4, clustered_pdf["cluster_id"][f"t{n}"]) for n in range(160)}) == 4

    saved_centroids = shapes.load_centres(spark, f"{out}/centres")
    assigned_df = shapes.assign_clusters(
        clustered_df.select("name", "day_shape"), saved_centroids
    )
    assert_same_rows(assigned_df, clustered_df.drop("distance"))
    assert_same_rows(
        predictions.cluster_workload_shapes(
            spark, make_fleet(metric_samples=samples[::-1])
        ),
        clustered_df,
    )


def test_throttling_is_predicted_from_earlier_hours_only(spark, make_fleet, out):
    rng = random.Random(9)
    samples = list(EDGE_CASE_TABLES["metric_samples"])
    for n in range(25):
        for hour in range(180 if n else 250, 290):
            utilization = (
                (0.3 + n / 40)
                * (1 + 0.6 * math.sin(hour * math.pi / 12 + n))
                * rng.uniform(0.8, 1.2)
            )
            samples += [
                sample(PROVISIONED.read, timestamp_at(hours=hour), f"t{n}", 10.0),
                sample(
                    CONSUMED.read,
                    timestamp_at(hours=hour, minutes=rng.randrange(60)),
                    f"t{n}",
                    float(int(utilization * 36_000)),
                ),
                sample(
                    THROTTLED.read,
                    timestamp_at(hours=hour, minutes=30),
                    f"t{n}",
                    float(utilization > 1),
                ),
            ]
    scored_df = predictions.predict_throttling(
        spark, make_fleet(metric_samples=samples), output_dir=out
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf["risk"].between(0, 1).all()
    assert (scored_pdf["name"] == "t0").sum() == 40 and (
        scored_pdf["name"] == "t1"
    ).sum() == 50
    assert roc_auc(scored_pdf["risk"], scored_pdf["throttled"]) >= 0.8
    assert read_quality_report(spark, out).roc_auc == pytest.approx(
        roc_auc(scored_pdf["risk"], scored_pdf["throttled"]), abs=1e-3
    )

    cutoff = timestamp_at(hours=260)
    altered_samples = filter_samples_before(samples, cutoff) + [
        sample(PROVISIONED.read, cutoff, f"t{n}", 999.0) for n in range(25)
    ]
    rescored_df = predictions.predict_throttling(
        spark, make_fleet(metric_samples=altered_samples)
    )
    cutoff_hour_filter = (F.col("hour_start") == cutoff) & F.col("name").rlike(
        r"^t\d+$"
    )
    assert rescored_df.where(cutoff_hour_filter).count() == 25
    assert_same_rows(
        *(
            df.where(cutoff_hour_filter).drop("throttled")
            for df in (rescored_df, scored_df)
        ),
        tolerance=0,
    )


def test_predicts_risk_when_history_has_no_throttling(spark, make_fleet):
    samples = [
        sample(PROVISIONED.write, timestamp_at(days=day), "t", 5.0) for day in range(12)
    ]
    risks = [
        row.risk
        for row in predictions.predict_throttling(
            spark, make_fleet(metric_samples=samples)
        ).collect()
    ]
    assert len(risks) == 2 and all(0 <= risk < 0.5 for risk in risks)


def test_first_day_features_predict_recommended_mode_for_unseen_tables(
    spark, make_fleet, out
):
    rng = random.Random(10)
    names = [f"t{n // 2}" + ":i" * (n % 2) for n in range(120)]
    first_day_samples = []
    later_samples = []
    for name in names:
        base_rate = 10 ** rng.uniform(-2, 1.5)
        for day, rows in (
            (2, first_day_samples),
            (3, later_samples),
            (9, later_samples),
        ):
            rates = [base_rate * rng.uniform(0.4, 2.5)] * 40
            rows += make_minute_samples(name, rates, rates, timestamp_at(days=day))
    catalog = EDGE_CASE_TABLES["metric_catalog"] + make_catalog_entries(*names)
    data_dir = make_fleet(
        metric_samples=EDGE_CASE_TABLES["metric_samples"]
        + first_day_samples
        + later_samples,
        metric_catalog=catalog,
    )
    scored_df = predictions.early_mode_classifier(spark, data_dir, output_dir=out)
    rows = scored_df.toPandas()

    labels_sql = "SELECT index_name, metric_name, recommended_mode = 'Ondemand' AS ondemand_advised FROM ({})"
    expected = run_sql(
        data_dir, labels_sql.format(build_statement("mode_recommendation"))
    )
    assert_same_rows(scored_df.select(*expected.schema.names), expected)
    assert (
        set(rows["fold"]) == set(range(5))
        and (rows.groupby("base_table_name")["fold"].nunique() == 1).all()
    )
    assert rows["ondemand_probability"].between(0, 1).all()
    assert roc_auc(rows["ondemand_probability"], rows["ondemand_advised"]) >= 0.85
    assert read_quality_report(spark, out).cases == len(rows)

    first_day_dir = make_fleet(
        metric_samples=EDGE_CASE_TABLES["metric_samples"] + first_day_samples,
        metric_catalog=catalog,
    )
    features_df = first_day.first_day_features(
        Fleet(spark, first_day_dir).timelines(), DEFAULTS
    )
    assert_same_rows(
        features_df,
        first_day.first_day_features(Fleet(spark, data_dir).timelines(), DEFAULTS),
    )
    saved_weights = logistic.load_weights(spark, f"{out}/model")
    rescored_pdf = (
        features_df.withColumn("chance", logistic.predict_probability(saved_weights))
        .toPandas()
        .merge(rows)
    )
    assert roc_auc(rescored_pdf["chance"], rescored_pdf["ondemand_advised"]) >= 0.85


def test_forward_advice_matches_holdout_week_and_lowers_confidence_near_break_even(
    spark, make_fleet
):
    rng = random.Random(11)
    # On-demand reads at 0.87 units per second cost about the same as the minimum provisioned read and write capacity.
    base_rates = {"busy": 60, "quiet": 0.05, "close": 0.9, "oversized": 20}
    samples = [
        sample(metric, timestamp_at(days=day), "oversized", 900.0)
        for metric in PROVISIONED
        for day in range(14)
    ]
    for name, base_rate in base_rates.items():
        for day in range(14):
            samples += make_minute_samples(
                name,
                [base_rate * rng.uniform(0.85, 1.15)] * 1440,
                [],
                timestamp_at(days=day),
            )
    data_dir = make_fleet(
        metric_samples=samples,
        metric_catalog=make_catalog_entries(*base_rates),
        table_catalog=[(name, None, None) for name in ("quiet", "oversized")],
    )
    first_week = Analysis(lookback=Lookback(7, timestamp_at(days=7)))
    advice_df = predictions.forward_looking_advice(
        spark, data_dir, first_week, horizon_days=7
    )
    advice_by_table = {row.base_table_name: row for row in advice_df.collect()}

    for name, mode in {
        "busy": "Provisioned",
        "quiet": "Ondemand",
        "oversized": "Provisioned_Modify",
    }.items():
        assert (
            advice_by_table[name].recommended_mode,
            advice_by_table[name].confidence,
        ) == (mode, 1)
        assert advice_by_table[name].expected_saving > 0
    assert 0.3 < advice_by_table["close"].confidence < 0.9

    errors = []
    for name, row in advice_by_table.items():
        read_costs = [
            (ts, units * 0.25e-6)
            for metric, ts, resource, units, _ in samples
            if (metric, resource) == (CONSUMED.read, name)
        ]
        train_cost, holdout_cost = (
            sum(
                cost
                for ts, cost in read_costs
                if (ts >= timestamp_at(days=7)) == is_holdout
            )
            for is_holdout in (False, True)
        )
        errors.append(abs(row.ondemand_cost / holdout_cost - 1))
        # Daily loads are sampled independently, so a forecast cannot be expected to beat repeating the training week.
        assert errors[-1] <= abs(train_cost / holdout_cost - 1) + 0.03
    assert np.mean(errors) <= 0.05


def test_forward_advice_covers_edge_case_tables_and_is_deterministic(
    spark, awkward_dir
):
    advice = predictions.forward_looking_advice(spark, awkward_dir).toArrow()
    advice_pdf = advice.to_pandas()
    assert {"", "unused", "reader"} <= set(
        advice_pdf["base_table_name"]
    ) and advice_pdf["base_table_name"].is_unique
    assert (
        advice_pdf.notna().all(axis=None)
        and advice_pdf["confidence"].between(0, 1).all()
    )
    assert_same_rows(predictions.forward_looking_advice(spark, awkward_dir), advice)


DAYS = np.arange(44)
HISTORIES = {
    "rising": 100 + 20.0 * DAYS,
    "falling": 1_000 - 20.0 * DAYS,
    "tenfold": np.where(DAYS < 10, 100.0, 1_000.0),
    "stopped": np.where(DAYS < 7, 1_000.0, 0.0),
    "weekly": np.where(DAYS % 7 == 3, 500.0, 0.0),
    "weekdays": np.where((DAYS + 4) % 7 < 5, 100.0, 30.0) * (1 + DAYS / 20),
}


def test_forward_advice_is_within_five_percent_on_holdout_month_with_changing_load(
    spark, make_fleet
):
    archive = [
        (
            CONSUMED.read,
            timestamp_at(days=int(day), minutes=minute),
            name,
            6_000 * load[day],
        )
        for name, load in HISTORIES.items()
        for day in np.flatnonzero(load)
        for minute in range(60, 120)
    ]
    analysis = Analysis(lookback=Lookback(44, timestamp_at(days=44)))
    outcomes = predictions.forward_advice_outcomes(
        spark, make_fleet(usage_archive=archive), analysis
    ).collect()
    assert sorted(row.base_table_name for row in outcomes) == sorted(HISTORIES)
    for row in outcomes:
        holdout_cost = HISTORIES[row.base_table_name][14:].sum() * 6_000 * 60 * 0.25e-6
        assert row.actual_ondemand_cost == pytest.approx(holdout_cost)
        assert row.expected_ondemand_cost == pytest.approx(holdout_cost, rel=0.05)
        assert row.expected_saving == pytest.approx(row.actual_saving, rel=0.05)
        assert row.paid_off and (row.recommended_mode == "Ondemand") == (
            row.base_table_name == "stopped"
        )


def test_confidence_matches_historical_success_rate(spark, sample_dir):
    outcomes_pdf = predictions.forward_advice_outcomes(spark, sample_dir).toPandas()
    assert len(outcomes_pdf) > 30
    assert outcomes_pdf["confidence"].mean() == pytest.approx(
        outcomes_pdf["paid_off"].mean(), abs=0.1
    )


def test_deduplicates_minutes_across_metrics_and_archive(spark, make_fleet):
    samples = [
        sample(CONSUMED.read, timestamp_at(days=day), "t", 4e6) for day in range(14)
    ]
    archive = [row[:4] for row in samples[:10]]
    data_dir = make_fleet(
        metric_samples=samples[5:],
        usage_archive=archive,
        metric_catalog=make_catalog_entries("t"),
    )
    assert predictions.forward_looking_advice(
        spark, data_dir
    ).first().ondemand_cost == pytest.approx(30, rel=0.03)
