"""Logistic regression models, fitted with MLlib, stored as a table of weights and scored by a column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadledger.functions.numbers import total
from loadledger.operators.joins import create_literal_df
from loadledger.sources.workspace import cached

INTERCEPT = "intercept"
RIDGE = 1e-4

_MODEL_SCHEMA = "feature string, weight double"
# Task completion order affects the low-order bits of the weights, so round them for reproducibility.
_WEIGHT_DECIMALS = 6
_MAX_LOG_ODDS = 30
_BINS_PER_LOG_ODD = 200

Weights = Mapping[str, float]


def fit(cases: DataFrame, features: Sequence[str], label: str) -> Weights:
    """Fit a logistic regression for the boolean ``label`` column.

    One pseudo-observation of weight 0.5 per class acts as a prior, so single-class or empty input can be fitted too.
    """
    observed = cases.select(
        F.array(*features).cast("array<double>"),
        F.col(label).cast("double"),
        F.lit(1.0),
    )
    prior = cases.sparkSession.range(0, 2, 1, 1).select(
        F.array_repeat(F.lit(0.0), len(features)),
        F.col("id").cast("double"),
        F.lit(0.5),
    )
    df = (
        observed.union(prior)
        .toDF("features", "label", "weight")
        .withColumn("features", array_to_vector("features"))
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE, weightCol="weight", tol=1e-3
    )
    with cached(df) as training:
        model = regression.fit(training)
    weights = {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray().tolist())),
    }
    return {
        feature: float(f"{weight:.{_WEIGHT_DECIMALS}f}")
        for feature, weight in weights.items()
    }


def predict_probability(weights: Weights) -> Column:
    """Return an expression that computes the predicted probability from a row's feature columns."""
    terms = (
        F.col(feature) * weight
        for feature, weight in sorted(weights.items())
        if feature != INTERCEPT
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(weights[INTERCEPT]))))


def save_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    create_literal_df(spark, list(weights.items()), _MODEL_SCHEMA).write.mode(
        "overwrite"
    ).parquet(path)


def load_weights(spark: SparkSession, path: str) -> Weights:
    return dict(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, label: str
) -> DataFrame:
    """Return one row with the case count, positive count, Brier score and ROC AUC.

    Cases are first aggregated into at most 12,001 log-odds bins; those in the same bin count as ties.
    """
    probability = F.col(probability_col)
    outcome = F.col(label)
    log_odds = F.log(probability + 1e-300) - F.log(1 - probability + 1e-300)
    clipped = F.greatest(F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS))
    bins = predictions.groupBy(F.floor(clipped * _BINS_PER_LOG_ODD).alias("bin")).agg(
        F.count_if(outcome).alias("hits"),
        F.count_if(~outcome).alias("misses"),
        F.sum((probability - outcome.cast("double")) ** 2).alias("squared_error"),
    )
    positives = F.col("hits")
    negatives = F.col("misses")
    return bins.withColumn(
        "outranked", F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    ).agg(
        total(positives + negatives).alias("cases"),
        total(positives).alias("positives"),
        (F.sum("squared_error") / F.sum(positives + negatives)).alias("brier_score"),
        F.try_divide(
            F.sum(positives * F.col("outranked")),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("roc_auc"),
    )
