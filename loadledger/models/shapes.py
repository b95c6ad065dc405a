"""Cluster workloads by their hourly load profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.functions.clock import hour_of_day
from loadledger.functions.metrics import CONSUMED
from loadledger.functions.numbers import array_sum, total
from loadledger.operators.joins import create_literal_df
from loadledger.operators.usage import filter_valid_samples

HOURS = range(24)
_CENTRE_SCHEMA = "cluster_id bigint, centre array<double>"
_SHAPES_PER_TASK = 200_000
_MIN_TASKS = 8
_SEED = 7

Centres = Sequence[Sequence[float]]


def compute_day_shapes(samples: DataFrame) -> DataFrame:
    """Compute ``day_shape``, the fraction of load in each UTC hour of the day, for each active resource."""
    hourly_units = F.array(
        *(total(F.when(F.col("hour") == hour, F.col("unit"))) for hour in HOURS)
    )
    return (
        filter_valid_samples(samples, CONSUMED)
        .filter(F.col("unit") > 0)
        .groupBy("name", hour_of_day("ts").alias("hour"))
        .agg(F.sum("unit").alias("unit"))
        .groupBy("name")
        .agg(hourly_units.alias("hourly"), F.sum("unit").alias("units"))
        .select(
            "name",
            F.transform("hourly", lambda units: units / F.col("units")).alias(
                "day_shape"
            ),
        )
    )


def fit_centres(shapes: DataFrame, num_clusters: int) -> Centres:
    """Fit up to ``num_clusters`` k-means centres. ``shapes`` is read several times, so checkpoint it first."""
    row_count = shapes.count()
    if not row_count:
        return []
    # Even with a seed, initialization depends on partitioning and row order, so make both deterministic.
    partitioned = shapes.repartition(
        _MIN_TASKS + row_count // _SHAPES_PER_TASK, "name"
    ).sortWithinPartitions("name")
    vectors = partitioned.select(array_to_vector("day_shape").alias("features"))
    model = KMeans(k=num_clusters, seed=_SEED, maxIter=100, tol=1e-4).fit(vectors)
    return sorted(centre.tolist() for centre in model.clusterCenters())


def save_centres(spark: SparkSession, centres: Centres, path: str) -> None:
    create_literal_df(spark, list(enumerate(centres)), _CENTRE_SCHEMA).write.mode(
        "overwrite"
    ).parquet(path)


def load_centres(spark: SparkSession, path: str) -> Centres:
    return [
        centre
        for _, centre in sorted(
            spark.read.schema(_CENTRE_SCHEMA).parquet(path).collect()
        )
    ]


def _distance_to(point: Column | str) -> Column:
    return F.sqrt(
        array_sum(F.zip_with("day_shape", point, lambda x, y: (x - y) * (x - y)))
    )


def assign_clusters(shapes: DataFrame, centres: Centres) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centre. Also works for resources not seen in training."""
    distances = F.transform(
        F.lit([list(centre) for centre in centres]).cast("array<array<double>>"),
        _distance_to,
    )
    return shapes.withColumn(
        "cluster_id", F.array_position(distances, F.array_min(distances)) - 1
    )


def with_distance_to_mean(members: DataFrame) -> DataFrame:
    """Add each resource's Euclidean ``distance`` to its cluster's mean load profile."""
    mean_shape = F.array(*(F.avg(F.col("day_shape")[hour]) for hour in HOURS))
    # Safe to broadcast: there is only one row per cluster.
    means = F.broadcast(members.groupBy("cluster_id").agg(mean_shape.alias("mean")))
    return members.join(means, "cluster_id").select(
        *members.columns, _distance_to("mean").alias("distance")
    )
