"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. A node's
smallest neighbour is found by aggregation, so adjacency lists are never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.operators.joins import join_totals
from loadledger.sources.workspace import checkpoint


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (
        F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
        for a, b in (("node", "root"), ("root", "node"))
    )
    return edges.select(F.inline(F.array(*directions)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself if it has no smaller one."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = join_totals(edges, min_neighbours, "root", how="left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_totals(edges, min_neighbours, "node")
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    smaller_neighbours = F.count_if(F.col("other") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(((smaller_neighbours > 0) & (F.count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own."""
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = checkpoint(oriented_edges.filter(F.col("node") != F.col("root")).distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges
