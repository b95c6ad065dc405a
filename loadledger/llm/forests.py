"""Reduce edges to spanning forests within each partition, so finding connected components takes few iterations."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadledger.llm.batches import map_arrow_partitions
from loadledger.operators.components import find_connected_components
from loadledger.sources.workspace import write_staging_table

EDGE_SCHEMA = "node long, root long"
LINKS_AT_ONCE = 500_000


def _to_star_edges(links: np.ndarray) -> np.ndarray:
    """Convert a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(links.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]


def spanning_forests(links: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield spanning forests that preserve connected components, buffering about ``LINKS_AT_ONCE`` edges at a time."""
    buffer, num_edges = [], 0
    for batch in links:
        buffer.append(batch)
        num_edges += batch.shape[1]
        if num_edges >= LINKS_AT_ONCE:
            buffer = [_to_star_edges(np.hstack(buffer))]
            num_edges = buffer[0].shape[1]
            if num_edges >= LINKS_AT_ONCE / 2:
                yield buffer.pop()
                num_edges = 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return spanning_forests(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def find_component_roots(
    links: DataFrame, links_per_task: int = LINKS_AT_ONCE
) -> DataFrame:
    """Map each ``node`` in ``links`` to its ``root``, the smallest node in its component. Roots get no row.

    Edges are first range-partitioned by root and contracted locally. Partition size is bounded, so a
    root's edges may be split. Distributed star contraction then merges components across partitions.
    """
    links = write_staging_table(links)
    num_partitions = max(math.ceil(links.count() / links_per_task), 1)
    contracted = map_arrow_partitions(
        links.repartitionByRange(num_partitions, "root", "node"),
        _contract_edges,
        EDGE_SCHEMA,
    )
    return find_connected_components(contracted, "node", "root")
