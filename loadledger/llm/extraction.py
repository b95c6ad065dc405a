"""Extract the main text of web pages by diffing each against the pages with the nearest URLs.

Each page is compared with reference pages: those on the same host with the closest paths and the same
template. Text lines are aligned by longest common subsequence, and shared lines are removed. Markup
heuristics cover what a diff cannot: they remove boilerplate that varies between pages, such as adverts
and reader comments, and they preserve article prose that a neighbour happens to repeat.

Pages are range-partitioned by URL into equal-sized ranges, so large hosts do not cause skew. Each page
is parsed once and shuffled once, in compressed form. Pages near a range boundary are also replicated to
the adjacent range, which makes the result independent of the partitioning.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, islice, repeat
from typing import Any, NamedTuple

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.llm.alignment import lcs_positions
from loadledger.llm.batches import columns_ddl, map_arrow_partitions, slice_batches
from loadledger.llm.html_lines import (
    FURNITURE,
    PROSE,
    UNMARKED,
    Line,
    extract_text_lines,
)
from loadledger.operators.ranking import with_global_rank

REFERENCE_PAGES = 2
# Search this many pages on each side in URL order for reference pages, as a host may interleave many templates.
NEIGHBOUR_RADIUS = 32

_MAX_RANGES = 100_000
_PAGES_PER_BATCH = 256
_URL_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"
)


class Page(NamedTuple):
    page_id: Any
    url: str | None
    host: str
    path: str
    lines: list[Line]
    hashes: list[int]
    distinct_hashes: frozenset[int]
    is_lent: bool


def _page_sort_key() -> Column:
    """Return a string key that sorts pages by host and then path, with ``page_id`` as the tiebreaker."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return F.concat_ws(
        "\0",
        F.lower(host),
        path,
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
    )


def _compute_range_bounds(sort_keys: DataFrame) -> list[list[str]]:
    """Return the sort keys ``NEIGHBOUR_RADIUS`` before, at, and as far after the start of every range but the first."""
    ranked = with_global_rank(sort_keys.distinct(), ["place"])
    num_keys = ranked.count()
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_size = max(
        math.ceil(num_keys / min(num_partitions, _MAX_RANGES)), 8 * NEIGHBOUR_RADIUS
    )
    offset_col = (F.col("rank") - 1) % range_size
    bound_offsets = (range_size - NEIGHBOUR_RADIUS, 0, NEIGHBOUR_RADIUS)
    bounds = (
        ranked.filter(
            offset_col.isin(*bound_offsets) & (F.col("rank") > NEIGHBOUR_RADIUS + 1)
        )
        .select(offset_col, "place")
        .collect()
    )
    return [
        sorted(sort_key for offset, sort_key in bounds if offset == bound_offset)
        for bound_offset in bound_offsets
    ]


def _parse_and_partition_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into compressed lines and partition by ``range``, replicating boundary pages to adjacent ranges.

    Each range maps to its own partition; hash partitioning would give some tasks several ranges and others none.
    """
    bounds = _compute_range_bounds(pages.select("place"))
    broadcast_bounds = pages.sparkSession.sparkContext.broadcast(bounds)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        overlap_starts, range_starts, overlap_stops = broadcast_bounds.value
        compressor = zstandard.ZstdCompressor()
        for batch in slice_batches(batches, "html"):
            rows = []
            for page_id, url, sort_key, html in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                lines = extract_text_lines(html)
                compressed = compressor.compress(
                    "\n".join(line.text for line in lines).encode()
                )
                zones = bytes(line.zone for line in lines)
                primary_range_id = bisect_right(range_starts, sort_key)
                for range_id in range(
                    bisect_right(overlap_stops, sort_key),
                    bisect_right(overlap_starts, sort_key) + 1,
                ):
                    rows.append(
                        (
                            page_id,
                            url,
                            sort_key,
                            compressed,
                            zones,
                            range_id != primary_range_id,
                            range_id,
                        )
                    )
            yield zip(*rows)

    schema = f"{columns_ddl(pages, 'page_id', 'url', 'place')}, texts binary, zones binary, is_lent boolean, range int"
    return map_arrow_partitions(pages, parse_partition, schema).repartitionById(
        len(bounds[0]) + 1, "range"
    )


def _deserialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Page]]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in slice_batches(batches, "texts"):
        for page_id, url, sort_key, compressed, zones, is_replica, range_id in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            host, path, _ = sort_key.split("\0", 2)
            texts = decompressor.decompress(compressed).splitlines()
            lines = [
                Line(text.decode(), zone)
                for text, zone in zip(texts, zones, strict=True)
            ]
            hashes = [xxhash.xxh3_64_intdigest(text) >> 1 for text in texts]
            yield range_id, Page(
                page_id, url, host, path, lines, hashes, frozenset(hashes), is_replica
            )


def _with_neighbours(
    pages: Iterable[tuple[int, Page]],
) -> Iterator[tuple[Page, list[Page]]]:
    """Yield each non-replica page with its same-host neighbours within ``NEIGHBOUR_RADIUS``, closest first."""
    neighbour_indices = [
        NEIGHBOUR_RADIUS + sign * distance
        for distance in range(1, NEIGHBOUR_RADIUS + 1)
        for sign in (-1, 1)
    ]
    for (_, host), host_pages in groupby(
        pages, lambda entry: (entry[0], entry[1].host)
    ):
        window: deque[Page | None] = deque(
            repeat(None, 2 * NEIGHBOUR_RADIUS), maxlen=2 * NEIGHBOUR_RADIUS + 1
        )
        for next_page in chain(
            (page for _, page in host_pages), repeat(None, NEIGHBOUR_RADIUS)
        ):
            window.append(next_page)
            if (page := window[NEIGHBOUR_RADIUS]) and not page.is_lent:
                yield page, (
                    list(filter(None, map(window.__getitem__, neighbour_indices)))
                    if host
                    else []
                )


def _rank_neighbours(page: Page, neighbours: Sequence[Page]) -> list[Page]:
    """Return the closest neighbours that best match the page's template, longest common path prefix first.

    A template wraps its content, so pages that use the same one begin and end with the same lines.
    """
    first, last = page.hashes[:1], page.hashes[-1:]
    scores = [
        (other.hashes[:1] == first) + (other.hashes[-1:] == last)
        for other in neighbours
    ]
    best_score = max(scores, default=0)
    best_matches = (
        other for other, score in zip(neighbours, scores) if score == best_score
    )
    return sorted(
        islice(best_matches, 2 * REFERENCE_PAGES),
        key=lambda other: -len(os.path.commonprefix([page.path, other.path])),
    )


def _find_template_lines(page: Page, neighbours: Sequence[Page]) -> set[int]:
    """Return the positions of the lines that the page shares with all of its reference pages.

    A neighbour containing all of the page's non-boilerplate lines is a duplicate under another URL.
    It is excluded, because diffing against it would remove all content.
    """
    content_hashes = {
        line_hash
        for line_hash, line in zip(page.hashes, page.lines)
        if line.zone != FURNITURE
    }
    candidates = [
        other for other in neighbours if not content_hashes <= other.distinct_hashes
    ]
    shared = [
        lcs_positions(page.hashes, reference.hashes)
        for reference in _rank_neighbours(page, candidates)[:REFERENCE_PAGES]
    ]
    return set.intersection(*shared) if shared else set()


def _remove_boilerplate(lines: Sequence[Line]) -> list[Line]:
    """Drop lines marked as boilerplate, then keep only the article if it holds most of the remaining text."""
    lines = [line for line in lines if line.zone != FURNITURE]
    article_lines = [line for line in lines if line.zone != UNMARKED]
    return (
        article_lines
        if 2 * sum(len(line.text) for line in article_lines)
        > sum(len(line.text) for line in lines)
        else lines
    )


def _extract_page_text(page: Page, neighbours: Sequence[Page]) -> tuple:
    template_positions = _find_template_lines(page, neighbours)
    remaining_lines = [
        line
        for position, line in enumerate(page.lines)
        if position not in template_positions or line.zone == PROSE
    ]
    main_lines = _remove_boilerplate(remaining_lines)
    text = "\n\n".join(line.text for line in main_lines)
    return (
        page.page_id,
        page.url,
        text,
        len(page.lines) - len(remaining_lines),
        len(remaining_lines) - len(main_lines),
    )


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
    extracted = (
        _extract_page_text(page, neighbours)
        for page, neighbours in _with_neighbours(_deserialize_pages(batches))
    )
    return (zip(*rows) for rows in batched(extracted, _PAGES_PER_BATCH))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``; other columns are ignored.

    Blocks keep their order and are separated by a blank line. ``n_shared_lines`` counts the lines removed
    by diffing, and ``n_marked_lines`` counts those removed based on markup alone.

    Null or empty HTML produces empty text, malformed HTML is parsed leniently, and long pages are not
    truncated. Extraction falls back to markup alone when a page has no reference pages: its URL is null,
    it is the only page on its host, or all of its neighbours are duplicates. Pages with the same URL are
    ordered by id. Duplicate rows and null ids each produce a row, and empty input produces an empty result.
    """
    keyed = pages.select(
        "page_id",
        "url",
        _page_sort_key().alias("place"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    partitioned = _parse_and_partition_pages(keyed).sortWithinPartitions(
        "range", "place", "texts"
    )
    schema = f"{columns_ddl(keyed, 'page_id', 'url')}, text string, n_shared_lines long, n_marked_lines long"
    return map_arrow_partitions(partitioned, _extract_partition, schema)
