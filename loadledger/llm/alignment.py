"""Longest common subsequence (LCS) of two sequences in linear memory (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())


def _hirschberg_positions(
    left: np.ndarray, right: np.ndarray, offset: int
) -> Iterator[int]:
    n_prefix = _common_prefix_length(left, right)
    n_suffix = _common_prefix_length(left[n_prefix:][::-1], right[n_prefix:][::-1])
    yield from range(offset, offset + n_prefix)
    yield from range(offset + len(left) - n_suffix, offset + len(left))
    left = left[n_prefix : len(left) - n_suffix]
    right = right[n_prefix : len(right) - n_suffix]
    offset = offset + n_prefix
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split_scores = (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split_idx = int(split_scores.argmax())
        yield from _hirschberg_positions(left[:mid], right[:split_idx], offset)
        yield from _hirschberg_positions(left[mid:], right[split_idx:], offset + mid)


def lcs_positions(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the positions in ``left`` of one LCS of ``left`` and ``right``. Items must fit in int64."""
    common_items = set(left).intersection(right)
    positions = [position for position, item in enumerate(left) if item in common_items]
    left_items = [left[position] for position in positions]
    right_items = [item for item in right if item in common_items]
    if left_items == right_items:
        return set(positions)
    return {
        positions[idx]
        for idx in _hirschberg_positions(np.array(left_items), np.array(right_items), 0)
    }
