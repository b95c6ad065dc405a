"""Content-defined chunking with a rolling hash, so a passage yields the same chunks regardless of its offset."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

WINDOW = 16

_CHARS_AT_ONCE = 1 << 20
# Fixed pseudo-random values, indexed by the low byte of a code point.
_GEAR_TABLE = np.random.default_rng(0).integers(0, 1 << WINDOW, 256, np.uint16)


def _rolling_hashes(text: str) -> np.ndarray:
    """Return the 16-bit gear hash ``h = 2 * h + gear`` at each position; it covers the last ``WINDOW`` characters."""
    hashes = _GEAR_TABLE.take(np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4])
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_bounds(text: str, mean_length: int) -> list[tuple[int, int]]:
    """Return the start and stop offsets of each chunk, in code points.

    A chunk ends where the hash falls below a threshold, unless the previous candidate boundary is too
    close. This rule depends only on nearby text and avoids splitting repetitive text into tiny chunks.
    """
    candidate_batches = [np.zeros(1, np.intp)]
    threshold = max((1 << WINDOW) // mean_length, 1)
    for start in range(0, len(text) - WINDOW, _CHARS_AT_ONCE):
        hashes = _rolling_hashes(text[start : start + _CHARS_AT_ONCE + WINDOW])[
            WINDOW - 1 : -1
        ]
        candidate_batches.append(start + WINDOW + np.flatnonzero(hashes < threshold))
    candidates = np.concatenate(candidate_batches)
    boundaries = candidates[1:][np.diff(candidates) > mean_length // 8].tolist()
    return list(pairwise([0, *boundaries, len(text)])) if text else []
