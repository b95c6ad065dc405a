"""Hash the character n-grams of a text's words into a fixed number of buckets."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 21
BUCKETS = 1 << BUCKET_BITS

_CHARS_AT_ONCE = 1 << 18
_WORD_BOUNDARY = ord(" ")
# True for code points other than letters, marks and digits. Ends at the first digit after General Punctuation.
_IS_WORD_SEPARATOR = np.array(
    [unicodedata.category(chr(code))[0] not in "LMN" for code in range(0x2071)]
)
# The odd number nearest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the bucket of every n-gram of each lowercased, boundary-padded word, one array per chunk of text."""
    padded = f" {text.lower()}{' ' * LONGEST}"
    for start in range(0, len(padded) - LONGEST, _CHARS_AT_ONCE):
        codes = np.frombuffer(
            padded[start : start + _CHARS_AT_ONCE + LONGEST].encode("utf-32-le"),
            np.uint32,
        )
        in_word = ~_IS_WORD_SEPARATOR.take(codes, mode="clip")
        codes, num_positions = (
            np.where(in_word, codes, np.uint32(_WORD_BOUNDARY)),
            len(codes) - LONGEST,
        )

        hashes = np.zeros(num_positions, np.uint32)
        is_valid = np.ones(num_positions, bool)
        ngram_hashes = []
        for offset in range(LONGEST):
            hashes = (
                hashes ^ (hashes >> 15) ^ codes[offset : offset + num_positions]
            ) * _HASH_MULTIPLIER
            if offset + 1 >= SHORTEST:
                ngram_hashes.append(hashes[is_valid])
            if offset > 0:
                is_valid &= in_word[offset : offset + num_positions]
        yield np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)


class SubwordVectorizer:
    """Convert texts to sparse bag-of-subwords vectors over a fixed vocabulary of buckets."""

    def __init__(self, buckets: np.ndarray) -> None:
        self._known = len(buckets)
        self._numbers = np.zeros(BUCKETS, np.min_scalar_type(self._known))
        self._numbers[buckets] = np.arange(1, self._known + 1)

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the text's in-vocabulary subwords and their frequencies among all its subwords."""
        counts, total = np.zeros(self._known, np.int64), 0
        for buckets in subword_buckets(text):
            vocab_ids = self._numbers.take(buckets)
            counts += np.bincount(vocab_ids[vocab_ids > 0] - 1, minlength=self._known)
            total += len(buckets)
        indices = np.flatnonzero(counts)
        return indices.astype(np.int32), (counts[indices] / max(total, 1)).astype(
            np.float32
        )
