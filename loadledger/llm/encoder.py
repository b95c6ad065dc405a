"""Encode stretches of text with a BPE tokenizer, and join their encodings exactly."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from itertools import filterfalse, pairwise

import numpy as np
from tokenizers import Tokenizer

# The characters that Unicode calls white space.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word takes the white space before it. No merge crosses from one word into the next.
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
WORD_START_PATTERN = re.compile(f"(?<=[^{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]")

_REMEMBERED_CHARS = 12_000_000
_CHARS_AT_ONCE = 100_000
_INITIAL_CONTEXT_SIZE = 8
# A rare word that is a single token.
_SEPARATOR = " ^"
_PROBE_TEXT = "It's  42 naïve\tcafés,\n\n(of THE  東京 kind) ...  "


def _find_next_word_start(text: str, start: int, stop: int) -> int:
    """Where the first word from ``start`` on begins, or ``stop`` if none does before that."""
    return (
        found.start()
        if (found := WORD_START_PATTERN.search(text, start, stop))
        else stop
    )


class Encoder:
    """A tokenizer without truncation or padding, which remembers the packed ids of the words that it has met."""

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._vocabulary_size = self._tokenizer.get_vocab_size()
        self._id_type = np.dtype(
            np.uint16 if self._vocabulary_size <= 1 << 16 else np.uint32
        )
        self._known: dict[str, bytes] = {}
        self._known_chars = 0
        self._separator = self._ids(_SEPARATOR)
        self._tokens = np.array(
            list(map(self._tokenizer.id_to_token, range(self._vocabulary_size))), object
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self._id_type,
        )

    def _encode_each(self, words: list[str]) -> list[bytes]:
        """Words are encoded in one call, at half the cost, unless their separator can't be told from them."""
        if len(self._separator) == 1:
            ids = self._ids(_SEPARATOR.join(words))
            bounds = [-1, *np.flatnonzero(ids == self._separator).tolist(), len(ids)]
            if len(bounds) == len(words) + 1:
                packed = ids.tobytes()
                width = self._id_type.itemsize
                return [
                    packed[(before + 1) * width : after * width]
                    for before, after in pairwise(bounds)
                ]
        return [self._ids(word).tobytes() for word in words]

    def _remember(self, words: list[str], ids: list[bytes]) -> None:
        self._known.update(zip(words, ids))
        self._known_chars += sum(map(len, words))

    def _encode_words(self, words: list[str]) -> bytes:
        if self._known_chars > _REMEMBERED_CHARS:
            self._known, self._known_chars = {}, 0
        # The first word may lack its white space and the last be nothing else, so neither can take a separator.
        for word in filterfalse(self._known.__contains__, (words[0], words[-1])):
            self._remember([word], [self._ids(word).tobytes()])
        if new := list(set(filterfalse(self._known.__contains__, words))):
            self._remember(new, self._encode_each(new))
        return b"".join(map(self._known.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The packed ids of ``text``, found a stretch of whole words at a time."""
        stretches, start = [], 0
        while start < len(text):
            stop = _find_next_word_start(text, start + _CHARS_AT_ONCE, len(text))
            stretches.append(
                self._encode_words(_WORD_PATTERN.findall(text, start, stop))
            )
            start = stop
        return b"".join(stretches)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids that the vocabulary has, special tokens included."""
        ids = ids[(ids >= 0) & (ids < self._vocabulary_size)]
        if self._tokenizer.decoder:
            return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(self._tokens[ids].tolist())

    def keeps_words_apart(self) -> bool:
        """Whether a varied sample encodes word by word as it does whole, on which everything here rests."""
        return self.encode(_PROBE_TEXT) == self._ids(_PROBE_TEXT).tobytes()

    def _append(
        self, ids: bytearray, text: str, cut: int, stop: int, more: bytes
    ) -> None:
        """Extend the ``ids`` of the text before ``cut`` by ``more``, which encodes it from there to ``stop``.

        The join may lie inside a word. A window around it is encoded again, and widened until its outermost
        tokens agree with those that the two sides already have there, or it has reached their ends.
        """
        width = self._id_type.itemsize
        reach = _INITIAL_CONTEXT_SIZE
        while cut:
            low = max(cut - reach, 0)
            while low and not WORD_START_PATTERN.match(text, low):
                low -= 1
            high = _find_next_word_start(text, cut + reach, stop)
            before, after, across = (
                self.encode(part)
                for part in (text[low:cut], text[cut:high], text[low:high])
            )
            left_agrees = not low or (
                ids.endswith(before) and across.startswith(before[:width])
            )
            right_agrees = high == stop or (
                more.startswith(after) and across.endswith(after[-width:])
            )
            if left_agrees and right_agrees:
                del ids[len(ids) - len(before) :]
                more = across + more[len(after) :]
                break
            reach *= 2
        ids += more

    def encode_around(
        self, text: str, chunks: Iterable[tuple[int, int, bytes]]
    ) -> np.ndarray:
        """The ids of ``text``, given the start, stop and packed ids of some chunks that don't overlap."""
        ids, done = bytearray(), 0
        for start, stop, known in [*sorted(chunks), (len(text), len(text), b"")]:
            if done < start:
                self._append(ids, text, done, start, self.encode(text[done:start]))
            if start < stop:
                self._append(ids, text, start, stop, known)
            done = stop
        return np.frombuffer(ids, self._id_type).astype(np.int32)
