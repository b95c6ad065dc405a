"""A hidden Markov model over integer symbols, trained by Baum-Welch on a distributed table of sequences.

Each task runs the scaled forward-backward algorithm (Rabiner, 1989), vectorized across sequences at each
time step, and returns one table of expected counts. Spark sums the tables, and only the model-sized
total is collected to the driver to re-estimate the parameters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadledger.llm.batches import map_arrow_partitions, split_by_size

SYMBOL_DTYPE = np.uint16
# Training stores a state vector per token, so it splits long sequences into consecutive segments. Scoring doesn't.
TRAINING_SEGMENT_LENGTH = 1024

_TOKENS_PER_BATCH = 1 << 18
_ROWS_PER_PARTIAL_SUM = 64
# High initial self-transition probabilities and varied emissions let a few iterations separate languages and topics.
_INITIAL_PERSISTENCE = 0.9
_INITIAL_SPREAD = 1.0
# Interpolation weight of the corpus frequencies in each state's emissions, so no symbol has zero probability.
_BACKGROUND_WEIGHT = 0.05


class Hmm(NamedTuple):
    initial: np.ndarray  # [state]
    transition: np.ndarray  # [state, next state]
    emission: np.ndarray  # [symbol, state]


def _interleave_sequences(
    sequences: Sequence[np.ndarray],
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Interleave sequences that are sorted longest first. Return the symbols and each time step's bounds."""
    active_counts = (
        len(sequences)
        - np.cumsum(np.bincount([len(sequence) for sequence in sequences]))[:-1]
    )
    offsets = np.concatenate([[0], np.cumsum(active_counts)])
    symbols = np.empty(offsets[-1], SYMBOL_DTYPE)
    for index, sequence in enumerate(sequences):
        symbols[offsets[: len(sequence)] + index] = sequence
    return symbols, list(pairwise(offsets.tolist()))


def log10_likelihoods(model: Hmm, sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the exact log10 probability of each full sequence with the scaled forward algorithm."""
    order = np.argsort([-len(sequence) for sequence in sequences])
    symbols, steps = _interleave_sequences([sequences[index] for index in order])
    log_probs = np.zeros(len(order))
    ones = np.ones_like(model.initial)
    predicted = np.tile(model.initial, (len(order), 1))
    for start, stop in steps:
        joint = predicted[: stop - start] * model.emission.take(
            symbols[start:stop], axis=0
        )
        scale = joint @ ones
        log_probs[: stop - start] += np.log10(scale)
        predicted = (joint / scale[:, None]) @ model.transition
    return log_probs[np.argsort(order)]


def _sums_by_symbol(
    symbols: np.ndarray, rows: np.ndarray, num_symbols: int
) -> np.ndarray:
    """Sum ``rows`` by symbol. Whole rows are pre-aggregated in blocks, which is faster than summing by column."""
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols.take(order)
    is_block_start = np.append(True, sorted_symbols[1:] != sorted_symbols[:-1])
    is_block_start[::_ROWS_PER_PARTIAL_SUM] = True
    block_starts = np.flatnonzero(is_block_start)
    block_sizes = np.diff(block_starts, append=len(order))
    block_starts = block_starts[np.argsort(-block_sizes.astype(np.int8), kind="stable")]
    partial_sums = np.zeros((len(block_starts), rows.shape[1]))
    for offset, num_active in enumerate(
        len(block_starts) - np.cumsum(np.bincount(block_sizes))[:-1]
    ):
        partial_sums[:num_active] += rows.take(
            order[block_starts[:num_active] + offset], axis=0
        )
    block_symbols = sorted_symbols[block_starts].astype(np.intp)
    return np.array(
        [np.bincount(block_symbols, column, num_symbols) for column in partial_sums.T]
    ).T


def expected_counts(model: Hmm, sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Return stacked expected initial, transition and emission counts. Sequences must be sorted longest first."""
    symbols, steps = _interleave_sequences(sequences)
    likelihood = model.emission.take(symbols, axis=0)
    posterior = np.empty_like(likelihood)
    ones = np.ones_like(model.initial)

    predicted = np.tile(model.initial, (len(sequences), 1))
    for start, stop in steps:
        predicted = predicted[: stop - start]
        step_likelihood = likelihood[start:stop]
        step_posterior = posterior[start:stop]
        step_likelihood /= np.multiply(
            predicted, step_likelihood, out=step_posterior
        ).dot(ones)[:, None]
        np.multiply(predicted, step_likelihood, out=step_posterior).dot(
            model.transition, out=predicted
        )

    backward = np.tile(ones, (len(sequences), 1))
    transition_weights = np.zeros(model.transition.shape)
    transposed_transition = np.ascontiguousarray(model.transition.T)
    for (prev_start, _), (start, stop) in reversed(list(pairwise(steps))):
        step_backward = backward[: stop - start]
        step_likelihood = likelihood[start:stop]
        step_posterior = posterior[start:stop]
        step_likelihood *= step_backward
        step_posterior *= step_backward
        transition_weights += posterior[prev_start : prev_start + stop - start].T.dot(
            step_likelihood
        )
        step_likelihood.dot(transposed_transition, out=step_backward)
    posterior[: len(sequences)] *= backward

    emission_counts = _sums_by_symbol(symbols, posterior, len(model.emission))
    return np.vstack(
        [
            posterior[: len(sequences)].sum(axis=0, dtype=float),
            transition_weights * model.transition,
            emission_counts,
        ]
    )


def _split_sequences(sequences: pa.Array) -> Iterator[np.ndarray]:
    for packed in sequences:
        symbols = np.frombuffer(packed.as_buffer(), SYMBOL_DTYPE)
        yield from (
            symbols[start : start + TRAINING_SEGMENT_LENGTH]
            for start in range(0, len(symbols), TRAINING_SEGMENT_LENGTH)
        )


def _aggregate_expected_counts(model: Hmm, sequences: DataFrame) -> np.ndarray:
    """Sum ``expected_counts`` over all partitions."""
    num_symbols, num_states = model.emission.shape
    shape = (1 + num_states + num_symbols, num_states)
    broadcast_model = sequences.sparkSession.sparkContext.broadcast(
        [param.astype(np.float32) for param in model]
    )

    def compute_partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        local_model = Hmm(*broadcast_model.value)
        counts = np.zeros(shape)
        for batch in batches:
            segments = sorted(_split_sequences(batch["symbols"]), key=len, reverse=True)
            for batch_slice in split_by_size(
                [len(segment) for segment in segments], _TOKENS_PER_BATCH
            ):
                counts += expected_counts(local_model, segments[batch_slice])
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield nonzero_rows, *counts[nonzero_rows].T

    state_cols = [f"state{state}" for state in range(num_states)]
    partial_counts = map_arrow_partitions(
        sequences,
        compute_partition_counts,
        ", ".join(["row int", *(f"{name} double" for name in state_cols)]),
    )
    summed = (
        partial_counts.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .toArrow()
    )
    broadcast_model.destroy()
    totals = np.zeros(shape)
    totals[summed["row"].to_numpy()] = np.column_stack(
        [summed[name].to_numpy() for name in state_cols]
    )
    return totals


def _normalize(weights: np.ndarray, axis: int = 0) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def train_hmm(
    sequences: DataFrame,
    symbol_counts: np.ndarray,
    num_states: int,
    num_iterations: int,
    seed: int,
) -> Hmm:
    """Run ``num_iterations`` of Baum-Welch over the ``symbols`` column, which holds packed ``SYMBOL_DTYPE`` arrays.

    ``symbol_counts`` holds the frequency of each symbol. All estimates are smoothed, so the model gives
    every sequence a positive probability even if the training set is empty.
    """
    background = _normalize(symbol_counts + 0.5)[:, None]
    rng = np.random.default_rng(seed)
    random_transition = rng.dirichlet(np.ones(num_states), num_states)
    model = Hmm(
        np.full(num_states, 1 / num_states),
        _INITIAL_PERSISTENCE * np.eye(num_states)
        + (1 - _INITIAL_PERSISTENCE) * random_transition,
        _normalize(
            background
            * rng.lognormal(0, _INITIAL_SPREAD, (len(background), num_states))
        ),
    )
    for _ in range(num_iterations):
        initial_counts, transition_counts, emission_counts = np.split(
            _aggregate_expected_counts(model, sequences), [1, 1 + num_states]
        )
        emission = (1 - _BACKGROUND_WEIGHT) * _normalize(
            emission_counts + background
        ) + _BACKGROUND_WEIGHT * background
        model = Hmm(
            _normalize(initial_counts[0] + 1 / num_states),
            _normalize(transition_counts + 1 / num_states, axis=1),
            emission,
        )
    return model
