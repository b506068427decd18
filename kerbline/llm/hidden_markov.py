"""The scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are batched and sorted longest first, so each time step takes a few matrix operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbline.llm.arrays import lengths_to_offsets, concat_ranges

# The backward pass needs the forward pass in memory, so training splits longer sequences into
# consecutive chunks of this many symbols. Likelihoods are always computed over whole sequences.
TRAINING_SEQUENCE_LENGTH = 1024
_SELF_TRANSITION_PROB = 0.95


class Hmm(NamedTuple):
    """HMM probabilities or expected counts, each array with one column per state.

    ``start`` is the initial state distribution and ``occupancy`` the distribution at an arbitrary
    position. ``transition`` has one row per source state, and ``emission`` one row per symbol.
    """

    start: np.ndarray
    occupancy: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def unstack(stacked: np.ndarray) -> Hmm:
    """Rebuild a model from the output of ``np.vstack(model)``."""
    num_states = stacked.shape[1]
    return Hmm(
        stacked[0], stacked[1], stacked[2 : 2 + num_states], stacked[2 + num_states :]
    )


def initial_model(frequencies: np.ndarray, num_states: int, seed: int) -> Hmm:
    """Build an HMM with sticky states and random emissions that break symmetry for Baum-Welch."""
    noise = np.random.default_rng(seed).lognormal(0, 1, (len(frequencies), num_states))
    emission = (frequencies[:, None] + 1) * noise / noise.sum(axis=1, keepdims=True)
    uniform = np.full(num_states, 1 / num_states)
    transition = (
        _SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - _SELF_TRANSITION_PROB) / num_states
    )
    return Hmm(uniform, uniform, transition, emission / emission.sum(axis=0))


def reestimate(counts: Hmm) -> Hmm:
    """Estimate a model from expected counts, adding one pseudocount per row split across states."""

    def normalize(table: np.ndarray, axis: int) -> np.ndarray:
        smoothed = table + 1 / len(counts.start)
        return smoothed / smoothed.sum(axis=axis, keepdims=True)

    return Hmm(*map(normalize, counts, (0, 0, 1, 0)))


def _forward(
    model: Hmm,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    prior: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each active sequence's symbol, state posterior and symbol probability per time step.

    Sequences must be sorted by descending length.
    """
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
    ones = np.ones((len(model.start), 1))
    for step, num_active in enumerate(active_counts.tolist()):
        observed = symbols[starts[:num_active] + step]
        alpha = model.emission.take(observed, axis=0)
        alpha *= prior[:num_active]
        scale = alpha @ ones
        alpha /= scale
        prior = alpha @ model.transition
        yield observed, alpha, scale


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each non-empty sequence concatenated in ``symbols``."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    totals = np.zeros((len(lengths), 1))
    for _, _, scale in _forward(
        model, symbols, starts, lengths[order], model.start[None]
    ):
        totals[: len(scale)] += np.log10(scale)
    return totals[np.argsort(order), 0]


def expected_counts(model: Hmm, symbols: np.ndarray, lengths: np.ndarray) -> Hmm:
    """Compute expected state, transition and emission counts over the concatenated sequences."""
    offsets = lengths_to_offsets(lengths)
    num_chunks = -(-lengths // TRAINING_SEQUENCE_LENGTH)
    chunk_offsets = (
        concat_ranges(np.zeros_like(num_chunks), num_chunks) * TRAINING_SEQUENCE_LENGTH
    )
    starts = np.repeat(offsets[:-1], num_chunks) + chunk_offsets
    lengths = np.minimum(
        np.repeat(lengths, num_chunks) - chunk_offsets, TRAINING_SEQUENCE_LENGTH
    )
    order = np.argsort(-lengths)
    is_first_chunk = chunk_offsets[order] == 0
    prior = np.where(is_first_chunk[:, None], model.start, model.occupancy)
    steps = list(_forward(model, symbols, starts[order], lengths[order], prior))

    transition_sums = np.zeros_like(model.transition)
    weighted_beta = np.zeros((0, len(model.start)))
    for observed, alpha, scale in reversed(steps):
        continuing = slice(len(weighted_beta))
        transition_sums += alpha[continuing].T @ weighted_beta
        beta = weighted_beta @ model.transition.T
        weighted_beta = model.emission.take(observed, axis=0) / scale
        weighted_beta[continuing] *= beta
        alpha[continuing] *= beta

    observed = np.concatenate([step[0] for step in steps], dtype=np.intp)
    posteriors = np.concatenate([step[1] for step in steps])
    emission = np.stack(
        [np.bincount(observed, gamma, len(model.emission)) for gamma in posteriors.T], 1
    )
    start_counts = steps[0][1][is_first_chunk].sum(axis=0)
    return Hmm(
        start_counts, emission.sum(axis=0), transition_sums * model.transition, emission
    )
