"""Weighted word shingling, probability Jaccard similarity and ProbMinHash signatures.

Based on Ertl, "ProbMinHash" (2020). With equal weights, the similarity is the usual Jaccard index.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbline.llm.arrays import (
    hash_strings,
    dictionary_encode_words,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


class Bag(NamedTuple):
    """The sorted hashes of a text's distinct shingles and their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray


def shingle_bags(texts: pa.Array, width: int) -> list[Bag]:
    """Return each text's bag of lowercase ``width``-word shingles; a shorter text yields one."""
    words = dictionary_encode_words(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    offsets = lengths_to_offsets(np.maximum(words.per_text, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.per_text)] = hash_strings(words.distinct)[
        words.numbers
    ]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        hashes *= _STRIDE
        hashes += padded[shift : shift + len(hashes)]
    hashes = mix64(hashes)
    return [
        Bag(*np.unique(hashes[start : end - width + 1], return_counts=True))
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


def signatures(bags: list[Bag], num_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature for each bag, as a row of 16-bit registers.

    Two signatures match in each register with probability equal to the bags' similarity.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Each
    arrival is assigned to a random register, which stores the shingle that arrived first. A process
    stops once it passes the latest arrival time held in its bag's registers, so a long text draws
    about one arrival per shingle instead of one per shingle and register.
    """
    shingles, weights = map(np.concatenate, zip(*bags, strict=True))
    bag_idx = parent_indices([len(bag.shingles) for bag in bags])
    min_arrival = np.full(len(bags) * num_registers, np.inf)
    registers = np.zeros(len(bags) * num_registers, np.uint16)
    last_arrival = np.zeros(len(shingles))
    num_draws = 0
    while shingles.size:
        draws = np.arange(
            num_draws, num_draws + max(1, num_draws // 2), dtype=np.uint64
        ) + np.uint64(1)
        bits = mix64(shingles + draws[:, None] * _STRIDE)
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2.0**40
        arrival = last_arrival - np.cumsum(np.log(uniform), axis=0) / weights
        register_idx = bag_idx * num_registers + (
            (bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        )
        np.minimum.at(min_arrival, register_idx.ravel(), arrival.ravel())
        earliest_idx = np.nonzero(min_arrival[register_idx] == arrival)
        registers[register_idx[earliest_idx]] = shingles[earliest_idx[1]].astype(
            np.uint16
        )
        is_active = (
            arrival[-1] < min_arrival.reshape(-1, num_registers).max(axis=1)[bag_idx]
        )
        shingles = shingles[is_active]
        weights = weights[is_active]
        bag_idx = bag_idx[is_active]
        last_arrival = arrival[-1][is_active]
        num_draws = num_draws + len(draws)
    return registers.reshape(-1, num_registers)


def probability_jaccard(left: Bag, right: Bag) -> float:
    """Compute the sum, over shared shingles i, of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    With shingles sorted by x / y, the maximum is the second term for j < i and the first otherwise.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx[order]]
    y = right.weights[right_idx[order]]
    x_suffix_sum = left.weights.sum() - np.cumsum(x) + x
    y_prefix_sum = right.weights.sum() - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(query: Bag, candidates: list[Bag]) -> np.ndarray:
    """Return an upper bound on the similarity to each candidate, based on shared shingle weight."""
    shingles, weights = map(np.concatenate, zip(*candidates, strict=True))
    offsets = lengths_to_offsets([len(bag.shingles) for bag in candidates])[:-1]
    positions = np.searchsorted(query.shingles, shingles).clip(
        max=len(query.shingles) - 1
    )
    is_shared = query.shingles[positions] == shingles
    query_frac = (
        np.add.reduceat(query.weights[positions] * is_shared, offsets)
        / query.weights.sum()
    )
    candidate_frac = np.add.reduceat(weights * is_shared, offsets) / np.add.reduceat(
        weights, offsets
    )
    return (
        query_frac
        * candidate_frac
        / np.maximum(query_frac + candidate_frac - query_frac * candidate_frac, 1e-300)
    )
