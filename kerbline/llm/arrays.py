"""Small NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# What a row counts for besides its size, so that a block of tiny rows stays small as well.
_ROW_OVERHEAD = 256


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    held, filled = [], 0
    for batch in batches:
        start = 0
        for end, size in enumerate(batch["size"].to_numpy().tolist(), 1):
            filled += size + _ROW_OVERHEAD
            if filled >= limit:
                block = pa.concat_batches([*held, batch[start:end]])
                held, filled, start = [], 0, end
                yield block
        # A copy, since a slice would keep the whole batch in memory beside the next one.
        held.append(pa.concat_batches([batch[start:]]))
    if filled:
        yield pa.concat_batches(held)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks that end with the row that takes their ``size`` to the limit.

    Afterwards freed memory is handed back to the system; an idle worker would otherwise keep it.
    """
    yield from _split_into_blocks(batches, limit)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by an integer key, so that no key spans two of them."""
    held, last_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        cut = np.searchsorted(keys, keys[-1])
        if cut or (held and keys[-1] != last_key):
            yield pa.concat_batches([*held, batch[:cut]])
            held = []
        held.append(batch[cut:])
        last_key = keys[-1]
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and lastly where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1``, ... for each start and length, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as one list each."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(bits: np.ndarray) -> np.ndarray:
    """A well-mixed one-to-one hash of unsigned 64-bit numbers (the finaliser of SplitMix64)."""
    bits = bits ^ (bits >> np.uint64(30))
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits


def hash_strings(strings: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(strings))


class EncodedWords(NamedTuple):
    """The words of several texts, each occurrence given as its number among the distinct ones."""

    distinct: pa.Array
    numbers: np.ndarray
    per_text: np.ndarray


def dictionary_encode_words(split_texts: pa.ListArray) -> EncodedWords:
    """Number the words of split texts, leaving out the empty strings that splitting produces."""
    words = split_texts.flatten()
    per_text = pc.list_value_length(split_texts).to_numpy()
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        texts = np.searchsorted(
            np.cumsum(per_text), np.flatnonzero(is_empty), side="right"
        )
        per_text = per_text - np.bincount(texts, minlength=len(per_text))
        words = words.filter(~is_empty)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), per_text)
