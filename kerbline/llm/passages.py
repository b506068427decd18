"""Split texts into passages using minimizers (Roberts et al., 2004).

A window is a fixed-length substring of one text. Its anchor (minimizer) is the minimum hash over
its substrings of about half that length, so identical windows have the same anchor regardless of
position. Adjacent windows usually share an anchor, and a run of such windows is a passage.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbline.llm.arrays import lengths_to_offsets, concat_ranges, mix64

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 2**15
# Periodic text has one anchor throughout; splitting it at this limit yields few distinct passages.
_MAX_WINDOWS = 240
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Passages(NamedTuple):
    """Runs of ``windows`` consecutive windows that begin at ``start`` and share an ``anchor``."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def only(self, selector: np.ndarray) -> "Passages":
        """Select passages by boolean mask or index array."""
        return self._make(field[selector] for field in self)

    def cut(self, max_windows: np.ndarray | int) -> tuple["Passages", np.ndarray]:
        """Return ordered splits of at most ``max_windows`` windows and their parent indices."""
        max_windows = np.broadcast_to(max_windows, self.windows.shape)
        num_splits = -(-self.windows // max_windows)
        parents = np.repeat(np.arange(len(num_splits)), num_splits)
        offsets = (
            concat_ranges(np.zeros_like(num_splits), num_splits) * max_windows[parents]
        )
        windows = np.minimum(self.windows[parents] - offsets, max_windows[parents])
        return (
            self._make((self.start[parents] + offsets, windows, self.anchor[parents])),
            parents,
        )

    def strings(self, text: bytes, length: int) -> pa.Array:
        """Return the bytes covered by each passage's windows."""
        ends = self.start + self.windows + length - 1
        spans = zip(self.start.tolist(), ends.tolist(), strict=True)
        return pa.array([text[start:end] for start, end in spans], pa.binary())


def _find_anchors(chunk: bytes, length: int) -> np.ndarray:
    """Compute the anchor of every window in the chunk."""
    width = max(1, (length - 1) // 2)
    words64 = np.ndarray(len(chunk), "<u8", chunk + bytes(8), strides=(1,)).copy()
    hashes = np.zeros(len(chunk) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        excess_bits = np.uint64(8 * max(0, offset + 8 - width))
        hashes ^= words64[offset : offset + len(hashes)] << excess_bits
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    span, target_span = 1, length - width + 1
    while span < target_span:
        shift = min(span, target_span - span)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        span = span + shift
    return hashes


def find_passages(text: bytes, sizes: np.ndarray, length: int) -> Passages:
    """Partition the windows of concatenated texts into passages that never span two texts."""
    offsets = lengths_to_offsets(sizes)
    num_windows = max(0, len(text) - length + 1)
    is_start = np.zeros(len(text) + 1, bool)
    is_start[offsets] = is_start[np.maximum(offsets[1:] - length + 1, offsets[:-1])] = (
        True
    )
    is_start[::_CHUNK_SIZE] = True
    anchors = [np.zeros(0, np.uint64)]
    for chunk_offset in range(0, num_windows, _CHUNK_SIZE):
        anchor = _find_anchors(
            text[chunk_offset : chunk_offset + _CHUNK_SIZE + length - 1], length
        )
        is_run_start = is_start[chunk_offset : chunk_offset + len(anchor)]
        is_run_start[1:] |= anchor[1:] != anchor[:-1]
        anchors.append(anchor[is_run_start])
    start = np.flatnonzero(is_start[:num_windows])
    runs = Passages(
        start, np.diff(start, append=num_windows), mix64(np.concatenate(anchors))
    )
    text_end = np.repeat(offsets[1:], np.diff(np.searchsorted(start, offsets)))
    return runs.only(start + length <= text_end).cut(_MAX_WINDOWS)[0]
