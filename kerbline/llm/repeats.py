"""Substring deduplication across documents, using a sharded suffix array.

Shuffling every suffix would move fifty times the corpus size. Instead, the texts are materialized
once in blocks that are not shuffled again, and split into passages keyed by their anchors:

1. Count anchors across the corpus. A passage whose anchor occurs once has no duplicates.
2. Each block deduplicates its remaining passages and partitions them by anchor. For hot anchors,
   which would overload a task, each window is partitioned by its own hash instead.
3. Each shard sorts the suffixes of its passages. Those with a long enough common prefix become
   adjacent, and all except those of the earliest document are reported to their source blocks.
4. Each block removes the reported windows and its own later copies of any window.

Hashes only determine which strings are compared. Equality is checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, monotonically_increasing_id

from kerbline.llm.arrays import (
    to_list_array,
    hash_strings,
    rebatch_by_size,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rebatch_by_key,
)
from kerbline.llm.corpus import select_texts
from kerbline.llm.deep_shallow import suffix_ranks
from kerbline.llm.passages import find_passages
from kerbline.operators.lineage import (
    materialize,
    materialize_bucketed,
    shuffle_partitions,
)

BLOCK_BYTES = 4 * 2**20
HOT_ANCHOR_THRESHOLD = 20_000

# Bytes of corpus text per shard of anchor counts.
_SHARD_BYTES = 16 * 2**20
_MAX_DOC_ID = np.iinfo(np.int64).max


class _Settings(NamedTuple):
    length: int
    shards: int
    hot_anchor: int


class _Block(NamedTuple):
    number: int
    text: bytes
    sizes: np.ndarray
    doc_ids: np.ndarray

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each byte position. Positions must be in ascending order."""
        return np.repeat(
            self.doc_ids,
            np.diff(np.searchsorted(positions, lengths_to_offsets(self.sizes))),
        )


class _DistinctPassages(NamedTuple):
    """Each distinct passage's first index (``example``) and smallest document id (``first_doc``).

    The windows of the distinct passages are numbered consecutively, and ``slots`` maps each window
    of the original passages to that number.
    """

    example: np.ndarray
    first_doc: np.ndarray
    slots: np.ndarray


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(batches, limit):
        texts = to_list_array(block["text"].cast(pa.binary()), [len(block)])
        yield pa.record_batch(
            {
                "doc_ids": to_list_array(block["doc_id"], [len(block)]),
                "sizes": to_list_array(block["size"], [len(block)]),
                "text": pc.binary_join(texts, b""),
            }
        )


def _unpack_block(block_row: pa.Table | pa.RecordBatch) -> _Block:
    return _Block(
        block_row["block"][0].as_py(),
        block_row["text"][0].as_py(),
        block_row["sizes"][0].values.to_numpy(),
        block_row["doc_ids"][0].values.fill_null(_MAX_DOC_ID).to_numpy(),
    )


def _anchor_shard_keys(anchors: np.ndarray, shards: int) -> np.ndarray:
    """Return keys with the shard id in the high 32 bits and the anchor's tag in the low 32 bits."""
    shard_ids = (anchors >> np.uint64(32)) % np.uint64(shards)
    return (shard_ids << np.uint64(32) | anchors & np.uint64(0xFFFFFFFF)).view(np.int64)


def _count_anchors(
    batches: Iterator[pa.RecordBatch], plan: _Settings
) -> Iterator[pa.RecordBatch]:
    for block in (
        _unpack_block(batch[i:]) for batch in batches for i in range(len(batch))
    ):
        anchors = find_passages(block.text, block.sizes, plan.length).anchor
        keys, counts = np.unique(
            _anchor_shard_keys(anchors, plan.shards), return_counts=True
        )
        shard_ids, lengths = np.unique(keys >> 32, return_counts=True)
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "home": np.full(len(shard_ids), block.number),
                "tags": to_list_array(keys.astype(np.int32), lengths),
                "counts": to_list_array(counts.astype(np.int32), lengths),
            }
        )


def _find_repeated_anchors(shard: pa.Table, plan: _Settings) -> pa.Table:
    """Return each block's repeated anchor keys and hot anchor keys within this shard."""
    tags = pc.list_flatten(shard["tags"]).to_numpy().view(np.uint32)
    tag_indices = np.unique(tags, return_inverse=True)[1]
    totals = np.bincount(tag_indices, pc.list_flatten(shard["counts"]).to_numpy())[
        tag_indices
    ]
    keys = shard["shard"][0].as_py() << 32 | tags.astype(np.int64)
    row_indices = parent_indices(pc.list_value_length(shard["tags"]).to_numpy())

    def group_keys(mask: np.ndarray) -> pa.Array:
        return to_list_array(
            keys[mask], np.bincount(row_indices[mask], minlength=len(shard))
        )

    key_columns = {
        "keys": group_keys(totals > 1),
        "hot_keys": group_keys(totals >= plan.hot_anchor),
    }
    return pa.table({"home": shard["home"], **key_columns}).take(
        np.unique(row_indices[totals > 1])
    )


def _deduplicate_passages(
    strings: pa.Array, window_counts: np.ndarray, doc_ids: np.ndarray
) -> _DistinctPassages:
    codes = strings.dictionary_encode().indices.to_numpy()
    first_indices = np.unique(codes, return_index=True)[1]
    min_doc_ids = np.full(len(first_indices), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return _DistinctPassages(
        first_indices,
        min_doc_ids,
        concat_ranges(
            lengths_to_offsets(window_counts[first_indices])[codes], window_counts
        ),
    )


def _find_candidate_passages(
    block: _Block, repeated_anchors: pa.Table, plan: _Settings
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a block's passages to shuffle, and the position and slot of each original window."""

    def is_anchor_in(anchors: np.ndarray, column: str) -> np.ndarray:
        keys = pc.list_flatten(repeated_anchors[column]).combine_chunks()
        return np.asarray(pc.is_in(_anchor_shard_keys(anchors, plan.shards), keys))

    passages = find_passages(block.text, block.sizes, plan.length)
    passages = passages.only(is_anchor_in(passages.anchor, "keys"))
    strings = passages.strings(block.text, plan.length)
    distinct_passages = _deduplicate_passages(
        strings, passages.windows, block.doc_at(passages.start)
    )

    representatives = passages.only(distinct_passages.example)
    is_hot = is_anchor_in(representatives.anchor, "hot_keys")
    segments, parents = representatives.cut(
        np.where(is_hot, 1, representatives.windows)
    )
    strings = segments.strings(block.text, plan.length)
    segments.anchor[is_hot[parents]] = hash_strings(strings.filter(is_hot[parents]))
    distinct_segments = _deduplicate_passages(
        strings, segments.windows, distinct_passages.first_doc[parents]
    )
    candidates = {
        "route": segments.anchor[distinct_segments.example].astype(np.int32),
        "home": np.full(len(distinct_segments.example), block.number),
        "slot": lengths_to_offsets(segments.windows[distinct_segments.example])[:-1],
        "doc_id": distinct_segments.first_doc,
        "passage": strings.take(distinct_segments.example),
    }
    return (
        pa.table(candidates),
        concat_ranges(passages.start, passages.windows),
        distinct_segments.slots[distinct_passages.slots],
    )


def _count_windows(passages: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    return pc.binary_length(passages["passage"]).to_numpy() - length + 1


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield, per block, the runs of windows that also occur in a document with a smaller id.

    ``slots`` holds the first slot of each run and ``windows`` holds its length.
    """
    for rows in (group.sort_by("home") for group in rebatch_by_key(batches, "route")):
        window_counts = _count_windows(rows, length)
        doc_ids = rows["doc_id"].to_numpy()
        first_indices, min_doc_ids, slots = _deduplicate_passages(
            rows["passage"], window_counts, doc_ids
        )
        text = b"".join(
            rows["passage"].take(first_indices).to_numpy(zero_copy_only=False)
        )
        starts = concat_ranges(
            lengths_to_offsets(window_counts[first_indices] + length - 1)[:-1],
            window_counts[first_indices],
        )
        ranks = suffix_ranks(text, starts, length)
        min_doc_by_rank = np.full(len(ranks), _MAX_DOC_ID)
        np.minimum.at(
            min_doc_by_rank, ranks, np.repeat(min_doc_ids, window_counts[first_indices])
        )

        row_indices = parent_indices(window_counts)
        duplicates = np.flatnonzero(
            min_doc_by_rank[ranks][slots] < doc_ids[row_indices]
        )
        # Adding the row index leaves a gap between rows, so runs never cross a row boundary.
        run_starts = np.flatnonzero(
            np.diff(duplicates + row_indices[duplicates], prepend=-2) > 1
        )
        row_indices = row_indices[duplicates[run_starts]]
        first_slots = (
            rows["slot"].to_numpy()[row_indices]
            + duplicates[run_starts]
            - lengths_to_offsets(window_counts)[row_indices]
        )
        block_ids, run_counts = np.unique(
            rows["home"].to_numpy()[row_indices], return_counts=True
        )
        yield pa.record_batch(
            {
                "home": block_ids,
                "slots": to_list_array(first_slots.astype(np.int32), run_counts),
                "windows": to_list_array(
                    np.diff(run_starts, append=len(duplicates)).astype(np.int32),
                    run_counts,
                ),
            }
        )


def _remove_duplicate_spans(
    block_row: pa.Table, duplicate_info: pa.Table, plan: _Settings
) -> pa.Table:
    block = _unpack_block(block_row)
    candidates, positions, slots = _find_candidate_passages(block, duplicate_info, plan)
    min_doc_ids = np.repeat(
        candidates["doc_id"].to_numpy(), _count_windows(candidates, plan.length)
    )
    is_duplicate = np.zeros(len(min_doc_ids), bool)
    runs = (
        pc.list_flatten(duplicate_info[name]).to_numpy()
        for name in ("slots", "windows")
    )
    is_duplicate[concat_ranges(*runs)] = True
    positions = positions[
        is_duplicate[slots] | (min_doc_ids[slots] < block.doc_at(positions))
    ]

    offsets = lengths_to_offsets(block.sizes)
    doc_indices = parent_indices(np.diff(np.searchsorted(positions, offsets)))
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) > plan.length) | (np.diff(doc_indices) > 0)
    start = positions[is_boundary[:-1]]
    end = positions[is_boundary[1:]]
    doc_indices = doc_indices[is_boundary[:-1]]
    end = end + plan.length
    gaps = zip([0, *end.tolist()], [*start.tolist(), len(block.text)], strict=True)
    deduped_text = b"".join(block.text[lo:hi] for lo, hi in gaps)
    removed_sizes = np.bincount(doc_indices, end - start, len(block.sizes)).astype(
        np.int64
    )
    bounds = lengths_to_offsets(block.sizes - removed_sizes).tolist()
    spans = pa.StructArray.from_arrays(
        [start - offsets[doc_indices], end - offsets[doc_indices]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block_row["doc_ids"][0].values,
            "n_bytes": block.sizes.astype(np.int64),
            "spans": to_list_array(
                spans, np.bincount(doc_indices, minlength=len(block.sizes))
            ),
            "kept": [
                deduped_text[lo:hi] for lo, hi in zip(bounds, bounds[1:], strict=False)
            ],
        }
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every ``length``-byte substring also found in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets ``start`` and
    exclusive ``end``, and the ``kept`` bytes, which may begin or end within a UTF-8 character.
    Substrings never cross document boundaries and are matched against the original input, not the
    deduplicated output. ``block_bytes`` and ``hot_anchor`` only limit the work per task.

    Null text is treated as empty, and duplicates within a single document are preserved. Rows with
    the same id each produce an output row and are not deduplicated against each other; a null id
    is treated as the largest. Other columns are ignored, and empty input returns an empty result.
    """
    packed = select_texts(docs).mapInArrow(
        partial(_pack_blocks, limit=block_bytes),
        "doc_ids array<long>, sizes array<int>, text binary",
    )
    blocks = materialize_bucketed(
        packed.withColumn("block", monotonically_increasing_id()), "block"
    )
    total_bytes = (
        blocks.select(explode("sizes").alias("size")).agg(F.sum("size")).first()[0] or 0
    )
    shards = max(total_bytes // _SHARD_BYTES, 2 * shuffle_partitions(docs.sparkSession))
    plan = _Settings(length, shards, hot_anchor)

    anchor_counts = blocks.mapInArrow(
        partial(_count_anchors, plan=plan),
        "shard long, home long, tags array<int>, counts array<int>",
    )
    repeated_anchors = materialize(
        anchor_counts.groupBy("shard").applyInArrow(
            lambda shard: _find_repeated_anchors(shard, plan),
            "home long, keys array<long>, hot_keys array<long>",
        )
    )
    duplicate_windows = (
        blocks.groupBy("block")
        .cogroup(repeated_anchors.groupBy("home"))
        .applyInArrow(
            lambda block_row, anchors: _find_candidate_passages(
                _unpack_block(block_row), anchors, plan
            )[0],
            "route int, home long, slot long, doc_id long, passage binary",
        )
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_find_duplicate_windows, length=length),
            "home long, slots array<int>, windows array<int>",
        )
    )
    duplicate_info = repeated_anchors.withColumns(
        {"slots": array(), "windows": array()}
    ).unionByName(duplicate_windows.withColumns({"keys": array(), "hot_keys": array()}))
    return (
        blocks.groupBy("block")
        .cogroup(duplicate_info.groupBy("home"))
        .applyInArrow(
            lambda block_row, duplicate_info: _remove_duplicate_spans(
                block_row, duplicate_info, plan
            ),
            "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )
