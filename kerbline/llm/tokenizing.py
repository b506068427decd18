"""Corpus tokenization using a table of distinct words, and decoding using a vocabulary join.

Spark splits the texts into words. Each block of documents is dictionary-encoded as its distinct
words plus a dictionary index (slot) for every position. Only the distinct words are shuffled,
hash-partitioned into shards of the word table. Each shard encodes its distinct words once, and the
token ids are joined back to the blocks and reassembled in the original word order.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from kerbline.llm.arrays import (
    EncodedWords,
    to_list_array,
    hash_strings,
    rebatch_by_size,
    dictionary_encode_words,
    lengths_to_offsets,
)
from kerbline.llm.byte_bpe import ByteBpe, encode_words, pre_tokenize
from kerbline.llm.corpus import select_texts
from kerbline.operators.lineage import (
    materialize,
    materialize_bucketed,
    shuffle_partitions,
)

# Bytes of text in a block. A word is shuffled once per block, however often it occurs there.
BLOCK_BYTES = 32 * 2**20

# Blocks are read in pages and written in batches of texts to limit memory use per task.
_PAGES_PER_BLOCK, _TEXTS_AT_ONCE = 8, 500
# Target words per shard of the word table, counting a word once per block that contains it.
_SHARD_WORDS = 2**20
# Token ids joined to the vocabulary per row; one row per id would cost several times as much.
_IDS_PER_ROW = 8
# Token ids are chunked first, so that no row of the join carries a whole document's ids.
_IDS_PER_CHUNK = 64 * _IDS_PER_ROW


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers as separate byte planes, since the high bytes are mostly zero."""
    planes = values.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<i4").ravel()


def _build_block(doc_ids: list[pa.Array], pages: list[EncodedWords]) -> pa.RecordBatch:
    """Merge pages into a single row with a shared word dictionary."""
    words = pa.concat_arrays([page.distinct for page in pages]).dictionary_encode()
    page_offsets = lengths_to_offsets([len(page.distinct) for page in pages])
    slot_lookup = words.indices.to_numpy()
    slots = [
        _compress_ints(slot_lookup[page_offsets[i] :][page.numbers])
        for i, page in enumerate(pages)
    ]
    n_words = np.concatenate([page.per_text for page in pages], dtype=np.int32)
    return pa.record_batch(
        {
            "doc_ids": to_list_array(pa.concat_arrays(doc_ids), [len(n_words)]),
            "n_words": to_list_array(n_words, [len(n_words)]),
            "slots": [slots],
            "words": to_list_array(words.dictionary, [len(words.dictionary)]),
            "n_distinct": [len(words.dictionary)],
        }
    )


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    # Copy the document ids, since a slice would keep the whole batch and its words in memory.
    pages = (
        (
            pa.array(page["doc_id"].to_pylist(), pa.int64()),
            dictionary_encode_words(page["words"]),
        )
        for page in rebatch_by_size(batches, limit // _PAGES_PER_BLOCK)
    )
    for block in batched(pages, _PAGES_PER_BLOCK):
        yield _build_block(*map(list, zip(*block, strict=True)))


def _sort_slots_by_shard(words: pa.Array, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots of a block's words sorted by shard, and the corresponding shard ids."""
    shard_ids = (hash_strings(words) % np.uint64(shards)).astype(np.int64)
    slots = np.argsort(shard_ids, kind="stable")
    return slots, shard_ids[slots]


def _partition_words(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, words in zip(batch["block"], batch["words"], strict=True):
            slots, shard_ids = _sort_slots_by_shard(words.values, shards)
            distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
            yield pa.record_batch(
                {
                    "shard": distinct_shards,
                    "home": pa.repeat(block_id, len(distinct_shards)),
                    "words": to_list_array(words.values.take(slots), sizes),
                }
            )


def _encode_shard(shard: pa.Table, tokenizer: ByteBpe) -> pa.Table:
    """Encode a shard's words, returning each block's token ids and per-word token counts."""
    words = dictionary_encode_words(shard["words"].combine_chunks())
    ids_by_word = encode_words(words.distinct, tokenizer)
    ids_by_block = [
        ids_by_word.take(indices)
        for indices in np.split(words.numbers, np.cumsum(words.per_text)[:-1])
    ]
    return pa.table(
        {
            "shard": shard["shard"],
            "home": shard["home"],
            "ids": [_compress_ints(ids.flatten().to_numpy()) for ids in ids_by_block],
            "lengths": [
                _compress_ints(ids.value_lengths().to_numpy()) for ids in ids_by_block
            ],
        }
    )


def _assemble_token_ids(
    block_row: pa.Table, encodings: pa.Table, shards: int
) -> pa.Table:
    def decompress_all(parts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.concatenate(
            [np.zeros(0, np.int32), *map(_decompress_ints, parts.to_pylist())]
        )

    encodings, (sorted_slots, _) = encodings.sort_by("shard"), _sort_slots_by_shard(
        block_row["words"][0].values, shards
    )
    ids_by_slot = to_list_array(
        decompress_all(encodings["ids"]), decompress_all(encodings["lengths"])
    )
    ids_by_slot = ids_by_slot.take(np.argsort(sorted_slots))
    slots = decompress_all(block_row["slots"][0].values)
    doc_offsets = lengths_to_offsets(block_row["n_words"][0].values.to_numpy())

    def gather_token_ids(offsets: np.ndarray) -> pa.Array:
        ids_by_word = ids_by_slot.take(slots[offsets[0] : offsets[-1]])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(offsets - offsets[0]), ids_by_word.values
        )

    batch_starts = range(0, len(doc_offsets) - 1, _TEXTS_AT_ONCE)
    ids = [
        gather_token_ids(doc_offsets[start : start + _TEXTS_AT_ONCE + 1])
        for start in batch_starts
    ]
    return pa.table(
        {"doc_id": block_row["doc_ids"][0].values, "ids": pa.chunked_array(ids)}
    )


def encode(
    docs: DataFrame, tokenizer: ByteBpe, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize the full text of each row, returning ``doc_id`` and the token ``ids``.

    No special tokens are added, but any that appear in the text are encoded as their ids. Null or
    empty text has no ids. Rows with duplicate or null document ids each produce an output row,
    other columns are ignored, and empty input returns an empty result.
    """
    pre_tokenized = select_texts(docs).select(
        "doc_id", "size", pre_tokenize(col("text"), tokenizer).alias("words")
    )
    dict_encoded = pre_tokenized.mapInArrow(
        partial(_dictionary_encode_blocks, limit=block_bytes),
        """doc_ids array<long>, n_words array<int>, slots array<binary>,
           words array<string>, n_distinct long""",
    )
    blocks = materialize_bucketed(
        dict_encoded.withColumn("block", monotonically_increasing_id()), "block"
    )
    n_shuffled_words = blocks.agg(F.sum("n_distinct")).first()[0] or 0
    shards = max(
        n_shuffled_words // _SHARD_WORDS, 2 * shuffle_partitions(docs.sparkSession)
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tuple(tokenizer))
    sharded_words = blocks.select("block", "words").mapInArrow(
        partial(_partition_words, shards=shards),
        "shard long, home long, words array<string>",
    )
    word_encodings = sharded_words.groupBy("shard").applyInArrow(
        lambda shard: _encode_shard(shard, ByteBpe(*broadcast_tokenizer.value)),
        "shard long, home long, ids binary, lengths binary",
    )
    return (
        blocks.groupBy("block")
        .cogroup(word_encodings.groupBy("home"))
        .applyInArrow(
            lambda block_row, encodings: _assemble_token_ids(
                block_row, encodings, shards
            ),
            "doc_id long, ids array<int>",
        )
    )


def _split_into_chunks(encoded: DataFrame) -> DataFrame:
    """Split each document's ``ids`` into chunks; only the first has the other columns in ``row``.

    Spark may copy a column into every row that a generator emits. Selecting a column that grows
    with the text alongside the generator would therefore have quadratic cost in the text length.
    """
    passthrough = struct("*").withField("text", lit("")).dropFields("ids")
    return encoded.select(passthrough.alias("others"), "ids").selectExpr(
        f"""inline(transform(
            sequence(1, greatest(array_size(ids), 1), {_IDS_PER_CHUNK}),
            start -> struct(
                if(start = 1, array(others), array()) AS row,
                slice(ids, start, {_IDS_PER_CHUNK}) AS ids)))"""
    )


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive token pieces into texts. A non-empty ``row`` starts a new text."""

    def decode_batch(rows: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pa.record_batch({"row": rows, "text": decoded})

    pending_rows, pending_texts = [], []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["row"].value_lengths().to_numpy())
        runs = to_list_array(
            batch["piece"], np.diff(doc_starts, prepend=0, append=len(batch))
        )
        continuation, *new_texts = pc.binary_join(runs, b"").to_pylist()
        if pending_texts:
            pending_texts[-1] += continuation
        if new_texts:
            rows = pa.concat_arrays([*pending_rows, batch["row"].flatten()])
            yield decode_batch(rows[:-1], [*pending_texts, *new_texts[:-1]])
            pending_rows = [rows[-1:]]
            pending_texts = [bytearray(new_texts[-1])]
    if pending_rows:
        yield decode_batch(pa.concat_arrays(pending_rows), pending_texts)


def decode(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``.

    The ids are joined to the fixed-size vocabulary. A broadcast join preserves row order, so the
    token pieces are concatenated within each partition, without a shuffle.

    Special tokens are included in the output, null and unknown ids are skipped, and invalid UTF-8
    bytes become U+FFFD. A null or empty array decodes to an empty string. Other columns are
    preserved, except that an existing ``text`` is overwritten.
    """
    vocabulary = {
        "id": pa.array(tokenizer.pieces.keys(), pa.int32()),
        "piece": pa.array(tokenizer.pieces.values(), pa.binary()),
    }
    vocab_df = broadcast(
        materialize(encoded.sparkSession.createDataFrame(pa.table(vocabulary)))
    )
    positions = f"sequence(0, greatest(array_size(ids) - 1, 0), {_IDS_PER_ROW})"
    tokens = _split_into_chunks(encoded).selectExpr("*", f"explode({positions}) AS pos")
    for i in range(_IDS_PER_ROW):
        join_condition = expr(f"get(ids, pos + {i}) = id_{i}")
        tokens = tokens.join(
            vocab_df.toDF(f"id_{i}", f"piece_{i}"), join_condition, "left"
        )
    concat_expr = " || ".join(f"coalesce(piece_{i}, X'')" for i in range(_IDS_PER_ROW))
    tokens = tokens.selectExpr(
        "if(pos = 0, row, array()) AS row", f"{concat_expr} AS piece"
    )
    schema = tokens.selectExpr("get(row, 0) AS row", "string(piece) AS text").schema
    texts = tokens.mapInArrow(_concat_pieces, schema)
    return texts.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
