"""Score documents with a hidden Markov language model trained on the same corpus.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token. States emit
symbols: each frequent word has its own, and rare words map to a word class by suffix. Within a
class, a word has probability (c + 1) / (n + v + 1), where c is its count and the class has n tokens
and v distinct words, reserving one pseudocount for out-of-vocabulary words. This keeps the matrices
sent to tasks at a fixed size, while per-word counts for the whole corpus stay in a DataFrame.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
)

from kerbline.llm.arrays import (
    EncodedWords,
    to_list_array,
    rebatch_by_size,
    dictionary_encode_words,
    lengths_to_offsets,
    parent_indices,
)
from kerbline.llm.corpus import select_texts
from kerbline.llm.hidden_markov import (
    Hmm,
    expected_counts,
    initial_model,
    log10_likelihoods,
    reestimate,
    unstack,
)
from kerbline.operators.lineage import materialize

# Symbols are 16-bit ids: word classes come first, followed by the frequent words.
CLASSES = 1024
FREQUENT_WORDS = 2**15 - CLASSES

# Words never contain whitespace, so a newline is a safe end-of-sequence marker.
_EOS_TOKEN = "\n"
# A word gets its own symbol only if it is short and frequent enough for per-state estimates.
_LEAST_COUNT, _MOST_BYTES = 5, 64
_BLOCK_BYTES, _BLOCK_TOKENS = 8 * 2**20, 2**19


class _Vocabulary(NamedTuple):
    """The frequent words, plus training token counts and distinct word counts per symbol."""

    frequent: pa.Array
    tokens: np.ndarray
    words: np.ndarray


def _tokenize(texts: pa.Array) -> EncodedWords:
    words = dictionary_encode_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    return EncodedWords(
        pa.concat_arrays([words.distinct, pa.array([_EOS_TOKEN], words.distinct.type)]),
        np.insert(words.numbers, np.cumsum(words.per_text), len(words.distinct)),
        words.per_text + 1,
    )


def _assign_word_classes(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -3).dictionary_encode()
    class_ids = [
        zlib.crc32(suffix.encode()) % CLASSES
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(class_ids, np.int32)[suffixes.indices.to_numpy()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, _BLOCK_BYTES):
        words, word_ids, _ = _tokenize(batch["text"])
        counts = {
            "word": words,
            "word_class": _assign_word_classes(words),
            "count": np.bincount(word_ids),
        }
        yield pa.record_batch(counts)


def _build_vocabulary(counts_df: DataFrame, frequent_words: int) -> _Vocabulary:
    eligible_df = counts_df.filter(
        f"count >= {_LEAST_COUNT} AND octet_length(word) <= {_MOST_BYTES}"
    )
    frequent = (
        eligible_df.orderBy(desc("count"), "word").limit(frequent_words).toArrow()
    )
    tokens_per_class, words_per_class = np.zeros((2, CLASSES), np.int64)
    class_totals_df = counts_df.groupBy("word_class").agg(F.sum("count"), count("*"))
    for class_id, num_tokens, num_words in class_totals_df.collect():
        tokens_per_class[class_id], words_per_class[class_id] = num_tokens, num_words
    frequent_classes = frequent["word_class"].to_numpy()
    frequent_counts = frequent["count"].to_numpy()
    np.subtract.at(tokens_per_class, frequent_classes, frequent_counts)
    np.subtract.at(words_per_class, frequent_classes, 1)
    return _Vocabulary(
        frequent["word"].combine_chunks(),
        np.concatenate([tokens_per_class, frequent_counts]),
        np.concatenate([words_per_class, np.ones_like(frequent_counts)]),
    )


def _encode(
    batches: Iterator[pa.RecordBatch], frequent: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Encode each document as a symbol sequence plus a list of its rare words and their counts."""
    for batch in rebatch_by_size(batches, _BLOCK_BYTES):
        words, word_ids, lengths = _tokenize(batch["text"])
        vocab_ids = pc.index_in(words, frequent).fill_null(-1).to_numpy()
        symbols = np.where(
            vocab_ids < 0, _assign_word_classes(words), CLASSES + vocab_ids
        ).astype("<u2")[word_ids]
        is_rare = symbols < CLASSES
        doc_word_keys = parent_indices(lengths)[is_rare] << 32 | word_ids[is_rare]
        doc_word_keys, counts = np.unique(doc_word_keys, return_counts=True)
        rare = pa.StructArray.from_arrays(
            [words.take(doc_word_keys & 0xFFFFFFFF), counts.astype(np.int32)],
            ["word", "repeats"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "size": lengths.astype(np.int64),
                "symbols": [
                    seq.tobytes() for seq in np.split(symbols, np.cumsum(lengths)[:-1])
                ],
                "rare": to_list_array(
                    rare, np.bincount(doc_word_keys >> 32, minlength=len(batch))
                ),
            }
        )


def _unpack_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(batch["symbols"].to_pylist()), "<u2"),
        batch["size"].to_numpy(),
    )


def _expectation_step(
    batches: Iterator[pa.RecordBatch], model: Hmm
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros_like(np.vstack(model))
    for batch in rebatch_by_size(batches, _BLOCK_TOKENS):
        totals += np.vstack(expected_counts(model, *_unpack_sequences(batch)))
    nonzero_rows = np.flatnonzero(totals.any(axis=1))
    state_counts = {
        f"state_{i}": counts for i, counts in enumerate(totals[nonzero_rows].T)
    }
    yield pa.record_batch({"row": nonzero_rows, **state_counts})


def _baum_welch_step(train_df: DataFrame, model: Hmm) -> Hmm:
    """Run one Baum-Welch iteration, summing expected counts per task and then across tasks."""
    state_columns = [f"state_{i}" for i in range(len(model.start))]
    schema = ", ".join(["row long", *(f"{name} double" for name in state_columns)])
    counts = (
        train_df.mapInArrow(partial(_expectation_step, model=model), schema)
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in state_columns))
        .toArrow()
    )
    totals = np.zeros_like(np.vstack(model))
    totals[counts["row"].to_numpy()] = np.stack(
        [counts[name].to_numpy() for name in state_columns], 1
    )
    return reestimate(unstack(totals))


def _score_symbols(
    batches: Iterator[pa.RecordBatch], model: Hmm, table: _Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Compute each document's partial scores, excluding the log10(c + 1) terms for rare words."""
    is_frequent = np.arange(len(table.tokens)) >= CLASSES
    log_counts = np.where(is_frequent, np.log10(table.tokens + 1), 0)
    log_class_sizes = np.where(is_frequent, 0, np.log10(table.tokens + table.words + 1))
    for batch in rebatch_by_size(batches, 8 * _BLOCK_TOKENS):
        symbols, lengths = _unpack_sequences(batch)
        sum_per_doc = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
        log_likelihoods = log10_likelihoods(model, symbols, lengths)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("row", "doc_id", "held_out", "size")},
                "n_frequent": sum_per_doc(is_frequent[symbols], dtype=np.int64),
                "frequent_logs": sum_per_doc(log_counts[symbols]),
                "model_logs": log_likelihoods - sum_per_doc(log_class_sizes[symbols]),
            }
        )


def score_with_hmm(
    docs_df: DataFrame,
    held_out: Column | None = None,
    num_states: int = 8,
    iterations: int = 6,
    frequent_words: int = FREQUENT_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Train on rows where ``held_out`` is not true, then score the full text of every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. ``score`` is the exact log10 probability of the
    text under the HMM. ``base_score`` is a unigram baseline with add-one smoothing.

    Null or empty text yields only the EOS token. With no training data, every token is unknown.
    Rows with duplicate or null ids are trained on and scored individually. Other columns are
    ignored, and an empty input produces an empty result.
    """
    if CLASSES + frequent_words > 2**16:
        raise ValueError(
            f"At most {2**16 - CLASSES} words can have a symbol of their own."
        )
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts_df = select_texts(docs_df, held_out=is_held_out)
    counts_df = materialize(
        texts_df.filter("NOT held_out")
        .mapInArrow(_count_words, "word string, word_class int, count long")
        .groupBy("word", "word_class")
        .agg(F.sum("count").alias("count"))
    )
    vocab = _build_vocabulary(counts_df, frequent_words)
    encoded_df = texts_df.mapInArrow(
        partial(_encode, frequent=vocab.frequent),
        """doc_id long, held_out boolean, size long, symbols binary,
           rare array<struct<word: string, repeats: int>>""",
    )
    encoded_df = materialize(
        encoded_df.withColumn("row", monotonically_increasing_id()), "zstd"
    )

    model = initial_model(vocab.tokens, num_states, seed)
    for _ in range(iterations):
        model = _baum_welch_step(
            encoded_df.filter("NOT held_out").select("size", "symbols"), model
        )

    rare_scores_df = (
        encoded_df.select("row", inline("rare"))
        .join(counts_df, "word")
        .groupBy("row")
        .agg(
            expr("sum(repeats) AS n_rare"),
            expr("sum(repeats * log10(count + 1)) AS logs"),
        )
    )
    scored_df = encoded_df.drop("rare").mapInArrow(
        partial(_score_symbols, model=model, table=vocab),
        """row long, doc_id long, held_out boolean, size long,
           n_frequent long, frequent_logs double, model_logs double""",
    )
    train_tokens = int(vocab.tokens.sum())
    rare_logs = coalesce("logs", lit(0.0))
    log_total = math.log10(train_tokens + int(vocab.words.sum()) + 1)
    return scored_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "held_out",
        col("size").alias("n_tokens"),
        expr("n_frequent + coalesce(n_rare, 0) AS n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("frequent_logs") + rare_logs - col("size") * log_total).alias(
            "base_score"
        ),
        (col("model_logs") + rare_logs).alias("score"),
    )
