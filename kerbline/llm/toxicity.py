"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a small latent vector, and every pair of terms in a text contributes the
dot product of their vectors. This captures interactions: an insult and a mention of a group can
score higher together than separately.

Terms are the lowercased words and their prefixes of four to seven characters, so the model
generalizes across inflected forms. Spark counts the terms and selects those associated with the
label, individually or in pairs; the model is then fitted on the selected terms of a bounded sample.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from kerbline.llm.arrays import (
    to_list_array,
    hash_strings,
    rebatch_by_size,
    dictionary_encode_words,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from kerbline.llm.corpus import labelled_sample, select_texts, text_or_empty
from kerbline.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
    predict_proba,
)
from kerbline.operators.lineage import materialize, release

THRESHOLD = 0.7
MAX_LABELLED_ROWS = 40_000
MAX_TERMS = 2048
PAIRED_TERMS = 512
MAX_PARTNER_TERMS = 64

_STEM_LENGTHS = (4, 5, 6, 7)
_BLOCK_BYTES = 2 * 2**20
# Each task emits a count for every term pair, so process the bounded sample with few tasks.
_PAIR_TASKS = 12
# Critical value of the likelihood-ratio test for a single term at p = 0.001.
_TERM_SIGNIFICANCE_THRESHOLD = 10.83
# Critical value at the same level, corrected for multiple comparisons across 250,000 pairs.
_PAIR_SIGNIFICANCE_THRESHOLD = 34.7


class ToxicityModel(NamedTuple):
    """Sorted hashes of the selected terms, and the factorization machine using them as features."""

    terms: np.ndarray
    machine: FactorizationMachine


def _hash_word_terms(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and term hashes, in word order."""
    lengths = pc.utf8_length(words).to_numpy()
    hashes = [hash_strings(words)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, length).dictionary_encode()
        hashes.append(~hash_strings(stems.dictionary)[stems.indices.to_numpy()])
    has_term = lengths[:, None] >= [0, *_STEM_LENGTHS]
    return np.nonzero(has_term)[0], np.stack(hashes, axis=1)[has_term].view(np.int64)


def _count_terms(
    texts: pa.Array, terms: np.ndarray | None
) -> tuple[np.ndarray, SparseRows]:
    """Return the sorted terms and their counts per text, using all terms if ``terms`` is None."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    words = dictionary_encode_words(pc.ascii_split_whitespace(normalized))
    word_indices, hashes = _hash_word_terms(words.distinct)
    if terms is None:
        terms, term_indices = np.unique(hashes, return_inverse=True)
    else:
        term_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
        word_indices = word_indices[term_indices >= 0]
        term_indices = term_indices[term_indices >= 0]
    terms_per_word = np.bincount(word_indices, minlength=len(words.distinct))
    matched_positions = np.flatnonzero(terms_per_word[words.numbers])
    doc_indices = parent_indices(words.per_text)[matched_positions]
    word_codes = words.numbers[matched_positions]
    columns = term_indices[
        concat_ranges(
            lengths_to_offsets(terms_per_word)[word_codes], terms_per_word[word_codes]
        )
    ]
    doc_term_keys, counts = np.unique(
        np.repeat(doc_indices, terms_per_word[word_codes]) << 32 | columns,
        return_counts=True,
    )
    return terms, SparseRows(
        doc_term_keys >> 32, doc_term_keys & 0xFFFFFFFF, counts, len(texts)
    )


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    _, counts = _count_terms(texts, terms)
    return counts._replace(value=np.log2(1 + counts.value))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(batches, _BLOCK_BYTES):
        terms, term_counts = _count_terms(block["text"], None)
        is_toxic = block["toxic"].to_numpy()[term_counts.row] == 1
        yield pa.record_batch(
            {
                "term": terms,
                "toxic": np.bincount(
                    term_counts.column[is_toxic], minlength=len(terms)
                ),
                "clean": np.bincount(
                    term_counts.column[~is_toxic], minlength=len(terms)
                ),
            }
        )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count a partition's toxic and clean texts containing each term pair, keyed by term index."""
    clean, toxic = cooccurrences = np.zeros((2, len(terms), len(terms)), np.int64)
    for block in rebatch_by_size(batches, _BLOCK_BYTES):
        _, term_counts = _count_terms(block["text"], terms)
        doc_term_matrix = np.zeros((len(block), len(terms)), np.float32)
        doc_term_matrix[term_counts.row, term_counts.column] = 1
        for label, counts in enumerate(cooccurrences):
            class_rows = doc_term_matrix[block["toxic"].to_numpy() == label]
            counts += (class_rows.T @ class_rows).astype(np.int64)
    given, term = observed_pairs = np.nonzero(toxic + clean)
    yield pa.record_batch(
        {
            "given": given.copy(),
            "term": term.copy(),
            "toxic": toxic[observed_pairs],
            "clean": clean[observed_pairs],
        }
    )


def _sum_label_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _likelihood_ratio(total_toxic: Column, total_clean: Column) -> Column:
    """Compute the likelihood-ratio statistic of ``toxic`` and ``clean`` counts given the totals."""

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (toxic + clean))).otherwise(0)
            for count in (toxic, clean)
        )

    toxic, clean = col("toxic"), col("clean")
    return 2 * (
        log_likelihood(toxic, clean)
        + log_likelihood(total_toxic - toxic, total_clean - clean)
        - log_likelihood(total_toxic, total_clean)
    )


def _collect_top_terms(counts: DataFrame, score: Column, max_terms: int) -> np.ndarray:
    top_terms = counts.orderBy(score.desc(), "term").limit(max_terms)
    return np.array(sorted(row.term for row in top_terms.collect()), np.int64)


def _select_partner_terms(
    examples: DataFrame, frequent_terms: np.ndarray, predictive_terms: np.ndarray
) -> np.ndarray:
    """Select additional frequent terms associated with either class, given another term."""
    pair_counts = examples.coalesce(_PAIR_TASKS).mapInArrow(
        partial(_count_pairs, terms=frequent_terms),
        "given long, term long, toxic long, clean long",
    )
    # A term co-occurs most often with itself, so its maximum count is its document frequency.
    doc_frequencies = (
        F.max(name).over(Window.partitionBy("given")) for name in ("toxic", "clean")
    )
    partners = (
        _sum_label_counts(pair_counts, "given", "term")
        .withColumn("statistic", _likelihood_ratio(*doc_frequencies))
        .filter(col("statistic") >= _PAIR_SIGNIFICANCE_THRESHOLD)
        .select(explode(array("given", "term")).alias("term"), "statistic")
        .filter(
            ~col("term").isin(
                np.flatnonzero(np.isin(frequent_terms, predictive_terms)).tolist()
            )
        )
        .groupBy("term")
        .agg(F.max("statistic").alias("statistic"))
    )
    return frequent_terms[
        _collect_top_terms(partners, col("statistic"), MAX_PARTNER_TERMS)
    ]


def _select_terms(examples: DataFrame, max_terms: int, paired_terms: int) -> np.ndarray:
    """Select terms significantly more common in toxic texts, plus those predictive in pairs."""
    totals = examples.selectExpr("count_if(toxic = 1)", "count_if(toxic = 0)").first()
    total_toxic, total_clean = map(lit, totals)
    partial_counts = examples.mapInArrow(
        _count_documents, "term long, toxic long, clean long"
    )
    counts = materialize(_sum_label_counts(partial_counts, "term").filter("toxic > 0"))
    statistic = _likelihood_ratio(total_toxic, total_clean)
    has_positive_association = col("toxic") * total_clean > col("clean") * total_toxic
    significant = counts.filter(
        has_positive_association & (statistic >= _TERM_SIGNIFICANCE_THRESHOLD)
    )
    predictive_terms = _collect_top_terms(significant, statistic, max_terms)
    frequent_terms = _collect_top_terms(counts, col("toxic"), paired_terms)
    release(counts)
    return np.union1d(
        predictive_terms,
        _select_partner_terms(examples, frequent_terms, predictive_terms),
    )


def _describe(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_size(batches, _BLOCK_BYTES):
        features = _extract_features(block["text"], terms)
        lengths = np.bincount(features.row, minlength=features.count)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "toxic": block["toxic"],
                "columns": to_list_array(features.column.astype(np.int32), lengths),
                "values": to_list_array(features.value.astype(np.float32), lengths),
            }
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    max_terms: int = MAX_TERMS,
    factors: int = 4,
    penalty: float = 0.3,
    steps: int = 300,
    paired_terms: int = PAIRED_TERMS,
) -> ToxicityModel:
    """Train a model on at most ``max_rows`` labels, each a ``doc_id`` and ``toxic`` (0 or 1).

    Only the ``max_terms`` most predictive terms of the labelled texts are collected, plus at most
    ``MAX_PARTNER_TERMS`` that are predictive only in combination with another term. The latter are
    selected from the ``paired_terms`` terms with the highest document frequency in toxic texts.

    Null labels and labels with no matching document are ignored, and a duplicated label counts
    twice. With no usable labels, every text scores 0.5.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    sample = labelled_sample(select_texts(docs), valid_labels, max_rows)
    examples = materialize(sample.select("doc.*", "label.toxic"))
    terms = _select_terms(examples, max_terms, paired_terms)
    schema = "doc_id long, toxic int, columns array<int>, values array<float>"
    features_df = examples.mapInArrow(partial(_describe, terms=terms), schema)
    # Apply the limit again, because one label can match many rows with duplicate ids.
    table = (
        features_df.orderBy(xxhash64(*features_df.columns)).limit(max_rows).toArrow()
    )
    release(examples)
    features = SparseRows(
        parent_indices(pc.list_value_length(table["columns"]).to_numpy()),
        pc.list_flatten(table["columns"]).to_numpy().astype(np.int64),
        pc.list_flatten(table["values"]).to_numpy().astype(np.float64),
        table.num_rows,
    )
    machine = fit_factorization_machine(
        features, table["toxic"].to_numpy(), len(terms), factors, penalty, steps
    )
    return ToxicityModel(terms, machine)


def _score_column(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "size": pc.binary_length(texts)})
        scores = [
            predict_proba(model.machine, _extract_features(block["text"], model.terms))
            for block in rebatch_by_size([batch], _BLOCK_BYTES)
        ]
        return pa.array(np.concatenate(scores))

    return toxicity(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the row's full text is toxic.

    The score depends only on the text, and no shuffle is required. Null or empty text scores the
    same as text with none of the model's terms. Rows with duplicate or null ids each produce an
    output row, other columns are ignored, and empty input returns an empty result.
    """
    return docs.select("doc_id", _score_column(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score_column(model) < threshold)
