import math
import random
import re
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from kerbline.llm.hidden_markov import (
    expected_counts,
    log10_likelihoods,
    reestimate,
    unstack,
)
from kerbline.llm.jobs import language_model_scores
from kerbline.llm.language_model import score_with_hmm
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_rows

SEQUENCES = [[2], [0, 1, 3, 3, 0], [1, 1, 2]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([1, 5, 3])
MODEL = reestimate(unstack(np.random.default_rng(1).exponential(5, (9, 3))))


def compute_path_probabilities(sequence):
    return {
        path: MODEL.start[path[0]]
        * math.prod(MODEL.transition[step] for step in pairwise(path))
        * MODEL.emission[sequence, path].prod()
        for path in product(range(3), repeat=len(sequence))
    }


def compute_baseline_rows(rows, is_held_out):
    token_lists = [
        re.findall(rb"\S+", (text or "").encode().lower()) + [None] for _, text in rows
    ]
    tokenized_docs = [
        (doc_id, tokens) for (doc_id, _), tokens in zip(rows, token_lists, strict=True)
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def test_likelihood_equals_sum_over_all_paths():
    expected = [
        math.log10(sum(compute_path_probabilities(sequence).values()))
        for sequence in SEQUENCES
    ]
    assert list(log10_likelihoods(MODEL, SYMBOLS, LENGTHS)) == pytest.approx(expected)


def test_expected_counts_equal_weighted_average_over_all_paths():
    expected = unstack(np.zeros((9, 3)))
    for sequence in SEQUENCES:
        path_probabilities = compute_path_probabilities(sequence)
        for path, probability in path_probabilities.items():
            posterior = probability / sum(path_probabilities.values())
            expected.start[path[0]] += posterior
            np.add.at(expected.occupancy, list(path), posterior)
            np.add.at(expected.emission, (sequence, path), posterior)
            for step in pairwise(path):
                expected.transition[step] += posterior
    assert np.vstack(expected_counts(MODEL, SYMBOLS, LENGTHS)) == pytest.approx(
        np.vstack(expected)
    )


def test_job_matches_reference_counts_and_outperforms_unigram_on_held_out_docs(
    spark, city
):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_parquet_rows(city, "documents")
    ]
    actual = language_model_scores(spark, city).toArrow()
    expected = compute_baseline_rows(
        rows, lambda doc_id: crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows(actual.drop_columns("score"), expected)
    held_out = actual.to_pandas().query("held_out").sum()
    assert (held_out.score - held_out.base_score) / held_out.n_tokens > 0.2


def test_hmm_handles_edge_case_rows_and_is_sensitive_to_word_order(spark):
    rng = random.Random(1)
    training_texts = [
        generate_text(rng, 200, rng.choice(["ab", "yz"])) for _ in range(40)
    ]
    rows = [
        *enumerate(
            [
                *training_texts,
                *EDGE_CASE_TEXTS,
                "AB\x0bab\xa0ab É é",
                generate_text(rng, 30_000, "ab"),
            ]
        )
    ]
    rows += [
        rows[0],
        (None, "no id"),
        (-1, "ab ab ab zy zy zy"),
        (-2, "ab zy ab zy ab zy new"),
    ]
    actual = score_with_hmm(
        create_documents_df(spark, rows), col("doc_id") < 0, 4, 3, frequent_words=30
    )
    actual = collect_rows(actual)
    assert_same_rows(
        [row[:-1] for row in actual],
        compute_baseline_rows(rows, lambda doc_id: doc_id in (-1, -2)),
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)
    score_gain = {row[0]: row[-1] - row[-2] for row in actual}
    assert score_gain[-1] > score_gain[-2] + 1


def test_hmm_handles_empty_training_set(spark):
    docs = create_documents_df(spark, [(1, "a b")])
    actual = score_with_hmm(docs, lit(True), iterations=1)
    assert_same_rows(actual, [(1, True, 3, 0, 0, 0.0, 3 * math.log10(1 / 1024))])
    assert score_with_hmm(docs.limit(0), iterations=1).isEmpty()
