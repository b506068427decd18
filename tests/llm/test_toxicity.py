"""The insults and target groups in these texts are synthetic test data."""

import random
from itertools import combinations, product
from zlib import crc32

import numpy as np
import pytest

from kerbline.llm.factorization import FactorizationMachine, SparseRows, predict_proba
from kerbline.llm.jobs import toxicity_scores
from kerbline.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    table,
)
from tests.support import assert_same_rows, collect_rows

# Each insult is toxic for only one group (XOR), so the labels are not linearly separable.
PHRASES = {
    f"{a}, {b}!": 0 for a, b in product(["rusty", "mossy"], ["Robots", "Trolls"])
}
PHRASES |= {"rusty, Robots!": 1, "mossy, Trolls!": 1}


def create_labels_df(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    phrases = rng.choices([*PHRASES, "", "", "", ""], k=800)
    texts = [
        f"{generate_text(rng, 9)} {phrase} {generate_text(rng, 9)}"
        for phrase in phrases
    ]
    labels = [(doc_id, PHRASES.get(phrase, 0)) for doc_id, phrase in enumerate(phrases)]
    labels += [(800, 0), (801, None), (None, 1), (9999, 1), labels[0]]
    return create_documents_df(
        spark, enumerate(texts + EDGE_CASE_TEXTS)
    ), create_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


def test_learns_term_interactions_where_linear_model_fails(spark, examples, model):
    def predict_labels(fitted_model):
        scores_df = score_toxicity(
            create_documents_df(spark, enumerate(PHRASES)), fitted_model
        )
        return [int(score >= 0.7) for _, score in sorted(collect_rows(scores_df))]

    assert predict_labels(model) == list(PHRASES.values())
    assert predict_labels(fit_toxicity(*examples, factors=0)) != list(PHRASES.values())


def test_learns_interaction_when_neither_term_is_predictive_alone(spark):
    rng, phrases = random.Random(3), [*PHRASES] * 100
    docs_df = create_documents_df(
        spark, enumerate(f"{generate_text(rng, 9)} {phrase}" for phrase in phrases)
    )
    fitted_model = fit_toxicity(
        docs_df, create_labels_df(spark, enumerate(map(PHRASES.get, phrases)))
    )
    clean_df = drop_toxic(create_documents_df(spark, enumerate(PHRASES)), fitted_model)
    assert_same_rows(
        clean_df.select("text"), [(text,) for text in PHRASES if not PHRASES[text]]
    )


def test_drop_toxic_scans_full_text_and_preserves_clean_rows(spark, model):
    long_text = generate_text(random.Random(2), 100_000)
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (0, "again"),
        (0, "again"),
        (None, "no id"),
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, (0, f"{long_text} “RUSTY” robots")]
    )
    assert_same_rows(drop_toxic(docs_df, model), create_documents_df(spark, clean_rows))
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_scores_are_neutral_without_labels(spark):
    docs_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_labels_df(spark, []))
    )
    assert_same_rows(
        scores_df, [(doc_id, 0.5) for doc_id in range(len(EDGE_CASE_TEXTS))]
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    weights, factors, values = (rng.normal(size=size) for size in (5, (3, 5), 5))
    pairs = combinations(range(5), 2)
    interactions = sum(
        factors[:, a] @ factors[:, b] * values[a] * values[b] for a, b in pairs
    )
    row = SparseRows(np.zeros(5, int), np.arange(5), values, 1)
    (probability,) = predict_proba(FactorizationMachine(0.3, weights, factors), row)
    assert np.log(probability / (1 - probability)) == pytest.approx(
        0.3 + weights @ values + interactions
    )


def test_toxicity_job_meets_precision_and_recall_on_held_out_labels(
    spark, large_corpus
):
    predictions = {
        row.doc_id: row for row in toxicity_scores(spark, large_corpus).collect()
    }
    assert len(predictions) == len(read_parquet_rows(large_corpus, "documents"))
    for row in predictions.values():
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    held_out = [
        label
        for label in read_parquet_rows(large_corpus, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], predictions[label["doc_id"]].predicted) for label in held_out]
    ).T
    assert (
        y_true @ y_pred >= 0.85 * y_true.sum()
        and y_true @ y_pred >= 0.95 * y_pred.sum()
    )
