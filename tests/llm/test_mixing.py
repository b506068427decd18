import random
import re
from collections import Counter

import numpy as np
import pytest

from kerbline.llm import jobs, mixing
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    read_parquet_rows,
    table,
)
from tests.support import assert_same_rows, collect_rows


def fit_sampling_rates(spark, token_counts, posteriors, target_weights):
    rows = [
        (i, token_counts[i], dict(zip("abc", probs, strict=False)))
        for i, probs in enumerate(posteriors)
    ]
    schema = "doc_id long, n_tokens long, posteriors map<string, double>"
    rates_df = mixing.fit_rates(table(spark, rows, schema), target_weights).orderBy(
        "doc_id"
    )
    return np.array([row.rate for row in rates_df.collect()])


def test_mixture_job_matches_target_language_weights(spark, city, capsys):
    plan_df = jobs.mixture_rates(spark, city)
    lang_by_doc_id = {
        doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(city, "documents")
    }
    expected_tokens = Counter()
    sampled_tokens = Counter()
    num_correct = 0
    for row in plan_df.collect():
        expected_tokens.update(
            {lang: row.rate * row.n_tokens * p for lang, p in row.posteriors.items()}
        )
        sampled_tokens[lang_by_doc_id[row.doc_id]] += row.copies * row.n_tokens
        num_correct += (
            max(row.posteriors, key=row.posteriors.get) == lang_by_doc_id[row.doc_id]
        )
    assert num_correct >= 0.95 * len(lang_by_doc_id)
    for lang, weight in jobs.TARGET_WEIGHTS.items():
        assert expected_tokens[lang] / expected_tokens.total() == pytest.approx(
            weight, abs=0.001
        )
        assert sampled_tokens[lang] / sampled_tokens.total() == pytest.approx(
            weight, abs=0.05
        )
    plan_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_soft_assignments_meet_targets_with_some_zero_rates(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.4] * 3, 200)
    token_counts = rng.integers(1, 99, 200)
    rates = fit_sampling_rates(
        spark, token_counts, posteriors, {"a": 12, "b": 7, "c": 1, "absent": 5}
    )
    assert list(
        (rates * token_counts) @ posteriors / token_counts.sum()
    ) == pytest.approx([0.6, 0.35, 0.05], 0.03)
    assert rates.min() == 0


def test_infeasible_target_converges_to_least_squares_solution(spark):
    rates = fit_sampling_rates(
        spark, [100, 100], [(1.0, 0.0), (0.5, 0.5)], {"a": 0, "b": 1}
    )
    # (50 r)^2 / 150 + (50 r - 200)^2 / 50 is minimized at r = 3.
    assert list(rates) == pytest.approx([0, 3], abs=0.01)


def test_plan_and_apply_mixture_handle_edge_case_rows(spark):
    rng = random.Random(1)
    examples = [
        (generate_text(rng, 300, "ab"), "a"),
        (generate_text(rng, 300, "yz"), "z"),
    ]
    examples += [(None, "a"), ("yy", None), ("yy", "other"), ("", "wordless")]
    labelled_df = table(spark, examples, "text string, domain string")
    rows = [(1, None), (2, " "), (3, "ab " * 45_000), (None, "ba " * 45_000)]
    docs_df = create_documents_df(spark, rows + [(4, "zy " * 5000)] * 2)
    plan_df = mixing.plan_mixture(
        docs_df, labelled_df, {"a": 0, "z": 1, "wordless": 1}, 30_000
    )
    assert_same_rows(
        plan_df.selectExpr("doc_id", "n_tokens", "round(rate, 3)", "copies"),
        [(1, 0, 1.0, 1), (2, 0, 1.0, 1), (4, 10_000, 3.0, 3)]
        + [(3, 45_000, 0.0, 0), (None, 45_000, 0.0, 0)],
    )
    mixed_df = mixing.apply_mixture(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[0] for row in collect_rows(mixed_df)) == {1: 1, 2: 1, 4: 6}
    assert mixing.plan_mixture(docs_df.limit(0), labelled_df, {"a": 1}).isEmpty()


def test_keeps_each_document_once_without_labels(spark):
    empty_labels_df = table(spark, [], "text string, domain string")
    plan_df = mixing.plan_mixture(
        create_documents_df(spark, [(1, "a b")]), empty_labels_df, {"a": 1}
    )
    assert_same_rows(plan_df, [(1, 2, [], 1.0, 1)])
