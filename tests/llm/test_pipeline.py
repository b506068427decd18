"""The toxic term and the password in these documents are synthetic test data."""

import random

import corpus_pipeline
from tests.llm.samples import generate_text, table
from tests.support import assert_same_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABET_BY_LANGUAGE = {"en": "abcd", "de": "klmn", "fr": "opqr", "es": "wxyz"}


def make_document(doc_id, text, lang=None):
    return doc_id, text, lang, None, None if text is None else len(text)


def write_corpus(spark, data_dir, docs, labels):
    table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    docs, labels = [], []
    for doc_id, lang in enumerate(["en"] * 150 + ["de", "fr", "es"] * 20):
        is_toxic = doc_id % 10 == 0
        text = (
            generate_text(rng, 60, ALPHABET_BY_LANGUAGE[lang]) + " gruntfish" * is_toxic
        )
        docs.append(make_document(doc_id, text, lang))
        labels.append((doc_id, 1, int(is_toxic)))
    spanish_text = generate_text(rng, 60, "wxyz")
    docs += [
        make_document(300, f"{spanish_text} password=opensesame"),
        make_document(301, f"{spanish_text} zz"),
        make_document(302, generate_text(rng, 60, "wxyz") + " Gruntfish!"),
        make_document(303, None),
        make_document(304, ""),
    ]
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs, labels))
    assert tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "text"]
    rows = collect_rows(tokens_df.select("doc_id", "text"))
    assert {row for row in rows if row[0] >= 300} == {
        (300, f"{spanish_text} [REDACTED]"),
        (303, ""),
    }
    assert all(
        text == docs[doc_id][1] and doc_id % 10 for doc_id, text in rows if doc_id < 300
    )
    assert {doc_id for doc_id in range(150, 210) if doc_id % 10} <= dict(rows).keys()
    assert 0.3 < sum(doc_id < 150 for doc_id, _ in rows) / len(rows) < 0.5


def test_redaction_updates_character_counts(spark):
    docs = [
        make_document(1, "a token=abcdef b"),
        make_document(2, "clean"),
        make_document(3, None),
    ]
    result_df = corpus_pipeline.without_secrets(
        spark, table(spark, docs, DOCUMENTS_SCHEMA), ""
    )
    assert_same_rows(
        result_df,
        table(spark, [make_document(1, "a [REDACTED] b"), *docs[1:]], DOCUMENTS_SCHEMA),
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
