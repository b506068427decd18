"""All credentials in this file are synthetic test data."""

import operator
import random
import re
from functools import reduce
from hashlib import sha256

import pytest

from kerbline.llm.jobs import secret_spans
from kerbline.llm.secret_scan import (
    DEFAULT_RULES,
    FORMAT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from kerbline.llm.trigrams import build_trigram_index, trigram_query, trigrams_of
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, read_parquet_rows
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PLAIN_RULES = (
    SecretRule("assign", f"(?i){ASSIGNMENT_PATTERN}", 6, 2),
    SecretRule("access", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "[0-9a-f]+", 24),
)
SECRET_SAMPLES = [
    "🙂é PassWord : 'hunter22' and ApiKey=12345 and API_KEY=123456",
    "token=token : abcdefg",
    "ſecret=abcdefg toKen=abcdefg",
    f"token={'0f' * 12} {'a' * 23} AKIA{'X' * 15} AKIAAKIA{'7' * 24}",
    f"see https://ann:letmein@host/ ghp_{'z' * 36} xoxb-{'1' * 10} sk_live_{'Z' * 20}",
    f"AIza{'q' * 35} eyJ{'h' * 10}.eyJ{'i' * 10}.{'j' * 10}",
    "-----BEGIN RSA PRIVATE KEY-----\nTk9UIEEgS0VZ\n-----END RSA PRIVATE KEY----- after",
    *(f"{'.' * offset}passwd=opensesame" for offset in range(1017, 1026)),
    "secret=abcdefg é " * 20_000,
]


def find_secrets_brute_force(text, rules):
    matches = [
        (
            match.start(),
            rule_index,
            {"kind": rule.kind, "start": match.start(), "end": match.end()},
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [span for *_, span in sorted(matches)]


def matches_query(query, text):
    if query is None or isinstance(query, str):
        return query is None or query in text.lower()
    combine = operator.and_ if query.sign == "&" else operator.or_
    return reduce(combine, (matches_query(part, text) for part in query.parts))


def test_indexed_scan_matches_full_scan(spark):
    rows = [
        (i * 31 - 64, text) for i, text in enumerate(SECRET_SAMPLES + EDGE_CASE_TEXTS)
    ]
    rows += [(None, SECRET_SAMPLES[0]), rows[0], (rows[0][0], "nothing here")]
    expected = [
        (doc_id, find_secrets_brute_force(text, PLAIN_RULES + FORMAT_RULES))
        for doc_id, text in rows
    ]
    assert len({span["kind"] for _, spans in expected for span in spans}) == len(
        DEFAULT_RULES
    )
    assert_same_rows(find_secrets(create_documents_df(spark, rows)), expected)


def test_secret_spans_job_returns_counts_and_hashes_without_python_udfs(
    spark, city, capsys
):
    expected = []
    for doc in read_parquet_rows(city, "documents"):
        spans = find_secrets_brute_force(doc["text"], PLAIN_RULES)
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        counts = [serialized_spans.count(rule.kind) for rule in PLAIN_RULES]
        expected.append(
            (doc["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    result_df = secret_spans(spark, city)
    assert_same_rows(result_df.drop("spans"), expected)
    result_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_verifies_only_candidates_from_prebuilt_index(spark):
    index = build_trigram_index(
        create_documents_df(spark, [(1, "a TOKEN: é"), (2, "plain")])
    )
    updated_df = create_documents_df(
        spark, [(1, "token=abcdef"), (2, f"token=abcdef {'0' * 24}")]
    )
    result_df = find_secrets(
        updated_df, [SecretRule("word", "token"), DEFAULT_RULES[2]], index
    )
    assert_same_rows(
        result_df.select("doc_id", "secrets.kind"), [(1, ["word"]), (2, ["hex"])]
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_input = {
        f"é token={'0f' * 12}.x and AKIA{'X' * 16}.": "é [REDACTED] and [REDACTED].",
        f"{'a' * 24}AKIA{'X' * 16}": "[REDACTED][REDACTED]",
        "token=short": "token=short",
        "": "",
        None: None,
    }
    docs_df = create_documents_df(spark, enumerate(expected_by_input))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same_rows(
        redacted_df, create_documents_df(spark, enumerate(expected_by_input.values()))
    )
    assert redact_secrets(docs_df.limit(0)).isEmpty()


def test_redaction_preserves_non_secret_characters_in_long_text(spark):
    separator = "\ufeff🙂 é\0\ufffe "
    docs_df = create_documents_df(
        spark, [(1, f"{separator}secret=abcdefg" * 60_000 + separator)]
    )
    assert (
        redact_secrets(docs_df).first().text
        == f"{separator}[REDACTED]" * 60_000 + separator
    )


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z]+", {"aki", "kia"}),
        ("ab[cd]e?", {"abc", "abd"}),
        ("(abc)+x|(de){2,}", {"abc", "ded", "ede"}),
        ("abc|de", set()),
        ("(abc)*", set()),
        ("[0-9a-f]+", set()),
        (r"\p{L}abc", set()),
        ("[x[y]]abc", set()),
    ],
)
def test_extracts_required_trigrams(pattern, trigrams):
    assert trigrams_of(trigram_query(pattern)) == trigrams


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(2)

    def generate_pattern(depth):
        atoms = ["a", "b", "ab", "Ab", "bab", "[ab]", "[^a]", "."]
        if depth:
            atoms += [
                f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})",
                f"(?!{generate_pattern(0)})b",
            ]
        quantifiers = ["", "", "", "", "?", "*", "+", "{2}", "{1,2}?"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 4))
        )

    texts = ["".join(rng.choices("aAbc", k=8)) for _ in range(150)]
    num_rejected = 0
    for pattern in (generate_pattern(1) for _ in range(300)):
        query = trigram_query(pattern)
        rejected = [text for text in texts if not matches_query(query, text)]
        assert not any(map(re.compile(pattern).search, rejected)), pattern
        num_rejected += len(rejected)
    assert num_rejected > 10_000
