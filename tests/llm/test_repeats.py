import random
import re
from bisect import bisect_left
from hashlib import sha256

import numpy as np
import pytest

from kerbline.llm.deep_shallow import suffix_ranks
from kerbline.llm.jobs import repeated_strings
from kerbline.llm.repeats import remove_repeats
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_same_rows


def find_repeats_brute_force(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(encoded_docs, key=lambda row: (row[0] is None, row[0])):
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if (
                first_doc_by_window.setdefault(text[offset : offset + length], doc_id)
                != doc_id
            ):
                repeat_mask[offset : offset + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        retained_bytes = bytes(
            byte
            for byte, is_repeat in zip(text, repeat_mask, strict=True)
            if not is_repeat
        )
        results.append((doc_id, len(text), spans, retained_bytes))
    return results


@pytest.mark.parametrize("depth", [1, 9, 50, 3000])
@pytest.mark.parametrize(
    ("shallow_depth", "trie_size"), [(18, 32), (2, 10_000), (10, 3)]
)
def test_suffix_ranks_match_naive_sort(depth, shallow_depth, trie_size):
    rng = random.Random(depth)
    phrases = [bytes(rng.choices(b"ab\0\xff", k=rng.randint(1, 40))) for _ in range(5)]
    text = b"".join(rng.choices(phrases, k=60)) + b"a" * 150
    suffixes = [
        text[offset : offset + depth].ljust(depth, b"\0") for offset in range(len(text))
    ]
    sorted_suffixes = sorted(suffixes)
    ranks = suffix_ranks(text, np.arange(len(text)), depth, shallow_depth, trie_size)
    assert list(ranks) == [bisect_left(sorted_suffixes, suffix) for suffix in suffixes]


@pytest.mark.parametrize(
    ("length", "block_bytes", "hot_anchor"),
    [(50, 2**22, 20_000), (50, 5000, 3), (7, 20_000, 40)],
)
def test_remove_repeats_matches_brute_force(spark, length, block_bytes, hot_anchor):
    rng = random.Random(1)
    source = generate_text(rng, 150, "abcé字")
    long_text = generate_text(rng, 20_000)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(20, 90)] + generate_text(
            rng, rng.randrange(4)
        )

    digits = "0123456789" * 5
    letters = "ZYXWVUTSRQ" * 5
    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 4))) for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[30_000:],
        "ab" * 900,
        "ba" * 40,
        "a" * 50,
    ]
    rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts, strict=True))
    rows += [
        (100, digits[:25]),
        (101, digits[25:]),
        (102, digits),
        (103, letters),
        (104, digits + letters),
    ]
    rows += [
        (105, digits[:49]),
        (106, "é" * 99),
        (106, "é" * 99),
        (None, "é" * 30),
        (107, letters),
    ]
    result_df = remove_repeats(
        create_documents_df(spark, rows), length, block_bytes, hot_anchor
    )
    assert_same_rows(result_df, find_repeats_brute_force(rows, length))


def test_repeated_strings_job_returns_counts_and_hashes(spark, small_city):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(small_city, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in find_repeats_brute_force(rows, 50)
    ]
    assert_same_rows(repeated_strings(spark, small_city), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, rows):
    assert_same_rows(
        remove_repeats(create_documents_df(spark, rows)),
        find_repeats_brute_force(rows, 50),
    )
