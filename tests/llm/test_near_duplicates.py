import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import near_duplicates
from kerbline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from kerbline.llm.probminhash import (
    shingle_bags,
    signatures,
    probability_jaccard,
    similarity_upper_bounds,
)
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows


def shingles(text, width=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )


def compute_probability_jaccard(left, right):
    x, y = np.array([(left[key], right[key]) for key in left.keys() | right.keys()]).T
    return sum(
        1 / np.maximum(x / left[key], y / right[key]).sum() for key in left & right
    )


def find_classes_brute_force(rows):
    bags, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        is_candidate = labels[a] != labels[b] and not bags[a].keys().isdisjoint(
            bags[b].keys()
        )
        if is_candidate and compute_probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = {
        label: [row[0] for row, c in zip(rows, labels) if c == label]
        for label in labels
    }
    return [
        (row[0], min(members[label]), len(members[label]))
        for row, label in zip(rows, labels)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1, "xyz")
    return " ".join(words)


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(1)
    return [
        [generate_text(rng, rng.randint(1, 150), "ab") for _ in range(2)]
        for _ in range(30)
    ]


def test_similarity_and_upper_bound_agree_with_reference(pairs):
    for texts in pairs:
        left, right = shingle_bags(pa.array(texts), 1)
        expected = compute_probability_jaccard(*(shingles(text, 1) for text in texts))
        assert probability_jaccard(left, right) == pytest.approx(expected)
        assert similarity_upper_bounds(left, [right, left]).min() >= expected - 1e-12


def test_signature_collision_rate_approximates_probability_jaccard(pairs):
    for texts in [*pairs[:8], ["a " * 9 + "b", "a " + "b " * 9]]:
        bags = shingle_bags(pa.array(texts), 1)
        left, right = signatures(bags, 4000)
        assert np.mean(left == right) == pytest.approx(
            probability_jaccard(*bags), abs=0.03
        )
        assert np.array_equal(left, signatures(bags[:1], 4000)[0])


@pytest.mark.parametrize("tile_load", [2**20, 5000])
def test_near_duplicate_classes_match_brute_force(spark, tile_load):
    rng = random.Random(2)
    base_text = generate_text(rng, 70)
    passage = generate_text(rng, 50)
    edit_chain = [generate_text(rng, 60)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    threshold_prefix = generate_text(rng, 12)
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(70)),
        *(f"{passage} {generate_text(rng, rng.randint(2, 16))}" for _ in range(40)),
        *edit_chain,
        *[edit_chain[0].upper().replace(" ", "\n ")] * 30,
        *(f"{threshold_prefix} {suffix}" for suffix in "xy"),
        *(
            "a b c d e " * repeats + "f g h i j " * (20 - repeats)
            for repeats in (2, 3, 18)
        ),
        *EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    rows += [rows[0], (rows[1][0], "another text with that id")]
    result_df = near_duplicate_classes(
        create_documents_df(spark, rows), SimilarityConfig(tile_load=tile_load)
    )
    assert_same_rows(result_df, find_classes_brute_force(rows))


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    original_open_tiles = near_duplicates._open_tiles
    tile_row_counts = []

    def open_tiles_spy(*args):
        tiles_df = original_open_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_open_tiles", open_tiles_spy)
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, 30)}" for _ in range(2000)]
    docs_df = create_documents_df(
        spark, enumerate([*texts, apply_random_edits(rng, texts[7], 1)])
    )
    result_df = near_duplicate_classes(
        docs_df, SimilarityConfig(tile_load=20_000)
    ).filter("class_size > 1")
    assert_same_rows(result_df, [(7, 7, 2), (2000, 7, 2)])
    assert sum(tile_row_counts) < len(texts)


def test_deduplication_keeps_one_row_per_class(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 100_000)
    expected = [
        (1, long_text),
        (2, long_text[:9000]),
        (3, "twice"),
        (4, None),
        (None, "no id"),
    ]
    duplicates = [
        (7, apply_random_edits(rng, long_text, 900)),
        (3, "twice"),
        (None, "Twice"),
        (8, ""),
    ]
    result_df = drop_near_duplicates(create_documents_df(spark, duplicates + expected))
    assert_same_rows(result_df, create_documents_df(spark, expected))


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).isEmpty()
