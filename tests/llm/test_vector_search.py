import math
from itertools import zip_longest

import numpy as np
import pytest

from kerbline.llm import jobs
from kerbline.llm.ball_tree import TopKResults, build_tree, search_tree
from kerbline.llm.exact_search import top_inner_products
from kerbline.llm.permutation_index import (
    build_index,
    measure_recall,
    nearest_neighbours,
)
from kerbline.llm.vectors import SHARD_ROWS
from tests.llm.samples import run_reference_sql, read_parquet_rows, table
from tests.support import assert_same_rows, collect_rows

INVALID_VECTORS = [
    (None, [1.0]),
    (-20, None),
    (-40, [1.0, None]),
    (-60, [math.nan]),
    (-80, [-math.inf]),
]


def create_vectors_df(spark, rows, element_type="double"):
    return table(spark, rows, f"vec_id long, embedding array<{element_type}>")


def product(one, other):
    return sum(a * b for a, b in zip_longest(one, other, fillvalue=0))


def distance(one, other):
    return math.sqrt(sum((a - b) ** 2 for a, b in zip_longest(one, other, fillvalue=0)))


def find_top_k_brute_force(rows, query_stride, k, metric, sign):
    return [
        (query_id, rank, vec_id, sign * score)
        for query_id, query in dict(rows).items()
        if query_id % query_stride == 0
        for rank, (score, vec_id) in enumerate(
            sorted(
                (sign * metric(query, vector), row_id)
                for row_id, vector in rows
                if row_id != query_id
            )[:k],
            1,
        )
    ]


@pytest.fixture(scope="module")
def grid():
    """Return low-cardinality vectors to force ties; a third of them are identical."""
    points = np.random.default_rng(1).integers(1, 5, (900, 4)) * [1.0, -1.0, 0.5, 2.0]
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    return [*rows, rows[20], (1000, [3.0]), (1001, [1.0, -1.0, 1.0, 2.0, 9.0])]


def test_exact_search_job_matches_reference_sql(spark, city):
    expected = run_reference_sql(city, "embeddings", "largest_inner_products")
    assert_same_rows(jobs.largest_inner_products(spark, city), expected)


@pytest.mark.parametrize("shard_rows", [400, 80])
def test_sharded_search_matches_brute_force_with_ties(spark, grid, shard_rows):
    rows = [*grid, (1020, [0.0]), (1021, [])]
    vectors_df = create_vectors_df(spark, rows + INVALID_VECTORS)
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 7, shard_rows, 30
    )
    assert_same_rows(
        result_df,
        find_top_k_brute_force([*rows[:-1], (1021, [0.0])], 20, 7, product, -1),
    )


def test_preserves_large_integer_precision_and_returns_all_when_fewer_than_k(spark):
    vectors_df = create_vectors_df(
        spark, enumerate([[2**30, 1], [2**30, 2], [2**30, 3], [2**40]]), "long"
    )
    result_df = top_inner_products(vectors_df, vectors_df.filter("vec_id = 0"), 9)
    assert_same_rows(
        result_df, [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 3), (0, 3, 1, 2**60 + 2)]
    )


def test_ball_tree_prunes_more_with_shared_threshold():
    points = np.random.default_rng(2).normal(size=(20_000, 3))
    tree = build_tree(points)
    ids = np.arange(len(points))
    query = np.array([[1.0, 2.0, 0.0]])

    def run_search(threshold):
        top_k = TopKResults(np.array([threshold]), np.array([-1]), 5)
        return (
            search_tree(tree, points, ids, query, np.array([-1]), top_k),
            top_k.ids[0],
        )

    baseline_product_count, top_ids = run_search(-np.inf)
    assert list(top_ids) == list(np.argsort(-points @ query[0])[:5])
    assert run_search(11.0)[0] < baseline_product_count < len(points) / 5


def test_index_reranks_exactly_and_breaks_ties_by_id(spark, grid):
    vectors_df = create_vectors_df(
        spark, [*grid, *INVALID_VECTORS, (1020, [0.0, 0.0]), (1040, [])]
    )
    index = build_index(vectors_df, pivots=200, prefix=40, shard_rows=500)
    result_df = nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 5, 120, query_block=30
    )
    assert_same_rows(result_df, find_top_k_brute_force(grid, 20, 5, distance, 1))


def test_approximate_search_job_reaches_90_percent_recall(spark, large_corpus):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(large_corpus, "embeddings")
    ]
    expected = {
        (q, n): score
        for q, _, n, score in find_top_k_brute_force(rows, 100, 10, math.dist, 1)
    }
    result_df = jobs.nearest_embeddings(spark, large_corpus)
    actual = {(q, n): score for q, _, n, score in collect_rows(result_df)}
    assert len(actual) == len(expected) and len(actual.keys() & expected) >= 0.9 * len(
        expected
    )
    assert all(
        actual[pair] == pytest.approx(expected[pair], 1e-12)
        for pair in actual.keys() & expected
    )


def test_recall_increases_with_rerank_count_on_partly_clustered_data(spark):
    points = np.random.default_rng(3).normal(size=(3000, 24))
    points[2000:] = points[2000:] / 100 + 0.3
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, pivots=512, prefix=64)
    queries_df = vectors_df.filter("vec_id < 30")
    assert (
        measure_recall(index, queries_df, 10, 10)
        < 0.9
        <= measure_recall(index, queries_df, 10, 200)
    )


def generate_clustered_shard(noise, spread):
    """Generate unit vectors around one centre; every third is a near duplicate, the rest are more dispersed."""
    rng = np.random.default_rng(4)
    scales = np.where(np.arange(SHARD_ROWS) % 3, spread, noise)[:, None]
    points = rng.normal(size=64) / 8 + scales * rng.normal(size=(SHARD_ROWS, 64))
    return list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )


def test_queries_in_dense_cluster_have_full_recall(spark):
    vectors_df = create_vectors_df(spark, generate_clustered_shard(1e-5, 100))
    assert (
        measure_recall(
            build_index(vectors_df), vectors_df.filter("vec_id % 300 = 0"), 10
        )
        == 1
    )


def test_approximate_search_job_finds_all_neighbours_in_and_near_dense_cluster(
    spark, tmp_path
):
    rows = generate_clustered_shard(1e-4, 0.15)
    create_vectors_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = jobs.nearest_embeddings(spark, str(tmp_path))
    assert_same_rows(result_df, find_top_k_brute_force(rows, 100, 10, math.dist, 1))


def test_exact_search_handles_ties_with_low_quality_index(spark, grid):
    vectors_df = create_vectors_df(spark, grid)
    index = build_index(vectors_df, pivots=60, prefix=1, shard_rows=300)
    result_df = nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 9, 1, 30, exact=True
    )
    assert_same_rows(result_df, find_top_k_brute_force(grid, 20, 9, distance, 1))


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_vectors_df(spark, [])
    query_df = create_vectors_df(spark, [(1, [1.0])])
    assert top_inner_products(empty_df, query_df, 3).isEmpty()
    assert nearest_neighbours(build_index(empty_df), query_df, 3).isEmpty()
