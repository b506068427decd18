"""Exact top-k search by inner product, with a ball tree per shard.

Shards are searched in batches of increasing size. After each batch Spark merges the results, and
each query's kth result becomes its threshold for the next batch: later trees prune against it
starting at the root, and return only candidates that outrank it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import IntegralType

from kerbline.llm.ball_tree import (
    TopKResults,
    outranks_threshold,
    build_tree,
    search_tree,
)
from kerbline.llm.vectors import (
    QUERY_BLOCK,
    SHARD_ROWS,
    top_k_per_query,
    deduplicate_queries,
    hash_partition_id,
    num_partitions_for,
    as_aligned_matrices,
    search_shards,
    filter_valid_vectors,
)
from kerbline.operators.lineage import materialize, release, materialize_and_release

_SHARD_BATCH_GROWTH = 8


def _iter_shard_batches(shards: int) -> Iterator[range]:
    start = 0
    while start < shards:
        yield (batch := range(start, min(shards, start * _SHARD_BATCH_GROWTH + 1)))
        start = batch.stop


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    points, queries = as_aligned_matrices(shard, block)
    query_ids = block["query_id"].to_numpy()
    min_score = -np.inf if queries.dtype.kind == "f" else np.iinfo(np.int64).min
    threshold_scores = block["score"].fill_null(min_score).to_numpy()
    threshold_ids = block["vec_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    top_k = TopKResults(threshold_scores, threshold_ids, k)
    search_tree(
        build_tree(points),
        points,
        shard["vec_id"].to_numpy(),
        queries,
        query_ids,
        top_k,
    )
    hits = np.nonzero(
        outranks_threshold(top_k.scores, top_k.ids, threshold_scores, threshold_ids)
    )
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": top_k.ids[hits],
            "score": top_k.scores[hits],
        }
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top-k inner products.

    Both inputs have ``vec_id`` and ``embedding`` columns, and a query never matches its own id.
    Scores are exact longs, saturating on overflow, if both inputs hold integers, and doubles
    otherwise. Ties go to the smaller id, and a query with fewer than k candidates returns them all.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Duplicate vectors count as separate candidates,
    while queries are deduplicated. Other columns are ignored, and an empty input gives an empty
    result.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    )
    is_integer = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    score_type = "long" if is_integer else "double"
    embedding_col = col("embedding").cast(f"array<{score_type}>")
    vectors, queries = (
        filter_valid_vectors(df).withColumn("embedding", embedding_col)
        for df in (vectors, queries)
    )

    num_shards = num_partitions_for(vectors, shard_rows)
    sharded_df = vectors.withColumn("shard", hash_partition_id("vec_id", num_shards))
    queries = materialize(deduplicate_queries(queries))
    num_blocks = num_partitions_for(queries, query_block)
    top_k_df = queries.limit(0).selectExpr(
        "query_id", "0 AS rank", "0L AS vec_id", f"cast(0 AS {score_type}) AS score"
    )
    for batch in _iter_shard_batches(num_shards):
        thresholds_df = queries.join(
            top_k_df.filter(col("rank") == k), "query_id", "left"
        )
        search_fn = partial(_search_shard, k=k)
        hits_df = search_shards(
            sharded_df, batch, thresholds_df, num_blocks, search_fn, score_type
        )
        merged_df = top_k_per_query(
            hits_df.unionByName(top_k_df.drop("rank")), k, desc("score")
        )
        top_k_df = materialize_and_release(top_k_df, merged_df)
    release(queries)
    return top_k_df
