"""Shared vector search utilities: validation, cogrouping shards with query blocks, and ranking.

Vector and query tables have an integer ``vec_id`` and an array ``embedding``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, forall, lit, pmod, row_number, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARD_ROWS = 8192
QUERY_BLOCK = 1024


def is_finite(embedding: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    return forall(
        embedding, lambda x: (F.abs(x.cast("double")) < float("inf")).eqNullSafe(True)
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a finite vector."""
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & is_finite(col("embedding"))
    )
    return valid_vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Return one row per ``query_id``, keeping the minimum ``embedding`` for duplicate ids."""
    by_id = queries.groupBy(col("vec_id").alias("query_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def num_partitions_for(df: DataFrame, rows_per_partition: int) -> int:
    """Return the number of hash partitions for at most about ``rows_per_partition`` rows each."""
    return max(1, -(-df.count() // rows_per_partition))


def hash_partition_id(column: str, num_partitions: int) -> Column:
    """Assign a partition id by hash, so duplicate vectors are distributed like any others."""
    return pmod(xxhash64(column), lit(num_partitions)).cast("int")


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector or to ``min_width``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def as_aligned_matrices(
    left_table: pa.Table, right_table: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the embeddings of two tables to matrices with the same number of columns."""
    left = as_matrix(left_table["embedding"])
    right = as_matrix(right_table["embedding"], left.shape[1])
    return np.pad(left, ((0, 0), (0, right.shape[1] - left.shape[1]))), right


def search_shards(
    sharded_vectors: DataFrame,
    shards: range,
    queries: DataFrame,
    num_blocks: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
) -> DataFrame:
    """Run ``search_fn(shard, block)`` for every combination of shard and query block."""
    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    empty_result = to_arrow_schema(schema).empty_table()
    replicated_vectors = sharded_vectors.where(
        col("shard").between(shards[0], shards[-1])
    ).withColumn("block", expr(f"explode(sequence(0, {num_blocks - 1}))"))
    replicated_queries = queries.withColumn(
        "block", hash_partition_id("query_id", num_blocks)
    ).withColumn("shard", expr(f"explode(sequence({shards[0]}, {shards[-1]}))"))

    def search_if_nonempty(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search_fn(shard, block) if len(shard) and len(block) else empty_result

    return (
        replicated_vectors.groupBy("shard", "block")
        .cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(search_if_nonempty, schema)
    )


def top_k_per_query(candidates: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return the top k as ``query_id``, ``rank``, ``vec_id``, ``score``; lower ids win ties."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )
