"""Salted joins and writes that spread a hot key over many tasks.

Adaptive query execution (AQE) splits a skewed join only if both inputs come straight from a shuffle
and nothing downstream relies on the join's partitioning. A join against an aggregate, or one
followed by a local window, does not qualify, so the hot keys are salted here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit, xxhash64

from kerbline.operators.lineage import shuffle_partitions

SALT = "_salt"
# Target rows per salt bucket; keys with no more work than this are not split.
MIN_PART_ROWS = 2_000
# When both join sides are counted, this many output pairs cost as much as one input row.
PAIRS_PER_ROW = 50
# Use more salt buckets than partitions, because hashing distributes them unevenly.
PARTS_PER_PARTITION = 8
# Writer tasks per partition directory, before AQE coalesces or splits them.
WRITERS_PER_FOLDER = 16


def _find_hot_keys(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Return the hashes of the hottest join keys and the number of salt buckets for each.

    A key's weight is the greater of its row count and the cost of its join pairs with ``right``.
    With n as ``max_buckets``, a key outside the top n accounts for at most 1/n of the work, which
    is less than an average partition, and is joined unsplit. The result therefore always has at
    most n rows of two numbers, and is safe to broadcast.
    """
    max_buckets = PARTS_PER_PARTITION * max(
        shuffle_partitions(left.sparkSession), tasks or 0
    )
    key_hash = xxhash64(*keys).alias("_key_hash")
    hashed_keys = left.select(key_hash, lit(True).alias("is_row"))
    if right is not None:
        hashed_keys = hashed_keys.union(right.select(key_hash, lit(False)))
    weight = f"count_if(is_row) * greatest(count_if(NOT is_row) / {PAIRS_PER_ROW}, 1)"
    return (
        hashed_keys.groupBy("_key_hash")
        .agg(expr(f"ceil({weight} / {MIN_PART_ROWS}) AS _parts"))
        .filter("_parts > 1")
        .orderBy(desc("_parts"), "_key_hash")
        .limit(max_buckets)
        .selectExpr("_key_hash", f"least(_parts, {max_buckets}) AS _parts")
    )


def salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    weigh_other: bool = False,
    tasks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides, to be used as a join key along with ``keys``.

    Hot-key rows in ``left`` are salted by hashing ``salt_by``, so task retries are deterministic,
    and the matching rows in ``right`` are replicated once per salt. All other keys get salt 0 and
    are not replicated. Finding the hot keys takes an extra scan of the key columns of ``left``. Set
    ``weigh_other`` if ``right`` may also have many rows per key; its keys are then counted too.
    Pass ``tasks`` if the join has its own task count, so that a hot key can use all of them.
    """
    hot_keys = broadcast(
        _find_hot_keys(left, right if weigh_other else None, keys, tasks)
    )
    key_types = dict(left.dtypes)
    typed_keys = ", ".join(f"cast({key} AS {key_types[key]})" for key in keys)
    is_hot = expr(f"xxhash64({typed_keys}) = _key_hash")

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_bucket_counts = df.join(hot_keys, is_hot, "left")
        return with_bucket_counts.selectExpr(
            "* EXCEPT (_key_hash, _parts)", f"{salt_sql} AS {SALT}"
        )

    return (
        add_salt(left, f"pmod(hash({', '.join(salt_by)}), coalesce(_parts, 1))"),
        add_salt(right, "explode(sequence(0, coalesce(_parts, 1) - 1))"),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys``, salting the hot ones. Supports inner, left, semi and anti joins."""
    salted_left, salted_right = salt_join_sides(left, right, keys, salt_by)
    return salted_left.join(salted_right, [*keys, SALT], how).drop(SALT)


def repartition_for_write(df: DataFrame, partition_col: str, salt_by: str) -> DataFrame:
    """Rebalance to limit files per output partition, salting so large ones get several writers."""
    salt = expr(f"pmod(hash({salt_by}), {WRITERS_PER_FOLDER})")
    return df.withColumn(SALT, salt).hint("rebalance", partition_col, SALT).drop(SALT)
