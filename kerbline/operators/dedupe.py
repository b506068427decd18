"""Deduplication by key.

Spark turns a filter on the first row of a window into a limit that each task applies before the
shuffle, so a key with millions of versions shuffles only one row per task. Rows that tie on both
key and sort order must be exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key, sorted by the SQL ``ORDER BY`` expression ``order_by``."""
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` value for each key."""
    return first_per_key(df, keys, f"{order_col} DESC")
