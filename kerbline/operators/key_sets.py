"""Filter large tables by a set of integer keys, usually without shuffling them.

The set is an exact bitmap with one row per non-empty word of 64 consecutive keys. IDs are assigned
sequentially, so millions of keys fit in few enough words to broadcast. A set above the broadcast
threshold falls back to a shuffle join, with the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, zeroifnull

from kerbline.operators.lineage import materialize

# 64 MiB of bitmap words and their indices.
MAX_BROADCAST_WORDS = 2**22


def is_integer_column(df: DataFrame, column: str) -> bool:
    """Return whether the column exists and has an integer type that the bitmap supports."""
    return dict(df.dtypes).get(column) in ("int", "bigint")


def word_index(key: str) -> Column:
    """Return the index of the bitmap word that holds an integer key."""
    return expr(f"shiftright(bigint({key}), 6)")


def bit_mask(key: str) -> Column:
    """Return a 64-bit mask with only the key's bit set."""
    return expr(f"shiftleft(1L, int({key} & 63))")


class KeySet:
    """A materialized bitmap of a DataFrame's single integer column. Null keys never match."""

    def __init__(self, keys: DataFrame):
        (key,) = keys.columns
        self._word = word_index(key)
        self._bit = bit_mask(key)
        words = keys.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bit).alias("_bits")
        )
        bitmap = materialize(words)
        self._bitmap = (
            broadcast(bitmap) if bitmap.count() <= MAX_BROADCAST_WORDS else bitmap
        )

    def _rows(self, df: DataFrame, are_members: bool) -> DataFrame:
        with_bits = df.join(self._bitmap, self._word == col("_word"), "left")
        is_member = zeroifnull(col("_bits").bitwiseAND(self._bit)) != 0
        return with_bits.filter(is_member == are_members).drop("_word", "_bits")

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._rows(df, are_members=True)

    def replaced_in(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Drop the existing rows whose key is in the set, then append ``updates_df``."""
        return self._rows(existing_df, are_members=False).unionByName(updates_df)
