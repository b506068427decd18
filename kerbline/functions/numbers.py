"""Global aggregates, sketches, hashing, exact division and number formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    hll_sketch_agg,
    lit,
    nullifzero,
    regexp_extract,
    repeat,
    when,
    xxhash64,
)

_SKETCH_BITS = 14
_WIDE_INTEGER = "decimal(38,0)"
_SMALL_SCIENTIFIC = r"\A(-?)(\d)\.(\d*?)0*E-(\d+)\z"


def global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all rows of ``df`` as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def distinct_sketch(*columns: str) -> Column:
    """Build a mergeable HyperLogLog sketch of non-null values, with a standard error under 1%."""
    all_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), _SKETCH_BITS)


def digest(*columns: str) -> Column:
    """Return a 128-bit hash to use in place of a long or composite join or grouping key."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return expr(
        f"concat(hex(xxhash64(0, {hash_args})), '-', hex(xxhash64(1, {hash_args})))"
    )


def wide_product(left: Column, right: Column) -> Column:
    """Multiply two counts exactly, using decimals to avoid 64-bit overflow."""
    return left.cast(_WIDE_INTEGER) * right.cast(_WIDE_INTEGER)


def rounded_quotient(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide two counts exactly and round half up; return null if the divisor is 0.

    Floating-point division would round exact ties such as 1.005 in the wrong direction.
    """
    scale = 10**decimals
    dividend = dividend.cast(_WIDE_INTEGER)
    divisor = divisor.cast(_WIDE_INTEGER)
    scaled = call_function(
        "div", dividend * (2 * scale) + divisor, nullifzero(divisor * 2)
    )
    return scaled / scale


def format_decimal(degrees: Column) -> Column:
    """Format a coordinate as its shortest decimal string, without scientific notation."""
    text = (degrees + 0.0).cast("string")
    sign, leading_digit, fraction, exponent = (
        regexp_extract(text, _SMALL_SCIENTIFIC, group) for group in (1, 2, 3, 4)
    )
    zeros = repeat(lit("0"), exponent.try_cast("int") - 1)
    fixed_point = concat(sign, lit("0."), zeros, leading_digit, fraction)
    return when(text.contains("E"), fixed_point).otherwise(text)
