"""Column expressions for the severity and contributing factors of staged crash records."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    sort_array,
    when,
)

# Weight of a fatality relative to an injury; the export has no finer injury scale.
DEATH_WEIGHT = 5
# Placeholder used when a report lists no contributing factor for a vehicle.
NO_FACTOR = "Unspecified"
FACTOR_COLUMNS = ("factor_1", "factor_2", "factor_3", "factor_4", "factor_5")


def severity_score(death_weight: int = DEATH_WEIGHT) -> Column:
    """Return the weighted casualty count of a crash, or null if either count is missing."""
    return col("persons_killed").cast("long") * death_weight + col("persons_injured")


def severity(death_weight: int = DEATH_WEIGHT) -> Column:
    """Return the severity score used in aggregations, treating null or negative scores as 0."""
    return greatest(severity_score(death_weight), lit(0))


def is_harmful() -> Column:
    """Return whether the crash is known to have caused an injury or fatality."""
    return severity() > 0


def harm_totals() -> list[Column]:
    """Return the ``crash_count``, ``harmful_count`` and ``total_severity`` aggregates."""
    score = severity()
    return [
        count("*").alias("crash_count"),
        count_if(score > 0).alias("harmful_count"),
        F.sum(score).alias("total_severity"),
    ]


def specified_factor(factor: Column) -> Column:
    """Return the contributing factor, or null if it is unspecified."""
    return when(factor != NO_FACTOR, factor)


def factor_mentions() -> Column:
    """Return an array of the crash's specified factors, one per vehicle, including duplicates."""
    factors_sql = ", ".join(f"nvl({name}, '{NO_FACTOR}')" for name in FACTOR_COLUMNS)
    return expr(f"array_remove(array({factors_sql}), '{NO_FACTOR}')")


def cites_factor() -> Column:
    """Return whether the report specifies a contributing factor for any vehicle."""
    return expr(
        " OR ".join(f"nvl({name} <> '{NO_FACTOR}', false)" for name in FACTOR_COLUMNS)
    )


def cited_factors() -> Column:
    """Return the crash's sorted, distinct factors. This runs per row and needs no shuffle."""
    return sort_array(array_distinct(factor_mentions()))
