"""Reports: dangerous corridors, and contributing factors by road design attribute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, posexplode, rank

from kerbline.functions.crashes import cited_factors, severity
from kerbline.functions.numbers import global_aggregate, rounded_quotient, wide_product
from kerbline.operators.lineage import materialize_all

TOP_FACTORS = 3
# Road attributes compared in the factor report, mapping report name to source column.
REPORTED_ATTRIBUTES = {
    "bike_lane": "bike_lane",
    "speed_limit": "speed_limit",
    "road_class": "roadway_type",
}
DESIGN_COLUMNS = tuple(REPORTED_ATTRIBUTES.values())
ATTRIBUTE_COLUMNS = ("attribute_name", "attribute_value")
FACTOR_METRICS = ("citing_crashes", "citing_severity", "led_crashes", "led_harmful")


def aggregate_factors(
    crashes: DataFrame, *keys: str, factors: Column | None = None
) -> DataFrame:
    """Compute ``FACTOR_METRICS`` grouped by ``keys`` and ``contributing_factor``.

    ``citing_*`` cover every crash that cites the factor. ``led_*`` count a crash only under the
    first of its sorted ``factors``, so their sum over factors counts each crash once. All four are
    additive: no distinct count has to shuffle crash ids, and a crash can later be subtracted.
    """
    factors = cited_factors() if factors is None else factors
    return (
        crashes.select(*keys, severity().alias("severity"), posexplode(factors))
        .groupBy(*keys, col("col").alias("contributing_factor"))
        .agg(
            expr("count(*) AS citing_crashes"),
            expr("sum(severity) AS citing_severity"),
            expr("count_if(pos = 0) AS led_crashes"),
            expr("count_if(pos = 0 AND severity > 0) AS led_harmful"),
        )
    )


def build_corridor_rows(
    metrics: DataFrame, segments: DataFrame, top_n: int = TOP_FACTORS
) -> DataFrame:
    """Build the unordered corridor report rows from per-segment factor metrics."""
    window = Window.partitionBy("segment_id")
    ranked = metrics.select(
        "segment_id",
        F.sum("led_harmful").over(window).alias("crash_count"),
        F.sum("citing_severity").over(window).alias("total_severity_score"),
        rank()
        .over(window.orderBy(desc("citing_crashes")))
        .cast("long")
        .alias("factor_rank"),
        "contributing_factor",
        col("citing_crashes").alias("factor_crash_count"),
    ).filter(f"crash_count > 0 AND factor_rank <= {top_n}")
    segment_attributes = segments.select(
        "segment_id", "full_street_name", "roadway_type", "speed_limit", "bike_lane"
    )
    return segment_attributes.join(ranked, "segment_id")


def dangerous_corridors(matched: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the severity score and three most cited factors of each segment with harmful crashes.

    Only crashes that cite a factor count, and the score adds a crash's severity once for every
    factor it cites. Factor ranking also includes zero-severity crashes and keeps all ties.
    """
    return build_corridor_rows(aggregate_factors(matched, "segment_id"), segments)


def unpivot_attributes(
    df: DataFrame, attributes: Mapping[str, str] = REPORTED_ATTRIBUTES
) -> DataFrame:
    """Unpivot to one row per attribute, adding string ``attribute_name``, ``attribute_value``."""
    pairs = ", ".join(
        f"'{name}', string({column})" for name, column in attributes.items()
    )
    return df.selectExpr(
        "*", f"stack({len(attributes)}, {pairs}) AS ({', '.join(ATTRIBUTE_COLUMNS)})"
    )


def count_segments_by_design(segments: DataFrame) -> DataFrame:
    """Compute ``segment_count`` grouped by ``DESIGN_COLUMNS``."""
    return segments.groupBy(*DESIGN_COLUMNS).agg(count("*").alias("segment_count"))


def with_network_totals(
    df: DataFrame, metrics: DataFrame, design_counts: DataFrame
) -> DataFrame:
    """Add the baseline rate's numerator and denominator: network crash and segment counts."""
    return df.withColumns(
        {
            "network_crashes": global_aggregate(metrics, F.sum("led_crashes")),
            "network_segments": global_aggregate(design_counts, F.sum("segment_count")),
        }
    )


def attribute_factor_counts(
    metrics: DataFrame, segments: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count crashes and segments per non-null attribute value and factor from design metrics."""
    metrics, design_counts = materialize_all(
        metrics, count_segments_by_design(segments)
    )
    crash_counts = (
        unpivot_attributes(metrics)
        .groupBy(*ATTRIBUTE_COLUMNS, "contributing_factor")
        .agg(F.sum("citing_crashes").alias("crash_count"), *extra_aggs)
    )
    segment_count = F.sum("segment_count").alias("segment_count")
    segment_totals = (
        unpivot_attributes(design_counts).groupBy(*ATTRIBUTE_COLUMNS).agg(segment_count)
    )
    return with_network_totals(
        crash_counts.join(segment_totals, list(ATTRIBUTE_COLUMNS)),
        metrics,
        design_counts,
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Replace the network totals with crashes per segment, the baseline rate and their ratio."""
    crashes = col("crash_count")
    segments = col("segment_count")
    network_crashes = col("network_crashes")
    network_segments = col("network_segments")
    ratio_terms = wide_product(crashes, network_segments), wide_product(
        segments, network_crashes
    )
    rates = {
        "crash_rate": rounded_quotient(crashes, segments, 4),
        "baseline_rate": rounded_quotient(network_crashes, network_segments, 4),
        "rate_ratio": rounded_quotient(*ratio_terms, 2),
    }
    return counts.withColumns(rates).drop("network_crashes", "network_segments")


def factor_contributions(matched: DataFrame, segments: DataFrame) -> DataFrame:
    """Compare crashes per segment for each road attribute value and factor to the network rate.

    The baseline divides the matched crashes that cite any factor by all driveable segments.
    """
    return with_rates(
        attribute_factor_counts(aggregate_factors(matched, *DESIGN_COLUMNS), segments)
    )
