"""Crash rates and contributing factors by road design."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    rank,
    sqrt,
    try_divide,
    when,
)

from kerbline.functions.crashes import cites_factor
from kerbline.functions.names import label
from kerbline.functions.numbers import global_aggregate, wide_product
from kerbline.models import reports
from kerbline.models.marts import road_aggregates
from kerbline.models.reports import (
    ATTRIBUTE_COLUMNS,
    DESIGN_COLUMNS,
    unpivot_attributes,
    aggregate_factors,
)
from kerbline.operators.lineage import materialize, materialize_all
from kerbline.plans.warehouse import Warehouse

ALL_ATTRIBUTES = {
    **reports.REPORTED_ATTRIBUTES,
    "travel_lanes": "number_of_travel_lanes",
    "one_way": "one_way",
}
# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def compute_rates_by_attribute_combination(
    matched_crashes: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute the factor report's rates for each combination of its three road attributes."""
    design_exprs = {
        "speed_limit": label(col("speed_limit")),
        "bike_lane": label(col("bike_lane"), "none"),
        "road_class": col("roadway_type"),
    }
    factor_counts, segment_counts = materialize_all(
        aggregate_factors(matched_crashes, *DESIGN_COLUMNS).withColumns(design_exprs),
        reports.count_segments_by_design(segments).withColumns(design_exprs),
    )
    counts = factor_counts.join(segment_counts, list(design_exprs)).selectExpr(
        *design_exprs,
        "contributing_factor",
        "citing_crashes AS crash_count",
        "segment_count",
    )
    return reports.with_rates(
        reports.with_network_totals(counts, factor_counts, segment_counts)
    )


def factor_contributions_full_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the factor report down by speed limit, bike lane and road class jointly.

    Analysed separately, the attributes are confounded: high-speed roads are mostly highways.
    """
    warehouse = Warehouse(spark, data_dir)
    return compute_rates_by_attribute_combination(
        warehouse.crashes_where(cites_factor()), warehouse.segments
    )


def rates_by_attribute(segment_harm: DataFrame) -> DataFrame:
    """Compute crash and severity rates per design attribute value, including ``none``."""
    # Every segment has exactly one value per attribute, so each partition sums to network totals.
    attr_window = Window.partitionBy("attribute_name")
    network_rate = F.sum("crash_count").over(attr_window) / F.sum("segment_count").over(
        attr_window
    )
    return (
        unpivot_attributes(segment_harm, ALL_ATTRIBUTES)
        .fillna({"attribute_value": "none"})
        .groupBy(*ATTRIBUTE_COLUMNS)
        .agg(*road_aggregates())
        .withColumn("severity_per_mile", try_divide("total_severity", "miles"))
        .withColumn(
            "rate_ratio", try_divide(expr("crash_count / segment_count"), network_rate)
        )
    )


def road_design_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report miles, crashes and severity for every value of five design attributes.

    Includes crashes with no contributing factor and segments with a null attribute value.
    """
    return rates_by_attribute(Warehouse(spark, data_dir).segment_harm)


def overrepresented_factors(matched_crashes: DataFrame) -> DataFrame:
    """Compare factor citation counts per attribute value with the network-wide distribution."""
    factor_counts = materialize(aggregate_factors(matched_crashes, *DESIGN_COLUMNS))
    network_shares = (
        factor_counts.groupBy("contributing_factor")
        .agg(F.sum("citing_crashes").alias("citations"))
        .withColumn(
            "network_share",
            col("citations") / global_aggregate(factor_counts, F.sum("led_crashes")),
        )
    )
    value_window = Window.partitionBy(*ATTRIBUTE_COLUMNS)
    rank_window = value_window.orderBy(desc("crash_count"))
    return (
        unpivot_attributes(factor_counts)
        .filter("attribute_value IS NOT NULL")
        .groupBy(*ATTRIBUTE_COLUMNS, "contributing_factor")
        .agg(
            F.sum("citing_crashes").alias("crash_count"),
            F.sum("led_crashes").alias("led"),
        )
        .join(network_shares, "contributing_factor")
        .withColumn("value_crash_count", F.sum("led").over(value_window))
        .withColumn("citation_rank", rank().over(rank_window).cast("long"))
        .selectExpr(
            *ATTRIBUTE_COLUMNS,
            "contributing_factor",
            "crash_count",
            "value_crash_count",
            "network_share",
            "value_crash_count * network_share AS expected_count",
            "crash_count / expected_count AS overrepresentation",
            "citation_rank",
        )
    )


def factor_overrepresentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed versus expected citations of each factor per road attribute value.

    The same few factors dominate raw counts on every road; this shows which are overrepresented.
    """
    return overrepresented_factors(
        Warehouse(spark, data_dir).crashes_where(cites_factor())
    )


def compute_rate_ratio_confidence_intervals(
    matched_crashes: DataFrame, segments: DataFrame, z: float = Z_95
) -> DataFrame:
    """Compute rate ratio confidence intervals from the variance of per-segment crash counts.

    Zero-crash segments add nothing to the sums, so they are counted without generating rows.
    """
    squared_count = wide_product(col("citing_crashes"), col("citing_crashes"))
    factor_counts = (
        aggregate_factors(matched_crashes, "segment_id", *DESIGN_COLUMNS)
        .withColumn("squares", squared_count)
        .groupBy(*DESIGN_COLUMNS, "contributing_factor")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("citing_crashes", "led_crashes", "squares")
            ]
        )
    )
    n = col("segment_count")
    total = col("crash_count")
    network_rate = expr("network_crashes / network_segments")
    variance_numerator = (
        wide_product(n, col("squares")) - wide_product(total, total)
    ).cast("double")
    ratio = total / n / network_rate
    standard_error = sqrt(try_divide(variance_numerator, n - 1)) / n / network_rate
    counts = reports.attribute_factor_counts(
        factor_counts, segments, F.sum("squares").alias("squares")
    )
    return counts.select(
        *ATTRIBUTE_COLUMNS,
        "contributing_factor",
        n,
        ratio.alias("rate_ratio"),
        standard_error.alias("standard_error"),
        when(n > 1, greatest(ratio - z * standard_error, lit(0.0))).alias("ratio_low"),
        (ratio + z * standard_error).alias("ratio_high"),
    )


def rate_ratio_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard errors and 95% confidence intervals for the factor report's rate ratios.

    An extreme ratio with a wide interval is driven by only a few segments.
    """
    warehouse = Warehouse(spark, data_dir)
    return compute_rate_ratio_confidence_intervals(
        warehouse.crashes_where(cites_factor()), warehouse.segments
    )


def adjust_bike_lane_rates(segment_harm: DataFrame) -> DataFrame:
    """Compute crude and Mantel-Haenszel rate ratios for each bike lane type versus no lane."""
    strata_cols = ["borough", "roadway_type", "speed_limit", "number_of_travel_lanes"]
    strata = materialize(
        segment_harm.groupBy(*strata_cols, "bike_lane").agg(
            count("*").alias("segments"), F.sum("crash_count").alias("crashes")
        )
    )
    has_no_lane = isnull("bike_lane")
    no_lane_rate = global_aggregate(
        strata.filter(has_no_lane), F.sum("crashes") / F.sum("segments")
    )
    no_lane_totals = {
        f"plain_{name}": F.sum(when(has_no_lane, col(name))).over(
            Window.partitionBy(*strata_cols)
        )
        for name in ("segments", "crashes")
    }
    return (
        strata.withColumns(no_lane_totals)
        .filter(~has_no_lane)
        .groupBy("bike_lane")
        .agg(
            F.sum("segments").alias("segment_count"),
            F.sum("crashes").alias("crash_count"),
            expr(
                "sum(crashes * (plain_segments / (segments + plain_segments))) AS with_lane"
            ),
            expr(
                "sum(plain_crashes * (segments / (segments + plain_segments))) AS without"
            ),
        )
        .select(
            "bike_lane",
            "segment_count",
            "crash_count",
            try_divide(expr("crash_count / segment_count"), no_lane_rate).alias(
                "crude_ratio"
            ),
            try_divide("with_lane", "without").alias("adjusted_ratio"),
        )
    )


def bike_lane_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bike lane type with no lane, using crude and stratified rate ratios.

    Lanes are built on busy roads, so the crude ratio is confounded by traffic volume.
    """
    return adjust_bike_lane_rates(Warehouse(spark, data_dir).segment_harm)
