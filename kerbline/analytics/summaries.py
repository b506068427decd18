"""Aggregates for dashboards and maps."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    year,
    zeroifnull,
)

from kerbline.functions.crashes import cited_factors, harm_totals, severity
from kerbline.functions.names import label
from kerbline.functions.numbers import distinct_sketch, global_aggregate
from kerbline.models.reports import aggregate_factors
from kerbline.operators.lineage import materialize
from kerbline.plans.warehouse import Warehouse

ALL = "all"


def _borough_and_year() -> list[Column]:
    return [
        label(col("borough")).alias("borough"),
        label(year("crash_date")).alias("crash_year"),
    ]


def casualty_cube(crashes: DataFrame) -> DataFrame:
    """Build a cube of crash, segment and casualty totals by borough, road class and year.

    Each segment has one borough and one class, so segment counts are additive across both. Only
    the year needs a per-segment rollup, which avoids a distinct count.
    """
    road_dimensions = ["borough", "roadway_type"]
    casualty_columns = ("persons_killed", "persons_injured")
    crash_count = F.sum("crash_count").alias("crash_count")
    casualty_totals = [
        F.sum(name).alias(name) for name in (*casualty_columns, "total_severity")
    ]
    return (
        crashes.groupBy("segment_id", "roadway_type", *_borough_and_year())
        .agg(
            *harm_totals(),
            *[F.sum(zeroifnull(name)).alias(name) for name in casualty_columns],
        )
        .withColumn(
            "first_year", F.min("crash_year").over(Window.partitionBy("segment_id"))
        )
        .selectExpr("*", f"explode(array(crash_year, '{ALL}')) AS period")
        .groupBy(*road_dimensions, "period")
        .agg(
            crash_count,
            expr("count_if(crash_year IN (period, first_year)) AS segments"),
            *casualty_totals,
        )
        .cube(*road_dimensions, "period")
        .agg(crash_count, F.sum("segments").alias("segment_count"), *casualty_totals)
        .filter("period IS NOT NULL")
        .withColumnRenamed("period", "crash_year")
        .fillna(ALL, road_dimensions)
    )


def severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes, segments and casualties for every rollup of borough, class and year.

    Rolled-up dimensions have the value ``all``, so a dashboard only has to filter.
    """
    return casualty_cube(Warehouse(spark, data_dir).crashes)


def estimate_distinct_sites(crashes: DataFrame) -> DataFrame:
    """Estimate distinct location and segment counts, merging HLL sketches for subtotals."""
    return (
        crashes.groupBy(*_borough_and_year())
        .agg(
            count("*").alias("crashes"),
            distinct_sketch("lon", "lat").alias("sites"),
            distinct_sketch("segment_id").alias("segments"),
        )
        .cube("borough", "crash_year")
        .agg(
            F.sum("crashes").alias("crash_count"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("site_estimate"),
            hll_sketch_estimate(hll_union_agg("segments")).alias("segment_estimate"),
        )
        .fillna(ALL, ["borough", "crash_year"])
    )


def approx_distinct_crash_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct crash locations and segments by borough and year.

    Comparing these with the crash count shows whether crashes are concentrated or dispersed.
    """
    return estimate_distinct_sites(Warehouse(spark, data_dir).crashes)


def heat_grid(crashes: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Compute severity per grid cell, both raw and smoothed with a 3x3 binomial kernel."""
    kernel = ", ".join(
        f"struct({dx} AS east, {dy} AS north, {(2 - abs(dx)) * (2 - abs(dy))} AS weight)"
        for dx, dy in product((-1, 0, 1), repeat=2)
    )
    return (
        crashes.groupBy(
            floor(col("lon") * cells_per_degree).alias("x"),
            floor(col("lat") * cells_per_degree).alias("y"),
        )
        .agg(*harm_totals())
        .selectExpr("*", f"inline(array({kernel}))")
        .groupBy(expr("x + east AS cell_x"), expr("y + north AS cell_y"))
        .agg(
            expr("sum(if(east = 0 AND north = 0, crash_count, 0)) AS crash_count"),
            expr(
                "sum(if(east = 0 AND north = 0, total_severity, 0)) AS total_severity"
            ),
            expr("sum(total_severity * weight) / 16 AS smoothed_severity"),
        )
    )


def crash_heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate severity into 0.002-degree grid cells and smooth it across adjacent cells."""
    return heat_grid(Warehouse(spark, data_dir).crashes)


def co_cited_factors(crashes: DataFrame) -> DataFrame:
    """Compute the crash count, lift and mean severity for each pair of co-occurring factors.

    A crash has at most five factors, so pairs are generated within each row.
    """
    factor_totals = materialize(aggregate_factors(crashes))

    def get_factor_counts(suffix: str) -> DataFrame:
        return factor_totals.selectExpr(
            f"contributing_factor AS factor_{suffix}",
            f"citing_crashes AS citing_{suffix}",
        )

    return (
        crashes.select(cited_factors().alias("factors"), severity().alias("severity"))
        .select("*", posexplode("factors").alias("place", "factor_a"))
        .withColumn(
            "factor_b", expr("explode(slice(factors, place + 2, size(factors)))")
        )
        .groupBy("factor_a", "factor_b")
        .agg(count("*").alias("crash_count"), F.sum("severity").alias("severity"))
        .join(get_factor_counts("a"), "factor_a")
        .join(get_factor_counts("b"), "factor_b")
        .withColumn("citing_any", global_aggregate(factor_totals, F.sum("led_crashes")))
        .selectExpr(
            "factor_a",
            "factor_b",
            "crash_count",
            "(crash_count / citing_a) * (citing_any / citing_b) AS lift",
            "severity / crash_count AS mean_severity",
        )
    )


def factor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of contributing factors cited in the same crash, with their mean severity.

    A ``lift`` above 1 means the pair co-occurs more often than expected by chance.
    """
    return co_cited_factors(Warehouse(spark, data_dir).table("stg_collisions"))
