"""Link pavement inspections, which have no segment id, to segments and their crashes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    to_date,
    try_divide,
    when,
    year,
    zeroifnull,
)

from kerbline.functions import geometry
from kerbline.functions.names import STREET, borough_key, label, street_keys
from kerbline.functions.numbers import digest
from kerbline.operators.asof import join_as_of_day
from kerbline.operators.dedupe import first_per_key
from kerbline.operators.lineage import materialize_all
from kerbline.operators.skew import salted_join
from kerbline.operators.spatial import match_shapes_to_lines
from kerbline.plans.warehouse import Warehouse

# Maximum distance between an inspection line and the street centerline, in planar degrees.
LINK_RADIUS = 0.0002
UNRATED = "unrated"


def _latest_rating() -> Column:
    """Select the latest dated rating, taking the lowest on ties; re-aggregate with ``max``."""
    rating = expr("struct(inspection_time, -system_rating AS negated, rating_tier)")
    is_valid = expr("inspection_time IS NOT NULL AND rating_tier IS NOT NULL")
    return F.max(when(is_valid, rating)).alias("newest")


def _linked_ratings(
    segments: DataFrame, inspections: DataFrame, *group_cols: str
) -> DataFrame:
    """Return the linked inspection count and latest rating per segment and ``group_cols``.

    The same line is inspected repeatedly, so geometries are deduplicated before the spatial join.
    """
    segments, inspections = (
        df.filter("geom IS NOT NULL") for df in (segments, inspections)
    )
    segment_shapes, inspection_lines = materialize_all(
        segments.select("segment_id", digest("geom").alias("shape"), "geom"),
        inspections.groupBy("geom", *group_cols)
        .agg(count("*").alias("link_count"), _latest_rating())
        .select("*", digest("geom").alias("line")),
    )
    links = match_shapes_to_lines(
        segment_shapes.select("shape", "geom").distinct(),
        inspection_lines.select("line", "geom").distinct(),
        LINK_RADIUS,
        "shape",
        "line",
    )
    ratings = (
        links.join(inspection_lines, "line")
        .groupBy("shape", *group_cols)
        .agg(F.sum("link_count").alias("link_count"), F.max("newest").alias("newest"))
    )
    return salted_join(segment_shapes, ratings, ["shape"], ["segment_id"]).selectExpr(
        "segment_id",
        *group_cols,
        "link_count",
        "-newest.negated AS system_rating",
        "newest.rating_tier",
        "newest.inspection_time",
    )


def current_ratings(segments: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return the latest rating for segments whose vertices all lie near an inspection line."""
    return _linked_ratings(segments, inspections)


def link_pavement_spatial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join inspections to segments and return each segment's latest rating."""
    warehouse = Warehouse(spark, data_dir)
    return current_ratings(warehouse.segments, warehouse.table("stg_pavement"))


def ratings_by_name(segments: DataFrame, inspections: DataFrame) -> DataFrame:
    """Join segments to inspection summaries on street name and borough.

    Inspections are pre-aggregated per street to avoid a many-to-many join.
    """
    rating = when(col("rating_tier").isNotNull(), col("system_rating"))
    street_ratings = (
        inspections.withColumns(street_keys("borough", "on_street_name"))
        .groupBy(*STREET)
        .agg(
            count("*").alias("link_count"),
            avg(rating).alias("mean_rating"),
            F.max("inspection_time").alias("last_inspection"),
        )
    )
    keyed_segments = segments.withColumns(street_keys("borough", "full_street_name"))
    return salted_join(keyed_segments, street_ratings, STREET, ["segment_id"]).select(
        "segment_id", "street_key", "link_count", "mean_rating", "last_inspection"
    )


def link_pavement_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each segment its street's mean rating, matched by name and borough.

    This is coarser than the spatial join, but also uses inspections that have no geometry.
    """
    warehouse = Warehouse(spark, data_dir)
    return ratings_by_name(warehouse.segments, warehouse.table("stg_pavement"))


def daily_ratings(segments: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return the latest rating per segment and inspection ``day``.

    Segments are deduplicated by geometry, keeping the lowest id because crashes are matched to it.
    """
    deduped_segments = first_per_key(segments, ["geom"], "segment_id")
    with_day = inspections.withColumn("day", to_date("inspection_time"))
    return _linked_ratings(
        deduped_segments, with_day.dropna(subset=["day", "rating_tier"]), "day"
    )


def ratings_at_crashes(
    matched_crashes: DataFrame, segments: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Join each crash to its segment's latest rating as of that day, with no lookback limit."""
    crashes, rating_history = materialize_all(
        matched_crashes.selectExpr("collision_id", "segment_id", "crash_date AS day"),
        daily_ratings(segments, inspections),
    )
    return join_as_of_day(
        crashes, rating_history, ["segment_id"], "day", ["collision_id"]
    ).select(
        "collision_id",
        "segment_id",
        "system_rating",
        "rating_tier",
        datediff("day", to_date("inspection_time")).alias("rating_age_days"),
    )


def pavement_at_crash_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pavement rating and its age as of each crash date.

    The current rating would be misleading for roads resurfaced after the crash.
    """
    warehouse = Warehouse(spark, data_dir)
    return ratings_at_crashes(
        warehouse.crashes, warehouse.segments, warehouse.table("stg_pavement")
    )


def rates_by_tier(segment_harm: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare crashes per segment by road class and current tier with the class-wide rate."""
    class_window = Window.partitionBy("roadway_type")
    class_rate = F.sum("crash_count").over(class_window) / F.sum("segment_count").over(
        class_window
    )
    return (
        segment_harm.join(ratings, "segment_id", "left")
        .groupBy(
            "roadway_type", label(col("rating_tier"), UNRATED).alias("rating_tier")
        )
        .agg(
            count("*").alias("segment_count"),
            F.sum("crash_count").alias("crash_count"),
            F.sum("total_severity").alias("total_severity"),
        )
        .withColumn("crash_rate", expr("crash_count / segment_count"))
        .withColumn("rate_ratio", try_divide("crash_rate", class_rate))
    )


def crash_rate_by_pavement_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare crash rates across pavement rating tiers within each road class."""
    warehouse = Warehouse(spark, data_dir)
    ratings = current_ratings(warehouse.segments, warehouse.table("stg_pavement"))
    return rates_by_tier(warehouse.segment_harm, ratings)


def inspected_miles(inspections: DataFrame) -> DataFrame:
    """Aggregate inspection counts and miles by borough, year and tier, dropping duplicate rows."""
    borough_year_window = Window.partitionBy("borough", "inspection_year")
    return (
        inspections.filter("inspection_time IS NOT NULL")
        .distinct()
        .groupBy(
            label(borough_key(col("borough"))).alias("borough"),
            year("inspection_time").alias("inspection_year"),
            label(col("rating_tier"), UNRATED).alias("rating_tier"),
        )
        .agg(
            count("*").alias("inspection_count"),
            zeroifnull(F.sum(geometry.length_miles("geom"))).alias("miles"),
        )
        .withColumn(
            "share_of_miles",
            try_divide("miles", F.sum("miles").over(borough_year_window)),
        )
    )


def pavement_condition_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rating tier's share of inspected miles by borough and year."""
    return inspected_miles(Warehouse(spark, data_dir).table("stg_pavement"))
