"""Data quality audits of the raw sources: completeness, duplicates and validity."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    flatten,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    trim,
    try_divide,
)

from kerbline.functions import geometry
from kerbline.functions.crashes import FACTOR_COLUMNS, factor_mentions
from kerbline.functions.numbers import digest, distinct_sketch, global_aggregate
from kerbline.functions.parsing import empty_to_null, minute_of_day
from kerbline.models import codes
from kerbline.operators.lineage import materialize
from kerbline.operators.skew import salted_join
from kerbline.plans.warehouse import Warehouse

# Minimum fraction of rows with valid geometry for a source to be usable in a spatial join.
MIN_SPATIAL_COVERAGE = 0.01
_WKT_COLUMNS = {
    "street_segments": "geom",
    "pavement_ratings": "the_geom",
    "street_permits": "wkt",
}


def geometry_coverage(
    name: str, df: DataFrame, is_missing: Column, is_valid: Column
) -> DataFrame:
    """Return a one-row summary of a source's missing, invalid and valid geometry counts."""
    return df.agg(
        count("*").alias("row_count"),
        count_if(is_missing).alias("missing_count"),
        count_if(is_valid).alias("valid_count"),
    ).select(
        lit(name).alias("source_table"),
        "row_count",
        "missing_count",
        expr("row_count - missing_count - valid_count AS invalid_count"),
        "valid_count",
        try_divide("valid_count", "row_count").alias("coverage"),
        (col("coverage") < MIN_SPATIAL_COVERAGE).alias("below_one_percent"),
    )


def source_geometry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and valid geometries in the four spatial sources.

    A source flagged ``below_one_percent`` must be joined on street name instead of geometry.
    """
    warehouse = Warehouse(spark, data_dir)
    coordinate_cols = ("longitude", "latitude")
    crash_coverage = geometry_coverage(
        "collisions",
        warehouse.table("collisions"),
        isnull("longitude") | isnull("latitude"),
        geometry.is_valid_coordinate(*coordinate_cols)
        & ~geometry.is_zero_position(*coordinate_cols),
    )
    line_coverages = [
        geometry_coverage(
            name,
            warehouse.table(name),
            empty_to_null(wkt_col).isNull(),
            geometry.valid_line(wkt_col).isNotNull(),
        )
        for name, wkt_col in _WKT_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, line_coverages, crash_coverage)


def measure_lines(features: DataFrame) -> DataFrame:
    """Validate each WKT line and compute its part and vertex counts, bounding box and length."""
    bounds = [
        expr(f"array_{agg}(vertices.{axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in ("lon", "lat")
    ]
    return (
        features.select("fid", geometry.valid_line("geom").alias("geom"))
        .withColumn("vertices", flatten(geometry.pieces("geom")))
        .select(
            "fid",
            expr("geom IS NOT NULL AS is_valid"),
            geometry.part_count("geom").alias("piece_count"),
            geometry.vertex_count("geom").alias("vertex_count"),
            *bounds,
            geometry.length_miles("geom").alias("length_miles"),
        )
    )


def parse_line_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validity, part and vertex counts, bounds and length in miles per centerline row."""
    return measure_lines(Warehouse(spark, data_dir).table("street_segments"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: null and blank counts, max length and distinct estimate."""

    def build_profile(name: str, dtype: str) -> Column:
        is_string = dtype == "string"
        blank_count = count_if(trim(name) == "") if is_string else lit(None)
        max_length = F.max(length(name)) if is_string else lit(None)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            blank_count.cast("long").alias("blank_count"),
            max_length.cast("int").alias("max_length"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )

    profiles = array(*[build_profile(name, dtype) for name, dtype in df.dtypes])
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def profile_collision_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, max length and approximate cardinality per crash export column."""
    return profile_columns(Warehouse(spark, data_dir).table("collisions"))


def find_duplicate_segments(features: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and conflict flags per duplicated segment ID."""
    attribute_cols = [name for name in features.columns if name != "fid"]
    is_driveable = codes.decode("rw_type", codes.ROADWAY_TYPES).isin(
        *codes.DRIVEABLE_TYPES
    )
    null_safe_geom = struct(isnull("geom"), col("geom"))
    return (
        features.filter("physicalid IS NOT NULL")
        .groupBy(*attribute_cols)
        .agg(count("*").alias("copies"), F.min("fid").alias("fid"))
        .groupBy(col("physicalid").alias("segment_id"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.min("fid").alias("kept_fid"),
            count("*").alias("version_count"),
            (F.min(null_safe_geom) != F.max(null_safe_geom)).alias("geometry_differs"),
            count_if(is_driveable)
            .between(1, count("*") - 1)
            .alias("driveable_differs"),
        )
        .filter("row_count > 1")
    )


def conflicting_segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated centerline IDs, flagging conflicts in geometry or driveability.

    Staging deduplicates them silently, and keeping the wrong row assigns crashes to another street.
    """
    return find_duplicate_segments(Warehouse(spark, data_dir).table("street_segments"))


def find_duplicate_reports(crashes: DataFrame) -> DataFrame:
    """Find staged crashes that duplicate a lower ID on location, minute, factors and casualties.

    Each report is scanned once and hashed to 128 bits to avoid shuffling full rows.
    """
    location_time_cols = ("lon", "lat", "crash_date", "minute")
    report_hash = digest(
        *location_time_cols, *FACTOR_COLUMNS, "persons_injured", "persons_killed"
    )
    hashed_reports = materialize(
        crashes.withColumn("minute", minute_of_day("crash_time"))
        .filter("crash_date IS NOT NULL AND minute IS NOT NULL")
        .filter(~geometry.is_zero_position("lon", "lat"))
        .select("collision_id", report_hash.alias("report"))
    )
    duplicate_groups = (
        hashed_reports.groupBy("report")
        .agg(F.min("collision_id").alias("original_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        salted_join(hashed_reports, duplicate_groups, ["report"], ["collision_id"])
        .filter("collision_id <> original_id")
        .drop("report")
    )


def duplicate_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate crash reports, each with the ID of the original.

    The pipeline does not remove these duplicates, so this shows how much they inflate the rankings.
    """
    return find_duplicate_reports(Warehouse(spark, data_dir).table("stg_collisions"))


def mention_inflation(crashes: DataFrame) -> DataFrame:
    """Compute how much each factor's vehicle-level mention count exceeds its crash count."""
    counts = (
        crashes.select(factor_mentions().alias("mentions"))
        .select(
            "mentions", posexplode("mentions").alias("place", "contributing_factor")
        )
        .groupBy("contributing_factor")
        .agg(
            count("*").alias("mention_count"),
            expr(
                "count_if(array_position(mentions, contributing_factor) = place + 1)"
            ).alias("crash_count"),
        )
    )
    overcount = col("mention_count") - col("crash_count")
    return counts.withColumns(
        {
            "inflation": overcount / col("crash_count"),
            "overall_inflation": global_aggregate(
                counts, F.sum(overcount) / F.sum("crash_count")
            ),
        }
    )


def factor_count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle-level mention count, crash count and overcount ratio per factor."""
    return mention_inflation(Warehouse(spark, data_dir).table("stg_collisions"))


def find_frequent_locations(crashes: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the exact coordinates that account for at least ``share`` of crashes, with counts.

    A fixed-size frequent-items sketch selects the candidates and only those are counted, which
    avoids shuffling the long tail of low-frequency locations.
    """
    locations = crashes.selectExpr("struct(lon + 0 AS lon, lat + 0 AS lat) AS place")
    # Yields at most 2 / share candidates, including every location with frequency > share / 2.
    candidates = locations.freqItems(["place"], share / 2).selectExpr(
        "explode(place_freqItems) AS place"
    )
    return (
        locations.join(broadcast(candidates), "place", "left_semi")
        .groupBy("place.lon", "place.lat")
        .agg(count("*").alias("crash_estimate"))
        .withColumn("total_crashes", global_aggregate(crashes, count("*")))
        .filter(col("crash_estimate") / col("total_crashes") >= share)
    )


def frequent_crash_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact coordinates that account for at least 0.1% of all crashes.

    These are usually data entry defaults rather than real crash hotspots.
    """
    return find_frequent_locations(Warehouse(spark, data_dir).table("stg_collisions"))
