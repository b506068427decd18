"""Marts: the road dimensions and crash facts that analysts query."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    md5,
    sort_array,
    when,
    zeroifnull,
)

from kerbline.functions import geometry
from kerbline.functions.crashes import cited_factors, harm_totals
from kerbline.functions.numbers import format_decimal
from kerbline.models.codes import DRIVEABLE_TYPES


def driveable_segments(segments: DataFrame) -> DataFrame:
    """Return the staged segments used by motor vehicles, with their design attributes."""
    return segments.filter(col("roadway_type").isin(*DRIVEABLE_TYPES)).selectExpr(
        "segment_id",
        "roadway_type",
        "geom",
        "number_of_travel_lanes",
        "speed_limit",
        "one_way",
        "full_street_name",
        "borough",
        "bike_lane",
    )


def with_endpoints(segments: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` points; both are null unless the geometry is single-part."""
    is_single_part = geometry.part_count("geom") == 1
    return segments.withColumns(
        {
            "start": when(is_single_part, geometry.first_vertex("geom")),
            "end": when(is_single_part, geometry.last_vertex("geom")),
        }
    )


def explode_segment_endpoints(segments: DataFrame) -> DataFrame:
    """Return two rows per segment that has endpoints, with ``lon``, ``lat`` and ``is_loop``."""
    return (
        with_endpoints(segments)
        .selectExpr("*", "start = end AS is_loop", "inline(array(start, end))")
        .filter("lon IS NOT NULL")
        .drop("geom", "start", "end")
    )


def intersections(segments: DataFrame) -> DataFrame:
    """Return the exact endpoints shared by segments with at least two distinct street names.

    ``street_names`` is sorted and has a trailing null if an unnamed segment also ends there. The
    id is a hash of the coordinates, so it is stable across builds.
    """
    point_key = concat(format_decimal(col("lon")), lit("|"), format_decimal(col("lat")))
    return (
        explode_segment_endpoints(segments)
        .groupBy("lon", "lat")
        .agg(
            F.min("borough").alias("borough"),
            sort_array(collect_set("full_street_name")).alias("names"),
            bool_or(isnull("full_street_name")).alias("has_unnamed"),
        )
        .filter("size(names) >= 2")
        .select(
            md5(point_key).alias("intersection_id"),
            "lon",
            "lat",
            "borough",
            expr("if(has_unnamed, array_append(names, NULL), names) AS street_names"),
        )
    )


def crash_facts(matched: DataFrame, *carried: str) -> DataFrame:
    """Select each crash's time, location and casualties; road attributes stay in the dimension."""
    return matched.select(
        "collision_id",
        *carried,
        "crash_date",
        "crash_time",
        "lon",
        "lat",
        "segment_id",
        "persons_injured",
        "persons_killed",
    )


def crash_factors(crashes: DataFrame) -> DataFrame:
    """Return one row per staged crash and factor, deduplicated across the crash's vehicles."""
    return crashes.select(
        "collision_id", explode(cited_factors()).alias("contributing_factor")
    )


def segment_harm(segments: DataFrame, matched: DataFrame) -> DataFrame:
    """Add ``length_miles`` and crash ``harm_totals`` to every segment, filling nulls with 0."""
    totals = matched.groupBy("segment_id").agg(*harm_totals())
    measures = ["length_miles", *totals.columns[1:]]
    return (
        segments.withColumn("length_miles", geometry.length_miles("geom"))
        .join(totals, "segment_id", "left")
        .withColumns({name: zeroifnull(name) for name in measures})
    )


def road_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up ``segment_harm`` rows."""
    return [
        count("*").alias("segment_count"),
        F.sum("length_miles").alias("miles"),
        F.sum("crash_count").alias("crash_count"),
        F.sum("total_severity").alias("total_severity"),
    ]
