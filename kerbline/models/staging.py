"""Staging models: cast, rename and decode the raw sources without applying business rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when

from kerbline.functions import geometry
from kerbline.functions.crashes import FACTOR_COLUMNS
from kerbline.functions.parsing import empty_to_null, parse_date, parse_timestamp
from kerbline.models import codes
from kerbline.operators.dedupe import first_per_key
from kerbline.sources.schemas import RAW_FACTOR_COLUMNS


def _nullable_text(raw_name: str, name: str) -> Column:
    return empty_to_null(raw_name).alias(name)


def cast_collisions(collisions: DataFrame, *carried: str) -> DataFrame:
    """Convert all crash reports to the staging schema, passing through any ``carried`` columns."""
    return collisions.select(
        "collision_id",
        parse_date("crash_date").alias("crash_date"),
        _nullable_text("crash_time", "crash_time"),
        col("latitude").alias("lat"),
        col("longitude").alias("lon"),
        _nullable_text("borough", "borough"),
        *map(_nullable_text, RAW_FACTOR_COLUMNS, FACTOR_COLUMNS),
        col("number_of_persons_injured").alias("persons_injured"),
        col("number_of_persons_killed").alias("persons_killed"),
        *carried,
    )


def stage_collisions(collisions: DataFrame, *carried: str) -> DataFrame:
    """Return typed crashes with non-null coordinates, without validating their range."""
    return cast_collisions(collisions, *carried).filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )


def decode_segments(features: DataFrame, *carried: str) -> DataFrame:
    """Map centerline codes to labels and replace invalid geometry with null."""
    return features.select(
        col("physicalid").alias("segment_id"),
        geometry.valid_line("geom").alias("geom"),
        codes.decode("rw_type", codes.ROADWAY_TYPES).alias("roadway_type"),
        col("number_tra").alias("number_of_travel_lanes"),
        col("posted_spe").alias("speed_limit"),
        codes.decode("trafdir", codes.ONE_WAY).alias("one_way"),
        _nullable_text("full_stree", "full_street_name"),
        codes.decode("boroughcod", codes.BOROUGHS).alias("borough"),
        codes.decode("bike_lane", codes.BIKE_LANES).alias("bike_lane"),
        *carried,
    )


def stage_segments(features: DataFrame) -> DataFrame:
    """Deduplicate and decode centerline rows, keeping the first row per physical segment id."""
    features_with_id = features.filter("physicalid IS NOT NULL")
    return decode_segments(first_per_key(features_with_id, ["physicalid"], "fid"))


def stage_pavement(ratings: DataFrame) -> DataFrame:
    """Stage all inspections with a rating tier. A score of 0 means unrated and becomes null."""
    score = col("systemrating")
    rating = when((score != 0) & ~isnan(score), score)
    return ratings.withColumn("geom", geometry.valid_line("the_geom")).select(
        "geom",
        geometry.vertex_count("geom").alias("vertex_count"),
        _nullable_text("oftcode", "oft_code"),
        rating.alias("system_rating"),
        codes.rating_tier(rating).alias("rating_tier"),
        _nullable_text("nonratingreason", "non_rating_reason"),
        _nullable_text("boroughname", "borough"),
        _nullable_text("onstreetname", "on_street_name"),
        _nullable_text("road_type", "road_type"),
        parse_timestamp("inspectiontime").alias("inspection_time"),
    )
