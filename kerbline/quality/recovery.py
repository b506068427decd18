"""Fallback geocoding for crashes that were not matched to a street segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    greatest,
    least,
    transform,
    when,
    zeroifnull,
)

from kerbline.functions.geometry import is_missing_position
from kerbline.functions.names import street_key
from kerbline.models.intermediate import match_to_edges, street_edges
from kerbline.operators.dedupe import first_per_key
from kerbline.operators.lineage import materialize
from kerbline.operators.skew import salted_join
from kerbline.operators.spatial import DISTANCE, nearest_distant_line
from kerbline.plans.warehouse import Warehouse

_STREET_PAIR_COLUMNS = ["first_street", "second_street"]


def nearest_beyond_radius(
    crashes: DataFrame, segments: DataFrame, search_radius: float = 0.05
) -> DataFrame:
    """Return unmatched crashes with their nearest segment within ``search_radius``, or nulls.

    A large radius covers many edges, so the search runs once per location rather than per crash.
    """
    location_keys = ["lon", "lat"]
    edges = materialize(street_edges(segments.select("segment_id", "geom")))
    unmatched = materialize(
        match_to_edges(crashes, edges, keep_unmatched=True)
        .filter("segment_id IS NULL")
        .select("collision_id", *location_keys)
    )
    locations = unmatched.select(*location_keys).distinct()
    nearest = nearest_distant_line(
        locations, edges, search_radius, location_keys, "segment_id"
    )
    return salted_join(
        unmatched, nearest, location_keys, ["collision_id"], "left"
    ).select("collision_id", "segment_id", DISTANCE)


def nearest_segment_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the distance from each unmatched crash to the nearest road within 0.05 degrees.

    This distinguishes crashes just outside the match radius from those with invalid coordinates.
    """
    warehouse = Warehouse(spark, data_dir)
    return nearest_beyond_radius(warehouse.table("stg_collisions"), warehouse.segments)


def _find_intersections(street_pairs: DataFrame, intersections: DataFrame) -> DataFrame:
    """Return the intersections shared by each pair of street keys.

    Join on the street with fewer intersections, then semi-join on the other. This avoids fan-out
    on common names such as ``ALLEY`` and avoids generating every name pair at each intersection.
    """
    intersection_streets = materialize(
        intersections.select(
            "intersection_id",
            "lon",
            "lat",
            explode(array_distinct(transform("street_names", street_key))).alias(
                "street"
            ),
        ).filter("street IS NOT NULL")
    )
    intersection_counts = intersection_streets.groupBy("street").agg(
        count("*").alias("corners")
    )
    directed_pairs = street_pairs.selectExpr(
        "*",
        "stack(2, first_street, second_street, second_street, first_street) AS (street, other)",
    )
    pairs_with_counts = salted_join(
        directed_pairs, intersection_counts, ["street"], ["other"], "left"
    )
    selective_pairs = materialize(
        first_per_key(pairs_with_counts, _STREET_PAIR_COLUMNS, "corners, street")
    )
    cross_streets = intersection_streets.selectExpr(
        "intersection_id", "street AS other"
    )
    return salted_join(
        intersection_streets, selective_pairs, ["street"], ["intersection_id"]
    ).join(cross_streets, ["intersection_id", "other"], "left_semi")


def locate_by_names(collisions: DataFrame, intersections: DataFrame) -> DataFrame:
    """Geocode raw crashes without coordinates to their two streets' intersection, if unique."""
    street_keys = [
        street_key(col(name)) for name in ("on_street_name", "cross_street_name")
    ]
    streets_differ = col("on") != col("cross")
    ungeocoded = materialize(
        collisions.filter(is_missing_position("longitude", "latitude"))
        .withColumns({"on": street_keys[0], "cross": street_keys[1]})
        .select(
            "collision_id",
            when(streets_differ, least("on", "cross")).alias("first_street"),
            when(streets_differ, greatest("on", "cross")).alias("second_street"),
        )
    )
    location_columns = ("intersection_id", "lon", "lat")
    matches = (
        _find_intersections(
            ungeocoded.select(*_STREET_PAIR_COLUMNS).dropna().distinct(), intersections
        )
        .groupBy(*_STREET_PAIR_COLUMNS)
        .agg(
            count("*").alias("candidate_count"),
            *[
                when(count("*") == 1, F.min(name)).alias(name)
                for name in location_columns
            ],
        )
    )
    return salted_join(
        ungeocoded, matches, _STREET_PAIR_COLUMNS, ["collision_id"], "left"
    ).select(
        "collision_id",
        zeroifnull("candidate_count").alias("candidate_count"),
        *location_columns,
    )


def geocode_by_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode crashes that lack coordinates to the intersection of their two reported streets.

    If the streets intersect more than once, ``candidate_count`` is set but the location is null.
    """
    warehouse = Warehouse(spark, data_dir)
    return locate_by_names(
        warehouse.table("collisions"), warehouse.table("dim_intersections")
    )
