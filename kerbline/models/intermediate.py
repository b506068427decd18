"""Intermediate models: crashes matched to the street network and unpivoted crash factors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from kerbline.functions.crashes import factor_mentions
from kerbline.operators.spatial import distinct_edges, nearest_line

# Maximum distance from a crash to its street, in planar degrees: about 110 m north to south.
MATCH_RADIUS = 0.001


def street_edges(segments: DataFrame) -> DataFrame:
    """Return the edges to match crashes against, each with its segment's other columns."""
    return distinct_edges(segments, "segment_id")


def match_to_edges(
    crashes: DataFrame, edges: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Join each crash to its nearest segment within the match radius; ties go to the lowest id."""
    return nearest_line(
        crashes, edges, MATCH_RADIUS, ["collision_id"], "segment_id", keep_unmatched
    )


def match_crashes(
    crashes: DataFrame, segments: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    """Enrich staged crashes with the nearest segment's id, attributes and ``distance_degrees``.

    ``borough`` comes from the segment; the crash's own is renamed to ``reported_borough``. All
    columns pass through a single spatial join, and Spark prunes the unused ones. This avoids
    later joins of all crashes on ``collision_id`` and on the heavily skewed ``segment_id``.
    """
    renamed_crashes = crashes.withColumnRenamed("borough", "reported_borough")
    return match_to_edges(renamed_crashes, street_edges(segments), keep_unmatched)


def crash_matches(matched: DataFrame) -> DataFrame:
    """Return the crash-to-segment mapping."""
    return matched.select("collision_id", "lon", "lat", "segment_id", "roadway_type")


def unpivot_factors(crashes: DataFrame) -> DataFrame:
    """Return one row per vehicle with a specified factor, using a single scan of the crashes."""
    return crashes.select(
        "collision_id", explode(factor_mentions()).alias("contributing_factor")
    )
