"""Linear referencing: chain each street's segments into routes with mileposts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, struct

from kerbline.functions import geometry
from kerbline.functions.names import street_key
from kerbline.functions.numbers import digest
from kerbline.models.marts import with_endpoints
from kerbline.operators.clustering import cluster_by_distance
from kerbline.operators.graph import chain_positions
from kerbline.operators.lineage import materialize
from kerbline.operators.skew import salted_join
from kerbline.plans.warehouse import Warehouse


def with_line_hash(segments: DataFrame) -> DataFrame:
    """Add ``street_key`` and a ``line`` hash, dropping segments without geometry.

    Duplicates share a hash: they have the same street key and the same single-part geometry, with
    identical vertices in either direction. ``is_flipped`` distinguishes the two directions.
    """
    return (
        segments.filter("geom IS NOT NULL")
        .withColumn("street_key", street_key(col("full_street_name")))
        .withColumn("_pieces", geometry.pieces("geom"))
        .selectExpr(
            "*",
            "reverse(_pieces[0]) < _pieces[0] AS is_flipped",
            "least(reverse(_pieces[0]), _pieces[0]) AS _vertices",
            "if(street_key IS NULL OR size(_pieces) > 1, segment_id, NULL) AS _loner",
        )
        .withColumn("line", digest("street_key", "_vertices", "_loner"))
        .drop("_pieces", "_vertices", "_loner")
    )


def _build_directed_edges(lines: DataFrame, snap_radius: float) -> DataFrame:
    """Return one directed edge (``step``) per line and direction, with its successor, if any.

    Edge 2n traverses segment n from side 0 to side 1, and edge 2n + 1 is its reverse.
    A street continues where exactly two of its lines meet; it stops at a dead end or a fork.
    """
    endpoints = (
        lines.filter("street_key IS NOT NULL AND start <> end")
        .selectExpr(
            "segment_id", "street_key", "posexplode(array(start, end)) AS (side, point)"
        )
        .select("segment_id", "street_key", "side", "point.*")
    )
    node_keys = ["lon", "lat"]
    if snap_radius:
        node_keys = ["chain"]
        endpoints = (
            cluster_by_distance(endpoints, snap_radius + geometry.ROUNDING_TOLERANCE)
            .groupBy("street_key", "chain", "segment_id")
            .agg(F.min("side").alias("side"), count("*").alias("ends"))
            # Exclude self-loops, where both endpoints snap to the same node.
            .filter("ends = 1")
        )
    endpoint = struct("segment_id", "side")
    successors = (
        endpoints.groupBy("street_key", *node_keys)
        .agg(
            count("*").alias("tips"),
            F.min(endpoint).alias("one"),
            F.max(endpoint).alias("other"),
        )
        .filter("tips = 2")
        .selectExpr("stack(2, one, other, other, one) AS (leaving, entering)")
        .selectExpr(
            "2 * leaving.segment_id + 1 - leaving.side AS step",
            "2 * entering.segment_id + entering.side AS next",
        )
    )
    both_directions = "explode(array(2 * segment_id, 2 * segment_id + 1)) AS step"
    return lines.selectExpr("street_key AS area", "length", both_directions).join(
        successors, "step", "left"
    )


def build_routes(segments: DataFrame, snap_radius: float = 0.0) -> DataFrame:
    """Assign a ``route_id`` and mileposts to each segment that has geometry.

    A route takes its ID and direction from the segment with the lowest ID; a closed loop starts at
    that segment's first vertex. ``is_reversed`` flags segments digitized against the route
    direction. Duplicate lines share mileposts. Endpoints connect if they are equal, or within
    ``snap_radius`` degrees when it is set.
    """
    segments = with_endpoints(with_line_hash(segments)).select(
        *("segment_id", "street_key", "line", "is_flipped", "start", "end"),
        geometry.length_miles("geom").alias("length"),
    )
    segments = materialize(segments)
    canonical_segment = F.min(struct(*segments.drop("line").columns)).alias("lowest")
    lines = materialize(
        segments.groupBy("line").agg(canonical_segment).select("line", "lowest.*")
    )

    # Each route is traversed in both directions. The traversal that crosses the lowest-ID segment
    # in reverse ends at mile 0, so its remaining distance after an edge is that line's start mile.
    traversals = chain_positions(_build_directed_edges(lines, snap_radius))
    traversals = traversals.withColumn("segment_id", shiftright("step", 1)).join(
        lines, "segment_id"
    )
    traversals = materialize(
        traversals.select("step", "anchor", "distance", "line", "is_flipped", "length")
    )
    routes = (
        traversals.groupBy("anchor")
        .agg(F.min("step").alias("lowest"), F.sum("length").alias("route_miles"))
        .filter("(lowest & 1) = 1")
    )
    line_positions = salted_join(traversals, routes, ["anchor"], ["step"]).selectExpr(
        "line",
        "shiftright(lowest, 1) AS route_id",
        "((step & 1) = 0) <> is_flipped AS runs_flipped",
        "greatest(distance, 0) AS start_mile",
        "route_miles",
    )
    return salted_join(segments, line_positions, ["line"], ["segment_id"]).selectExpr(
        "segment_id",
        "route_id",
        "street_key",
        "is_flipped <> runs_flipped AS is_reversed",
        "start_mile",
        "start_mile + length AS end_mile",
        "route_miles",
    )


def street_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each street's segments into routes with mileposts, splitting routes at forks."""
    return build_routes(Warehouse(spark, data_dir).segments)
