"""Street graph analyses, with driveable segments as edges and their endpoints as nodes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    struct,
    try_divide,
    when,
)

from kerbline.analytics.rankings import INTERSECTION_RADIUS
from kerbline.analytics.routes import with_line_hash
from kerbline.functions import geometry
from kerbline.functions.crashes import harm_totals
from kerbline.models.marts import (
    road_aggregates,
    explode_segment_endpoints,
    with_endpoints,
)
from kerbline.operators.clustering import cluster_by_distance
from kerbline.operators.dedupe import first_per_key
from kerbline.operators.graph import connected_components, shortest_distances
from kerbline.operators.lineage import materialize
from kerbline.operators.skew import salted_join
from kerbline.operators.spatial import join_centres_within
from kerbline.plans.warehouse import Warehouse

# Snapping tolerance for segment endpoints, in planar degrees (about two metres).
SNAP_RADIUS = 0.00002
# Grid cell size in degrees. Segments in the same cell are processed together first.
_AREA_DEGREES = 0.05


def _to_graph_edges(segments: DataFrame, *group_cols: str) -> DataFrame:
    """Replace ``geom`` with edge columns; endpoints connect only if ``group_cols`` also match."""

    def node_id(endpoint: str) -> Column:
        return expr(
            " || ' ' || ".join([f"{endpoint}.lon", f"{endpoint}.lat", *group_cols])
        )

    grid_cell = geometry.grid_cell("start.lon", "start.lat", _AREA_DEGREES)
    return (
        with_endpoints(segments)
        .withColumns({"a": node_id("start"), "b": node_id("end"), "area": grid_cell})
        .drop("geom", "start", "end")
    )


def _with_component(segments: DataFrame, *group_cols: str) -> DataFrame:
    """Add a connected ``component`` label; a segment without endpoints is its own component."""
    edges = materialize(_to_graph_edges(segments, *group_cols))
    components = connected_components(edges.filter("a IS NOT NULL")).withColumnRenamed(
        "node", "a"
    )
    return salted_join(edges, components, ["a"], ["segment_id"], "left").withColumn(
        "component", expr("coalesce(component, string(segment_id))")
    )


def classify_nodes(segments: DataFrame) -> DataFrame:
    """Aggregate endpoints into nodes by exact coordinates and assign each a ``node_kind``."""
    node_kind = (
        when(col("name_count") >= 2, "intersection")
        .when(col("end_count") == 1, "dead_end")
        .otherwise("continuation")
    )
    return (
        explode_segment_endpoints(segments)
        .groupBy("lon", "lat")
        .agg(
            count("*").alias("end_count"),
            expr("count(*) - count_if(is_loop) div 2 AS segment_count"),
            count_distinct("full_street_name").alias("name_count"),
        )
        .withColumn("node_kind", node_kind)
    )


def street_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the network's nodes with their endpoint, segment and street name counts."""
    return classify_nodes(Warehouse(spark, data_dir).segments)


def network_components(segments: DataFrame) -> DataFrame:
    """Return each segment with its connected component's id (lowest segment id) and size."""
    labelled = materialize(
        _with_component(segments.select("segment_id", "geom")).select(
            "segment_id", "component"
        )
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("segment_id").alias("component_id"), count("*").alias("component_size")
    )
    return salted_join(labelled, component_stats, ["component"], ["segment_id"]).drop(
        "component"
    )


def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each segment with its connected component.

    Nearly all of a city should be one component, so small ones usually indicate geometry errors.
    """
    return network_components(Warehouse(spark, data_dir).segments)


def build_corridors(segment_harm: DataFrame) -> DataFrame:
    """Aggregate crashes per corridor: a connected component of segments sharing a street name."""
    named_segments = segment_harm.filter("full_street_name IS NOT NULL").select(
        "segment_id",
        "full_street_name",
        "geom",
        "length_miles",
        "crash_count",
        "total_severity",
    )
    return (
        _with_component(named_segments, "full_street_name")
        .groupBy("component")
        .agg(
            F.min("segment_id").alias("corridor_id"),
            F.min("full_street_name").alias("full_street_name"),
            *road_aggregates(),
        )
        .drop("component")
        .withColumn("severity_per_mile", try_divide("total_severity", "miles"))
    )


def contiguous_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes over contiguous segments with the same street name.

    Unlike grouping by name alone, this separates disconnected streets that share a name.
    """
    return build_corridors(Warehouse(spark, data_dir).segment_harm)


def snap_intersections(segments: DataFrame, radius: float = SNAP_RADIUS) -> DataFrame:
    """Return endpoint clusters with two or more street names, each at its westernmost point."""
    endpoints = explode_segment_endpoints(segments).select(
        "segment_id", "full_street_name", "lon", "lat"
    )
    return (
        cluster_by_distance(endpoints, radius + geometry.ROUNDING_TOLERANCE)
        .groupBy("chain")
        .agg(
            F.min(struct("lon", "lat")).alias("point"),
            count_distinct("lon", "lat").alias("point_count"),
            count_distinct("segment_id").alias("segment_count"),
            count_distinct("full_street_name").alias("name_count"),
        )
        .filter("name_count >= 2")
        .select("point.*", "point_count", "segment_count", "name_count")
    )


def snapped_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intersections by snapping together endpoints up to about two metres apart."""
    return snap_intersections(Warehouse(spark, data_dir).segments)


def protected_lane_distances(
    segment_harm: DataFrame, max_miles: float = 1.0
) -> DataFrame:
    """Compute each segment's network distance to a protected lane; null beyond ``max_miles``."""
    edges = materialize(
        _to_graph_edges(
            segment_harm.selectExpr(
                "segment_id",
                "geom",
                "bike_lane",
                "total_severity",
                "length_miles AS cost",
            )
        )
    ).filter("a IS NOT NULL")
    endpoints = edges.withColumn("node", explode(array("a", "b")))
    source_nodes = endpoints.filter(col("bike_lane").contains("protected")).select(
        "node"
    )
    distances = shortest_distances(edges, source_nodes, max_miles)
    return (
        salted_join(endpoints, distances, ["node"], ["segment_id"], "left")
        .groupBy("segment_id")
        .agg(
            F.min("distance").alias("distance_miles"),
            F.min("total_severity").alias("total_severity"),
        )
    )


def distance_to_protected_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's shortest-path distance to a protected bike lane, up to one mile.

    High severity far from any protected lane indicates a gap in the cycling network.
    """
    return protected_lane_distances(Warehouse(spark, data_dir).segment_harm)


def find_design_changes(
    segments: DataFrame, crashes: DataFrame, radius: float = INTERSECTION_RADIUS
) -> DataFrame:
    """Find points where adjacent segments of a street differ in design, with nearby crash totals.

    Streets are matched on ``street_key``, and duplicate geometries keep the lowest segment id. A
    null speed limit or lane count is not a change. A crash counts for every point in ``radius``.
    """
    point_keys = ["lon", "lat", "street_key"]

    def differs(attribute: str) -> Column:
        return expr(f"nvl(min({attribute}) < max({attribute}), false)")

    change_points = materialize(
        explode_segment_endpoints(
            first_per_key(with_line_hash(segments), ["line"], "segment_id")
        )
        .filter("street_key IS NOT NULL")
        .groupBy(*point_keys)
        .agg(
            expr("count(bike_lane) BETWEEN 1 AND count(*) - 1 AS bike_lane_ends"),
            differs("speed_limit").alias("speed_limit_changes"),
            differs("number_of_travel_lanes").alias("lane_count_changes"),
        )
        .filter("bike_lane_ends OR speed_limit_changes OR lane_count_changes")
    )
    search_radius = radius + geometry.ROUNDING_TOLERANCE
    totals = (
        join_centres_within(
            crashes, change_points.select(*point_keys), search_radius, ["collision_id"]
        )
        .groupBy(*[f"centre.{name}" for name in point_keys])
        .agg(*harm_totals())
        .drop("harmful_count")
    )
    return change_points.join(totals, point_keys, "left").fillna(0)


def design_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where a bike lane ends or the speed limit or lane count changes, with nearby crashes."""
    warehouse = Warehouse(spark, data_dir)
    return find_design_changes(warehouse.segments, warehouse.table("stg_collisions"))
