"""Alternative rankings of dangerous locations: per crash, per mile, by street and intersection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    try_divide,
)

from kerbline.functions import geometry
from kerbline.functions.crashes import harm_totals, is_harmful, severity
from kerbline.functions.numbers import global_aggregate
from kerbline.models.marts import road_aggregates
from kerbline.operators.lineage import materialize, materialize_all
from kerbline.operators.ordering import top_n_per_group, rank_by, with_running_totals
from kerbline.operators.spatial import nearest_line, points_as_edges
from kerbline.plans.warehouse import Warehouse

# Maximum distance for attributing a crash to an intersection, in planar degrees.
INTERSECTION_RADIUS = 0.0003


def segment_casualties(harmful_crashes: DataFrame, segments: DataFrame) -> DataFrame:
    """Return segments that have crashes with their casualty totals, counting each crash once."""
    totals = harmful_crashes.groupBy("segment_id").agg(
        count("*").alias("crash_count"),
        F.sum("persons_killed").alias("persons_killed"),
        F.sum("persons_injured").alias("persons_injured"),
        F.sum(severity()).alias("total_severity_score"),
    )
    return segments.join(totals, "segment_id")


def corridor_severity_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by total crash severity.

    Unlike the corridor report, this includes crashes with no contributing factor and does not
    double-count those with several.
    """
    warehouse = Warehouse(spark, data_dir)
    segments = warehouse.segments.select(
        "segment_id", "full_street_name", "roadway_type", "borough"
    )
    totals = segment_casualties(warehouse.crashes_where(is_harmful()), segments)
    return rank_by(totals, "segment_id", "total_severity_score", "severity_rank")


def normalize_per_mile(corridors: DataFrame, segments: DataFrame) -> DataFrame:
    """Normalize the corridor report's metrics by segment length, highest severity rate first."""
    scores = corridors.select(
        "segment_id", "full_street_name", "crash_count", "total_severity_score"
    ).distinct()
    lengths = segments.select(
        "segment_id", geometry.length_miles("geom").alias("length_miles")
    )
    # Without materializing, one task holds all report and join sorts, and orderBy runs them twice.
    scores, lengths = materialize_all(scores, lengths)
    return (
        scores.join(lengths, "segment_id")
        .withColumn("crashes_per_mile", try_divide("crash_count", "length_miles"))
        .withColumn(
            "severity_per_mile", try_divide("total_severity_score", "length_miles")
        )
        .orderBy(desc_nulls_last("severity_per_mile"), "segment_id")
    )


def corridors_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the corridor report's segments by severity per mile.

    Totals favour long segments. Rates favour very short ones, so the length is shown too.
    """
    warehouse = Warehouse(spark, data_dir)
    warehouse.compute_once("stg_street_segments")
    return normalize_per_mile(
        warehouse.table("rpt_dangerous_corridors"), warehouse.segments
    )


def rank_road_class(corridors: DataFrame, roadway_type: str = "street") -> DataFrame:
    """Filter the corridor report to one road class and rank the segments within it."""
    filtered = corridors.filter(col("roadway_type") == roadway_type).drop(
        "roadway_type"
    )
    return (
        rank_by(filtered, "segment_id", "total_severity_score", "street_rank")
        .select("segment_id", "street_rank", *filtered.columns[1:])
        .orderBy("street_rank", "segment_id", "factor_rank", "contributing_factor")
    )


def street_only_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the corridor report to the ``street`` road class and re-rank its segments.

    Highways and ramps top the full report, but the city seldom has authority to redesign them.
    """
    return rank_road_class(Warehouse(spark, data_dir).table("rpt_dangerous_corridors"))


def rank_intersections(
    crashes: DataFrame, intersections: DataFrame, radius: float = INTERSECTION_RADIUS
) -> DataFrame:
    """Rank intersections by severity, assigning each staged crash to the nearest in ``radius``."""
    intersection_edges = points_as_edges(intersections.drop("street_names"))
    search_radius = radius + geometry.ROUNDING_TOLERANCE
    totals = (
        nearest_line(
            crashes.drop("borough"),
            intersection_edges,
            search_radius,
            ["collision_id"],
            "intersection_id",
        )
        .groupBy("intersection_id", "borough")
        .agg(*harm_totals())
        .drop("harmful_count")
    )
    return rank_by(totals, "intersection_id", "total_severity", "severity_rank")


def dangerous_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank intersections by the total severity of crashes within about 30 m.

    Segment rankings hide dangerous intersections by splitting their crashes across the legs.
    """
    warehouse = Warehouse(spark, data_dir)
    return rank_intersections(
        warehouse.table("stg_collisions"), warehouse.table("dim_intersections")
    )


def rank_streets_by_severity(segment_harm: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` street names in each borough by severity, including ties."""
    streets = (
        segment_harm.dropna(subset=["borough", "full_street_name"])
        .groupBy("borough", "full_street_name")
        .agg(*road_aggregates())
        .filter("total_severity > 0")
    )
    return top_n_per_group(streets, "borough", "total_severity", top_n, "borough_rank")


def dangerous_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate segments by street name and return each borough's top 20 by severity."""
    return rank_streets_by_severity(Warehouse(spark, data_dir).segment_harm)


def select_top_segments_by_severity_density(
    casualties: DataFrame, share: float = 0.5
) -> DataFrame:
    """Select segments by descending severity per mile until they cover ``share`` of severity."""
    score = col("total_severity_score")
    miles = col("length_miles")
    scored = materialize(
        casualties.select(
            "segment_id", score, geometry.length_miles("geom").alias("length_miles")
        )
    ).filter(miles > 0)
    total_score = global_aggregate(scored, F.sum(score))
    running_total_exprs = {
        "priority": lit(1),
        "cumulative_score": score,
        "cumulative_miles": miles,
    }
    return (
        with_running_totals(
            scored, [desc(score / miles), "segment_id"], running_total_exprs
        )
        .withColumn("total", total_score)
        .filter(col("cumulative_score") - score < share * col("total"))
        .select(
            "segment_id",
            "priority",
            score,
            miles,
            expr("cumulative_score / total AS cumulative_share"),
            "cumulative_miles",
        )
    )


def high_injury_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top segments by severity per mile that account for half of total severity.

    Segments are ranked by ``priority``, with cumulative miles and cumulative severity share.
    """
    warehouse = Warehouse(spark, data_dir)
    harmful_crashes = warehouse.crashes_where(is_harmful())
    return select_top_segments_by_severity_density(
        segment_casualties(harmful_crashes, warehouse.segments)
    )
