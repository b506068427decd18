"""Sliding-window screening: find each street's highest-severity stretches across segments.

Segments with the same street name are chained into routes, each crash is assigned a milepost on
its route, and a fixed-length window slides along the route in small steps.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from kerbline.analytics.network import SNAP_RADIUS
from kerbline.analytics.routes import build_routes
from kerbline.concurrency import side_by_side
from kerbline.functions import geometry
from kerbline.functions.crashes import harm_totals, is_harmful
from kerbline.operators.dedupe import first_per_key
from kerbline.operators.lineage import materialize
from kerbline.operators.ordering import rank_by
from kerbline.operators.skew import SALT, salt_join_sides, salted_join
from kerbline.plans.warehouse import Warehouse

# Window positions per route section, processed in one row; about 50 miles at the default step.
SECTION_STEPS = 512

_SITE_COLUMNS = ("segment_id", "lon", "lat")


def _mileposts(sites: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each site's crash totals with the ``milepost`` of the nearest point on its segment."""
    cumulative_window = Window.partitionBy("segment_id").orderBy("number")
    edges = (
        routes.select("*", posexplode(geometry.edges("geom")).alias("number", "edge"))
        .select("*", "edge.*")
        .withColumn("edge_miles", geometry.edge_miles())
        .withColumn("edge_end", F.sum("edge_miles").over(cumulative_window))
    )
    offset_miles = col("edge_end") - col("edge_miles") * (
        1 - geometry.fraction_along_edge()
    )
    reversed_milepost = when(col("is_reversed"), col("end_mile") - offset_miles)
    sites, edges = salt_join_sides(
        sites, edges, ["segment_id"], ["lon", "lat"], weigh_other=True
    )
    candidates = sites.join(edges.hint("merge"), ["segment_id", SALT]).select(
        *_SITE_COLUMNS,
        SALT,
        "crash_count",
        "total_severity",
        "route_id",
        geometry.distance_to_edge().alias("distance"),
        greatest(
            reversed_milepost.otherwise(col("start_mile") + offset_miles), lit(0.0)
        ).alias("milepost"),
    )
    return first_per_key(candidates, [*_SITE_COLUMNS, SALT], "distance, milepost")


def _select_windows_per_section(windows: DataFrame, overlap_steps: int) -> DataFrame:
    """Return the selected (``chosen``) and unresolved (``unsure``) window starts per route section.

    Each section selects windows greedily by descending severity. It also receives overlapping
    windows from adjacent sections. Their outcome is unknown within this section, so any window
    that depends on them is left unresolved.
    """

    def section_sql(start: str) -> str:
        return f"floor(({start}) / {SECTION_STEPS})"

    def overlaps_sql(starts_field: str) -> str:
        return f"exists(so_far.{starts_field}, other -> abs(other - own.start) <= {overlap_steps})"

    selection_expr = f"""aggregate(
        sort_array(collect_list(struct(-total_severity, start))),
        struct(array_repeat(0L, 0) AS chosen, array_repeat(0L, 0) AS unsure),
        (so_far, own) -> CASE
            WHEN {overlaps_sql("chosen")} THEN so_far
            WHEN {overlaps_sql("unsure")} OR {section_sql("own.start")} <> section
                THEN struct(so_far.chosen AS chosen, so_far.unsure || array(own.start) AS unsure)
            ELSE struct(so_far.chosen || array(own.start) AS chosen, so_far.unsure AS unsure)
        END)"""
    sections = f"sequence({section_sql(f'start - {overlap_steps}')}, {section_sql(f'start + {overlap_steps}')})"
    return (
        windows.selectExpr("*", f"explode({sections}) AS section")
        .groupBy("route_id", "section")
        .agg(expr(selection_expr).alias("outcome"))
        .selectExpr(
            "route_id",
            "outcome.chosen",
            f"filter(outcome.unsure, start -> {section_sql('start')} = section) AS unsure",
        )
    )


def _select_non_overlapping_windows(
    windows: DataFrame, overlap_steps: int
) -> DataFrame:
    """Greedily select non-overlapping windows by severity, returning ``route_id`` and ``start``.

    Additional passes are only needed for windows left unresolved by a section boundary.
    """
    join_keys = ["route_id", "start"]
    selected_by_pass = []
    while True:
        section_results = materialize(
            _select_windows_per_section(windows, overlap_steps)
        )
        selected_by_pass.append(
            section_results.selectExpr("route_id", "explode(chosen) AS start")
        )
        unresolved = section_results.selectExpr("route_id", "explode(unsure) AS start")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, selected_by_pass)
        overlapping_starts = f"explode(sequence(start - {overlap_steps}, start + {overlap_steps})) AS start"
        unresolved = unresolved.join(
            selected_by_pass[-1].selectExpr("route_id", overlapping_starts),
            join_keys,
            "left_anti",
        )
        windows = materialize(windows.join(unresolved, join_keys, "left_semi"))


def rank_windows_by_severity(
    harmful_crashes: DataFrame,
    segments: DataFrame,
    window_miles: float = 0.5,
    steps_per_window: int = 5,
) -> DataFrame:
    """Rank the highest-severity non-overlapping windows across the network.

    Every window with positive severity is either returned or overlaps a returned window of equal
    or higher severity. Ties go to the earlier window. A route shorter than the window length forms
    a single, shorter window. Each row includes the first and last segment with a crash and the
    centroid of its crashes.
    """
    step_miles = window_miles / steps_per_window
    overlap_steps = steps_per_window - 1
    with side_by_side(harmful_crashes.sparkSession) as submit:
        sites_future = submit(
            materialize, harmful_crashes.groupBy(*_SITE_COLUMNS).agg(*harm_totals())
        )
        lines = segments.select("segment_id", "geom")
        routes = materialize(
            build_routes(segments, SNAP_RADIUS).join(lines, "segment_id")
        )
    route_extents = routes.filter("segment_id = route_id").selectExpr(
        "route_id", "street_key AS full_street_name", "route_miles"
    )
    aggregations = [
        F.sum("crash_count").alias("crash_count"),
        F.sum("total_severity").alias("total_severity"),
        expr("sum(lon * crash_count) / sum(crash_count) AS lon"),
        expr("sum(lat * crash_count) / sum(crash_count) AS lat"),
        F.min("first_crash").alias("first_crash"),
        F.max("last_crash").alias("last_crash"),
    ]
    crash_location = struct("milepost", "segment_id")
    bins = materialize(
        _mileposts(sites_future.result(), routes)
        .withColumns({"first_crash": crash_location, "last_crash": crash_location})
        .groupBy("route_id", floor(col("milepost") / step_miles).alias("bin"))
        .agg(*aggregations)
    )
    last_start = f"greatest(ceil(route_miles / {step_miles}D) - {steps_per_window}, 0)"
    window_starts = f"sequence(least(greatest(bin - {overlap_steps}, 0), {last_start}), least(bin, {last_start}))"
    windows = materialize(
        salted_join(bins, route_extents, ["route_id"], ["bin"])
        .selectExpr("*", f"explode({window_starts}) AS start")
        .groupBy(*route_extents.columns, "start")
        .agg(*aggregations)
    )
    selected_starts = _select_non_overlapping_windows(windows, overlap_steps)
    selected_windows = windows.join(
        selected_starts, ["route_id", "start"], "left_semi"
    ).selectExpr(
        "struct(route_id, start) AS stretch",
        "route_id",
        "full_street_name",
        f"start * {window_miles}D / {steps_per_window} AS from_mile",
        f"least(from_mile + {window_miles}D, route_miles) AS to_mile",
        "first_crash.segment_id AS first_segment_id",
        "last_crash.segment_id AS last_segment_id",
        "lon",
        "lat",
        "crash_count AS harmful_count",
        "total_severity",
    )
    return (
        rank_by(selected_windows, "stretch", "total_severity", "severity_rank")
        .drop("stretch")
        .orderBy("severity_rank", "route_id", "from_mile")
    )


def sliding_window_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank half-mile stretches of street by total severity.

    A stretch's total does not depend on how the centerline is split into segments.
    """
    warehouse = Warehouse(spark, data_dir)
    warehouse.compute_once("stg_street_segments")
    return rank_windows_by_severity(
        warehouse.crashes_where(is_harmful()), warehouse.segments
    )
