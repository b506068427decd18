"""Point-in-time matching of crashes to segments, and before/after analysis of design changes."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lag,
    struct,
    unix_date,
    when,
)

from kerbline.concurrency import side_by_side
from kerbline.functions.geometry import EDGE_COLUMNS
from kerbline.incremental.crashes import merge_collision_updates
from kerbline.incremental.streets import segment_versions
from kerbline.models.codes import DRIVEABLE_TYPES
from kerbline.models.intermediate import MATCH_RADIUS
from kerbline.models.staging import decode_segments
from kerbline.operators.asof import count_in_periods
from kerbline.operators.dedupe import first_per_key, last_per_key
from kerbline.operators.lineage import materialize, materialize_all
from kerbline.operators.spatial import join_edges_within, line_edges, nearest_per_point
from kerbline.plans.warehouse import Warehouse

# SQL predicate for each change kind, comparing the design ``before`` and ``after`` the change.
CHANGE_KINDS = {
    "bike_lane_added": "before.bike_lane IS NULL AND after.bike_lane IS NOT NULL",
    "speed_lowered": "after.speed_limit < before.speed_limit",
    "lanes_reduced": "after.number_of_travel_lanes < before.number_of_travel_lanes",
}

_DESIGN_COLUMNS = (
    "roadway_type",
    "number_of_travel_lanes",
    "speed_limit",
    "one_way",
    "bike_lane",
)
_VALIDITY_COLUMNS = ("valid_from", "valid_to")


def _is_driveable(roadway_type: str) -> Column:
    return col(roadway_type).isin(*DRIVEABLE_TYPES)


def build_segment_history(
    staged_segments: DataFrame, archive: DataFrame, edits: DataFrame
) -> DataFrame:
    """Build each segment's version history from the archive, the centerline and the edits.

    An archived version is valid until its ``replaced_on`` date. The centerline version starts on
    the latest such date; a segment missing from the centerline is treated as demolished on it.
    An edit overrides both from its effective date. For same-day rows, the latest entry wins.
    """
    deduped_archive = last_per_key(archive, ["physicalid", "replaced_on"], "archive_id")
    deduped_edits = last_per_key(edits, ["physicalid", "effective_date"], "edit_id")
    demolished = (
        archive.selectExpr("physicalid AS segment_id", "true AS is_retired")
        .distinct()
        .join(staged_segments, "segment_id", "left_anti")
    )
    sources = (
        staged_segments,
        demolished,
        decode_segments(deduped_archive, "replaced_on"),
        decode_segments(deduped_edits, "edit_id", "effective_date", "is_retired"),
    )
    window = Window.partitionBy("segment_id")
    start_date = lag("replaced_on").over(
        window.orderBy(asc_nulls_last("replaced_on"), "edit_id")
    )
    first_edit_date = F.min("effective_date").over(window)
    events = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources)
        .withColumns({"began": start_date, "first_edit": first_edit_date})
        .filter("edit_id IS NOT NULL OR nvl(began < first_edit, true)")
        .withColumn("effective_date", coalesce("effective_date", "began"))
        .fillna({"is_retired": False})
    )
    return segment_versions(events.drop("replaced_on", "began", "first_edit"))


def match_to_history(crashes: DataFrame, history: DataFrame) -> DataFrame:
    """Match each dated crash to the nearest driveable segment version valid on its crash date."""
    version_cols = ("segment_id", "version_number", *_DESIGN_COLUMNS)
    driveable = history.filter(_is_driveable("roadway_type"))
    edges = line_edges(driveable.select(*version_cols, *_VALIDITY_COLUMNS, "geom"))
    candidates = join_edges_within(
        crashes.filter("crash_date IS NOT NULL"),
        first_per_key(edges, [*EDGE_COLUMNS, *_VALIDITY_COLUMNS], "segment_id"),
        MATCH_RADIUS,
        ["collision_id"],
    ).filter("nvl(valid_from <= crash_date, true) AND nvl(crash_date < valid_to, true)")
    matched = nearest_per_point(candidates, ["collision_id"], "segment_id")
    return matched.select("collision_id", "crash_date", *version_cols)


def _load_crashes_and_history(
    spark: SparkSession, data_dir: str, target_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    sources = ("stg_street_segments", "street_segment_archive", "street_segment_edits")
    with side_by_side(spark) as submit:
        history_future = submit(
            materialize,
            build_segment_history(*map(Warehouse(spark, data_dir).table, sources)),
        )
        crashes = merge_collision_updates(spark, data_dir, target_dir)
    return crashes, history_future.result()


def road_design_at_crash_time(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge crash updates, then match each crash to its segment and design as of the crash date."""
    return match_to_history(*_load_crashes_and_history(spark, data_dir, target_dir))


def safety_changes(history: DataFrame) -> DataFrame:
    """Detect ``CHANGE_KINDS`` between contiguous versions, keeping the prior ``roadway_type``."""
    prev_design = lag("after").over(
        Window.partitionBy("segment_id").orderBy("version_number")
    )
    kinds = array(
        *(when(expr(predicate), kind) for kind, predicate in CHANGE_KINDS.items())
    )
    return (
        history.withColumn("after", struct(*_DESIGN_COLUMNS, "valid_to"))
        .withColumn("before", prev_design)
        .filter("before.valid_to = valid_from")
        .filter(
            _is_driveable("before.roadway_type") & _is_driveable("after.roadway_type")
        )
        .select(
            "segment_id",
            col("valid_from").alias("change_date"),
            explode(array_compact(kinds)).alias("change_kind"),
            "before.roadway_type",
        )
    )


def change_effects(
    changes: DataFrame, matched: DataFrame, days: int = 365
) -> DataFrame:
    """Compare a segment's crash counts in the ``days`` before and after each design change.

    The after period includes the change date. The control group is unchanged segments of the same
    roadway type over the same periods, and its trend gives ``expected_after``. ``kind_effect`` is
    the observed-to-expected ratio per change kind; below 1, it is associated with fewer crashes.
    """
    daily_crashes = matched.groupBy(
        "segment_id", "roadway_type", unix_date("crash_date").alias("day")
    )
    changes, daily_crashes = materialize_all(changes, daily_crashes.count())
    day = unix_date("change_date")
    key_cols = ["segment_id", "change_date", "change_kind"]

    def add_period_counts(
        df: DataFrame, prefix: str, join_key: str, join_type: str
    ) -> DataFrame:
        grouped = daily_crashes.join(changes, "segment_id", join_type).groupBy(
            join_key, "day"
        )
        periods = {
            f"{prefix}_before": (day - days, day - 1),
            f"{prefix}_after": (day, day + days - 1),
        }
        totals = grouped.agg(F.sum("count").alias("count"))
        return materialize(count_in_periods(df, key_cols, totals, [join_key], periods))

    treated = add_period_counts(changes, "crashes", "segment_id", "left_semi")
    comparison = add_period_counts(
        treated, "control", "roadway_type", "left_anti"
    ).selectExpr(
        "* EXCEPT (roadway_type)",
        "try_divide(double(crashes_before) * control_after, control_before) AS expected_after",
    )
    # Small enough to broadcast: one row for each of the three change kinds.
    effects = broadcast(
        comparison.filter("expected_after IS NOT NULL")
        .groupBy("change_kind")
        .agg(expr("try_divide(sum(crashes_after), sum(expected_after)) AS kind_effect"))
    )
    return comparison.join(effects, "change_kind", "left").select(
        *comparison.columns, "kind_effect"
    )


def design_change_effects(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate the effect of new bike lanes, lower speed limits and lane reductions on crashes."""
    crashes, history = _load_crashes_and_history(spark, data_dir, target_dir)
    return change_effects(safety_changes(history), match_to_history(crashes, history))
