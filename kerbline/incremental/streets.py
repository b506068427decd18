"""Incremental updates to segment history and crash matches from centerline edits."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, lead, row_number, when

from kerbline.concurrency import side_by_side
from kerbline.incremental.keyed import ChangedKeys, read_keyed, write_keyed
from kerbline.models.intermediate import MATCH_RADIUS, match_crashes
from kerbline.models.marts import driveable_segments
from kerbline.models.staging import decode_segments
from kerbline.operators.dedupe import last_per_key
from kerbline.operators.lineage import materialize
from kerbline.operators.spatial import line_edges, prefilter_points_near_edges
from kerbline.plans.warehouse import Warehouse
from kerbline.sources.store import TableStore

_EDIT_COLUMNS = ("edit_id", "effective_date", "is_retired")


def segment_versions(events: DataFrame) -> DataFrame:
    """Build segment versions with validity intervals from at most one event per segment per day.

    The undated event sorts first. Each event closes the previous version and opens a new one unless
    it retires the segment. ``valid_to`` is exclusive.
    """
    window = Window.partitionBy("segment_id").orderBy("effective_date")
    design_cols = [
        name for name in events.columns if name not in ("segment_id", *_EDIT_COLUMNS)
    ]
    return (
        events.withColumn("valid_to", lead("effective_date").over(window))
        .filter("NOT is_retired")
        .select(
            "segment_id",
            row_number().over(window).alias("version_number"),
            col("effective_date").alias("valid_from"),
            "valid_to",
            isnull("valid_to").alias("is_current"),
            *design_cols,
        )
    )


class SegmentHistory:
    """A type 2 slowly changing dimension (SCD2) of segment designs.

    The source events are also stored. An edited segment's versions are recomputed from all of its
    events, so backdated or duplicate edits need no special handling.
    """

    EVENTS = "segment_events"
    HISTORY = "segment_history"

    def __init__(self, store: TableStore):
        self.store = store
        store.finish_pending()

    def start_from(self, staged_segments: DataFrame) -> Self:
        """Load the staged centerline as each segment's first version, if not yet initialized."""
        if not (self.store.has(self.EVENTS) and self.store.has(self.HISTORY)):
            events = staged_segments.selectExpr(
                "*",
                "0L AS edit_id",
                "date(NULL) AS effective_date",
                "false AS is_retired",
            )
            tables = {self.EVENTS: events, self.HISTORY: segment_versions(events)}
            write_keyed(self.store, "segment_id", tables)
        return self

    def apply(self, edits: DataFrame) -> Self:
        """Merge raw edits, keeping the latest ``edit_id`` per segment and effective date."""
        self.store.finish_pending()
        decoded = decode_segments(edits, *_EDIT_COLUMNS)
        if segment_keys := ChangedKeys(
            self.store, decoded.select("segment_id").distinct(), "segment_id"
        ):
            events = segment_keys.rows_in(self.EVENTS).unionByName(decoded)
            events = materialize(
                last_per_key(events, ["segment_id", "effective_date"], "edit_id")
            )
            self.store.replace(
                segment_keys.replaced_in(self.EVENTS, events),
                segment_keys.replaced_in(self.HISTORY, segment_versions(events)),
            )
        return self

    def read(self) -> DataFrame:
        """Read all versions of all segments."""
        return read_keyed(self.store, self.HISTORY)


def merge_street_edits(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply centerline edits to the stored history and return every version of every segment."""
    warehouse = Warehouse(spark, data_dir)
    return (
        SegmentHistory(TableStore(spark, target_dir))
        .start_from(warehouse.table("stg_street_segments"))
        .apply(warehouse.table("street_segment_edits"))
        .read()
    )


class CrashMatches:
    """Stored crash-to-segment matches and the segment geometries used to compute them."""

    MATCHES = "current_matches"
    LINES = "matched_lines"

    def __init__(self, store: TableStore, crashes: DataFrame):
        self.store = store
        self._points = crashes.select("collision_id", "lon", "lat")
        store.finish_pending()

    def start_from(self, segments: DataFrame) -> Self:
        """Match all crashes to the driveable segments, unless matches are already stored."""
        if not self.store.has(self.MATCHES):
            write_keyed(self.store, "segment_id", {self.LINES: self._lines(segments)})
            matches = self._match(self._points, read_keyed(self.store, self.LINES))
            write_keyed(self.store, "collision_id", {self.MATCHES: matches})
        return self

    def move_to(self, segments: DataFrame) -> DataFrame:
        """Rematch crashes against the updated street network and return the changed matches.

        A match can only change if the crash is near an added or removed geometry, so only those
        crashes are rematched.
        """
        self.store.finish_pending()
        old_lines = read_keyed(self.store, self.LINES)
        new_lines = self._lines(segments)
        changed_lines = materialize(
            old_lines.unionByName(new_lines)
            .groupBy(*new_lines.columns)
            .count()
            .filter("count = 1")
            .drop("count")
        )
        candidates = materialize(
            prefilter_points_near_edges(
                self._points, line_edges(changed_lines), MATCH_RADIUS
            )
        )
        old_matches = self.read().selectExpr(
            "collision_id", "segment_id AS old_segment_id"
        )
        changes = materialize(
            self._match(candidates, new_lines, keep_unmatched=True)
            .join(old_matches, "collision_id", "left")
            .filter("segment_id IS DISTINCT FROM old_segment_id")
        )
        crash_keys = ChangedKeys(self.store, changes, "collision_id")
        segment_keys = ChangedKeys(self.store, changed_lines, "segment_id")
        self.store.replace(
            crash_keys.replaced_in(
                self.MATCHES, changes.drop("old_segment_id").dropna()
            ),
            segment_keys.replaced_in(
                self.LINES, new_lines.join(changed_lines, "segment_id", "left_semi")
            ),
        )
        change_kind = (
            when(isnull("old_segment_id"), "gained")
            .when(isnull("segment_id"), "lost")
            .otherwise("moved")
        )
        return changes.withColumn("change_kind", change_kind).selectExpr(
            "collision_id",
            "old_segment_id",
            "segment_id AS new_segment_id",
            "change_kind",
        )

    def read(self) -> DataFrame:
        """Read the current matches."""
        return read_keyed(self.store, self.MATCHES)

    @staticmethod
    def _lines(segments: DataFrame) -> DataFrame:
        return segments.select("segment_id", "geom").dropna()

    @staticmethod
    def _match(
        points: DataFrame, lines: DataFrame, keep_unmatched: bool = False
    ) -> DataFrame:
        return match_crashes(points, lines, keep_unmatched).select(
            *points.columns, "segment_id"
        )


def rematch_after_street_edits(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update stored matches for the edited centerline and return those gained, lost or moved."""
    warehouse = Warehouse(spark, data_dir)
    store = TableStore(spark, target_dir)
    matches = CrashMatches(store, warehouse.table("stg_collisions"))
    with side_by_side(spark) as submit:
        submit(matches.start_from, warehouse.segments)
        history = merge_street_edits(spark, data_dir, store.folder)
    return matches.move_to(driveable_segments(history.filter("is_current")))
