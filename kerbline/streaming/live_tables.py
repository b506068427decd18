"""Tables kept in sync with the crash feed's inserts, updates, location changes and deletes."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.crashes import harm_totals
from kerbline.incremental.feed_target import MatchingTarget
from kerbline.incremental.keyed import (
    ChangedKeys,
    negate_totals,
    read_keyed,
    merge_totals,
    write_keyed,
)
from kerbline.models.marts import crash_facts
from kerbline.operators.lineage import materialize
from kerbline.plans.warehouse import Warehouse
from kerbline.sources.raw import empty_dataframe
from kerbline.sources.schemas import SOURCE_SCHEMAS
from kerbline.sources.store import Replacement, TableStore
from kerbline.streaming.runner import AVAILABLE_NOW, Pace, read_feed, run_stream


class LiveCrashes(MatchingTarget):
    """The crash fact table, with the source ``update_id`` on each row."""

    TABLE = "live_crashes"

    def _facts(self, crashes: DataFrame) -> DataFrame:
        return crash_facts(self._match(crashes), "update_id")

    def _create(self, crashes: DataFrame) -> None:
        write_keyed(self.store, "collision_id", {self.TABLE: self._facts(crashes)})

    def _replacements(
        self, changed_keys: ChangedKeys, crashes: DataFrame
    ) -> list[Replacement]:
        return [changed_keys.replaced_in(self.TABLE, self._facts(crashes))]


class SegmentSeverity(MatchingTarget):
    """Crash totals per segment. Each crash's contribution is stored so it can be retracted."""

    TABLE = "live_segment_severity"
    COUNTED = "live_counted_crashes"

    def _counted(self, crashes: DataFrame) -> DataFrame:
        columns = ("collision_id", "segment_id", "persons_injured", "persons_killed")
        return self._match(crashes).select(*columns)

    @staticmethod
    def _totals(contributions: DataFrame) -> DataFrame:
        return contributions.groupBy("segment_id").agg(*harm_totals())

    def _create(self, crashes: DataFrame) -> None:
        write_keyed(self.store, "collision_id", {self.COUNTED: self._counted(crashes)})
        totals = self._totals(read_keyed(self.store, self.COUNTED))
        write_keyed(self.store, "segment_id", {self.TABLE: totals})

    def _replacements(
        self, changed_keys: ChangedKeys, crashes: DataFrame
    ) -> list[Replacement]:
        keys = ["segment_id"]
        contributions = materialize(self._counted(crashes))
        retractions = negate_totals(
            self._totals(changed_keys.rows_in(self.COUNTED)), keys
        )
        delta = materialize(
            merge_totals(retractions, self._totals(contributions), keys)
        )
        changed_segments = ChangedKeys(self.store, delta, "segment_id")
        totals = merge_totals(changed_segments.rows_in(self.TABLE), delta, keys).filter(
            "crash_count > 0"
        )
        return [
            changed_keys.replaced_in(self.COUNTED, contributions),
            changed_segments.replaced_in(self.TABLE, totals),
        ]


def _run_live_table(
    target: LiveCrashes | SegmentSeverity, data_dir: str, pace: Pace
) -> DataFrame:
    feed = read_feed(target.store.spark, data_dir, pace)
    run_stream(
        feed,
        target.TABLE,
        target.store,
        lambda batch_df, _: target.apply(batch_df),
        pace,
    )
    return target.read()


def stream_crashes_enriched(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the feed into a fact table of each report's latest version, if it matches a street."""
    target = LiveCrashes(
        TableStore(spark, target_dir), Warehouse(spark, data_dir).segments
    )
    return _run_live_table(
        target.start_from(empty_dataframe(spark, SOURCE_SCHEMAS["collisions"])),
        data_dir,
        pace,
    )


def stream_segment_severity(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Initialize per-segment totals from the crash export and update them from the feed."""
    warehouse = Warehouse(spark, data_dir)
    target = SegmentSeverity(TableStore(spark, target_dir), warehouse.segments)
    return _run_live_table(
        target.start_from(warehouse.table("collisions")), data_dir, pace
    )
