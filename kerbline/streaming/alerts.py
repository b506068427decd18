"""Streaming alerts for crashes that the feed newly reports as fatal."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.incremental.keyed import ChangedKeys, read_keyed, write_keyed
from kerbline.models.intermediate import match_to_edges, street_edges
from kerbline.models.staging import cast_collisions
from kerbline.operators.dedupe import first_per_key
from kerbline.operators.lineage import materialize
from kerbline.plans.warehouse import Warehouse
from kerbline.sources.raw import empty_dataframe
from kerbline.sources.schemas import SOURCE_SCHEMAS
from kerbline.sources.store import TableStore
from kerbline.streaming.runner import AVAILABLE_NOW, Pace, read_feed, run_stream


class FatalCrashAlerts:
    """Tracks the earliest fatal update for each crash that is not already fatal in the export.

    Alerts are never retracted. An alert is replaced only if an earlier fatal update arrives late.
    """

    TABLE = "fatal_crash_alerts"

    def __init__(self, store: TableStore, collisions: DataFrame, segments: DataFrame):
        self.store = store
        self._known = materialize(
            collisions.filter("number_of_persons_killed >= 1").select("collision_id")
        )
        self._edges = materialize(
            street_edges(segments.select("segment_id", "full_street_name", "geom"))
        )
        if not store.has(self.TABLE):
            empty_df = self._first_fatal(
                empty_dataframe(store.spark, SOURCE_SCHEMAS["collision_updates"])
            )
            write_keyed(
                store, "collision_id", {self.TABLE: self._with_street(empty_df)}
            )

    def apply(self, updates: DataFrame) -> None:
        """Upsert the alerts for a batch of updates."""
        self.store.finish_pending()
        fatal_updates = materialize(self._first_fatal(updates))
        if changed_keys := ChangedKeys(self.store, fatal_updates, "collision_id"):
            alerts = changed_keys.rows_in(self.TABLE).unionByName(
                self._with_street(fatal_updates)
            )
            earliest_alerts = first_per_key(alerts, ["collision_id"], "update_id")
            self.store.replace(changed_keys.replaced_in(self.TABLE, earliest_alerts))

    def read(self) -> DataFrame:
        """Return all stored alerts."""
        return read_keyed(self.store, self.TABLE)

    def _first_fatal(self, updates: DataFrame) -> DataFrame:
        reports = cast_collisions(
            updates.filter("NOT is_deleted"), "update_id", "published_at"
        )
        fatal_updates = first_per_key(
            reports.filter("persons_killed >= 1"), ["collision_id"], "update_id"
        )
        return fatal_updates.join(self._known, "collision_id", "left_anti")

    def _with_street(self, fatal_updates: DataFrame) -> DataFrame:
        return match_to_edges(fatal_updates, self._edges, keep_unmatched=True).select(
            "collision_id",
            "update_id",
            "published_at",
            "persons_killed",
            "segment_id",
            "full_street_name",
        )


def stream_fatal_crash_alerts(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the feed and emit one alert per newly fatal crash, enriched with its street name."""
    warehouse = Warehouse(spark, data_dir)
    store = TableStore(spark, target_dir)
    alerts = FatalCrashAlerts(store, warehouse.table("collisions"), warehouse.segments)
    feed = read_feed(spark, data_dir, pace)
    run_stream(
        feed, alerts.TABLE, store, lambda batch_df, _: alerts.apply(batch_df), pace
    )
    return alerts.read()
