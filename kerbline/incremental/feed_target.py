"""Base classes for tables maintained incrementally from the crash update feed."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame

from kerbline.incremental.keyed import ChangedKeys, read_keyed, write_keyed
from kerbline.models.intermediate import match_to_edges, street_edges
from kerbline.models.staging import stage_collisions
from kerbline.operators.dedupe import last_per_key
from kerbline.operators.lineage import materialize
from kerbline.sources.store import Replacement, TableStore


class FeedTarget(ABC):
    """Stored tables kept in sync with the latest version of every crash.

    A ledger tracks the latest ``update_id`` applied to each crash, including deleted crashes, and
    is committed together with the tables. Updates may therefore be duplicated, late or batched
    arbitrarily, and an interrupted job is safe to retry.
    """

    # The main output table; a target may also maintain supporting tables.
    TABLE: str

    def __init__(self, store: TableStore):
        self.store = store
        self._ledger = f"{self.TABLE}_ledger"
        store.finish_pending()

    def start_from(self, collisions: DataFrame) -> Self:
        """Run the initial load from the raw crash export, unless already initialized."""
        if not self.store.has(self._ledger):
            snapshot = collisions.selectExpr("*", "cast(NULL AS long) AS update_id")
            self._create(stage_collisions(snapshot, "update_id"))
            empty_ledger = snapshot.select("collision_id", "update_id").limit(0)
            write_keyed(self.store, "collision_id", {self._ledger: empty_ledger})
        return self

    def apply(self, updates: DataFrame) -> None:
        """Apply the updates that are newer than the stored versions."""
        self.store.finish_pending()
        batch_keys = updates.select("collision_id").distinct()
        applied = ChangedKeys(self.store, batch_keys, "collision_id").rows_in(
            self._ledger
        )
        new_updates = materialize(
            last_per_key(updates, ["collision_id"], "update_id")
            .join(
                applied.withColumnRenamed("update_id", "applied_id"),
                "collision_id",
                "left",
            )
            .filter("applied_id IS NULL OR update_id > applied_id")
        )
        if changed_keys := ChangedKeys(self.store, new_updates, "collision_id"):
            crashes = stage_collisions(
                new_updates.filter("NOT is_deleted"), "update_id"
            )
            ledger = changed_keys.replaced_in(
                self._ledger, new_updates.select("collision_id", "update_id")
            )
            self.store.replace(ledger, *self._replacements(changed_keys, crashes))

    def read(self) -> DataFrame:
        """Read the current state of the main table."""
        return read_keyed(self.store, self.TABLE)

    @abstractmethod
    def _create(self, crashes: DataFrame) -> None:
        """Create the target tables from the staged crashes."""

    @abstractmethod
    def _replacements(
        self, changed_keys: ChangedKeys, crashes: DataFrame
    ) -> list[Replacement]:
        """Return replacements that upsert the staged crashes and delete the other changed keys."""


class MatchingTarget(FeedTarget):
    """A target that matches crashes to segments, materializing the edges once for all batches."""

    def __init__(self, store: TableStore, segments: DataFrame):
        super().__init__(store)
        self.segments = segments
        self._edges = materialize(street_edges(segments.select("segment_id", "geom")))

    def _match(self, crashes: DataFrame) -> DataFrame:
        return match_to_edges(crashes, self._edges)
