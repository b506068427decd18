"""Incremental refresh of the dangerous-corridor report, without rematching all crashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array

from kerbline.functions.crashes import FACTOR_COLUMNS
from kerbline.incremental.baseline import Baseline
from kerbline.incremental.feed_target import MatchingTarget
from kerbline.incremental.keyed import (
    ChangedKeys,
    negate_totals,
    merge_totals,
    write_keyed,
)
from kerbline.models.marts import crash_factors, crash_facts
from kerbline.models.reports import build_corridor_rows, aggregate_factors
from kerbline.operators.lineage import materialize
from kerbline.plans.warehouse import MODELS, Warehouse
from kerbline.sources.store import Replacement, TableStore

_AGGREGATE_KEYS = ("segment_id", "contributing_factor")


class CorridorReport(MatchingTarget):
    """Maintains both crash fact tables, per-segment factor aggregates and the corridor report.

    Each batch subtracts its crashes' old rows from the aggregates and adds the new ones. A
    segment's other crashes are never read, so refresh cost is independent of its crash count.
    """

    CRASHES = "current_crashes"
    FACTORS = "current_crash_factors"
    TALLIES = "current_factor_tallies"
    TABLE = "current_dangerous_corridors"

    def __init__(self, store: TableStore, segments: DataFrame):
        super().__init__(store, segments)
        self._baseline = Baseline(store, "corridors_before_refresh")

    def last_refresh(self) -> DataFrame:
        """Return the report with each segment's ``previous_severity_score``, if any."""
        return self.read().join(
            self._baseline.report(self._scores()), "segment_id", "left"
        )

    def _scores(self) -> DataFrame:
        score = col("total_severity_score").alias("previous_severity_score")
        return self.read().select("segment_id", score).distinct()

    def _facts_with_factors(self, crashes: DataFrame) -> DataFrame:
        """Match crashes once, materializing only the columns the fact table and aggregates need."""
        return materialize(crash_facts(self._match(crashes), *FACTOR_COLUMNS))

    def _create(self, crashes: DataFrame) -> None:
        matched = self._facts_with_factors(crashes)
        totals = materialize(aggregate_factors(matched, "segment_id"))
        fact_tables = {
            self.CRASHES: crash_facts(matched),
            self.FACTORS: crash_factors(crashes),
        }
        write_keyed(self.store, "collision_id", fact_tables)
        report = build_corridor_rows(totals, self.segments)
        write_keyed(
            self.store, "segment_id", {self.TALLIES: totals, self.TABLE: report}
        )

    def _stored_tallies(self, changed_keys: ChangedKeys) -> DataFrame:
        """Aggregate the stored versions of the changed crashes (at most five factors each)."""
        factors = (
            changed_keys.rows_in(self.FACTORS)
            .groupBy("collision_id")
            .agg(sort_array(collect_list("contributing_factor")).alias("factors"))
        )
        crashes = changed_keys.rows_in(self.CRASHES).join(factors, "collision_id")
        return aggregate_factors(crashes, "segment_id", factors=col("factors"))

    def _replacements(
        self, changed_keys: ChangedKeys, crashes: DataFrame
    ) -> list[Replacement]:
        matched = self._facts_with_factors(crashes)
        retractions = negate_totals(self._stored_tallies(changed_keys), _AGGREGATE_KEYS)
        deltas = materialize(
            merge_totals(
                retractions, aggregate_factors(matched, "segment_id"), _AGGREGATE_KEYS
            )
        )
        segment_keys = ChangedKeys(self.store, deltas, "segment_id")
        totals = merge_totals(
            segment_keys.rows_in(self.TALLIES), deltas, _AGGREGATE_KEYS
        )
        totals = totals.filter("citing_crashes > 0")
        return [
            changed_keys.replaced_in(self.CRASHES, crash_facts(matched)),
            changed_keys.replaced_in(self.FACTORS, crash_factors(crashes)),
            segment_keys.replaced_in(self.TALLIES, totals),
            segment_keys.replaced_in(
                self.TABLE, build_corridor_rows(totals, self.segments)
            ),
            self._baseline.replaced_by(self._baseline.carried_on(self._scores())),
        ]


def refresh_dangerous_corridors(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply crash updates to the stored corridor report and return it with old and new scores."""
    warehouse = Warehouse(spark, data_dir)
    report = CorridorReport(TableStore(spark, target_dir), warehouse.segments)
    report.start_from(warehouse.table("collisions")).apply(
        warehouse.table("collision_updates")
    )
    return MODELS["rpt_dangerous_corridors"].in_order(report.last_refresh())
