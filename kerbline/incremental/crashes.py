"""Incremental refresh of the staged crashes and the published crash fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from kerbline.functions.names import label
from kerbline.incremental.baseline import Baseline
from kerbline.incremental.feed_target import FeedTarget, MatchingTarget
from kerbline.incremental.keyed import ChangedKeys, write_keyed
from kerbline.models.marts import crash_facts
from kerbline.operators.lineage import materialize
from kerbline.operators.skew import repartition_for_write
from kerbline.plans.warehouse import Warehouse
from kerbline.sources.store import Replacement, TableStore


class StagedCrashes(FeedTarget):
    """Maintains the staged crashes, recording the ``last_update_id`` applied to each."""

    TABLE = "current_collisions"

    def _create(self, crashes: DataFrame) -> None:
        write_keyed(self.store, "collision_id", {self.TABLE: self._as_stored(crashes)})

    def _replacements(
        self, changed_keys: ChangedKeys, crashes: DataFrame
    ) -> list[Replacement]:
        return [changed_keys.replaced_in(self.TABLE, self._as_stored(crashes))]

    @staticmethod
    def _as_stored(crashes: DataFrame) -> DataFrame:
        return crashes.withColumnRenamed("update_id", "last_update_id")


def merge_collision_updates(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the latest version of each crash report into the staged crash table.

    If ``target_dir`` is empty, the table is first initialized from the crash export.
    """
    warehouse = Warehouse(spark, data_dir)
    target = StagedCrashes(TableStore(spark, target_dir)).start_from(
        warehouse.table("collisions")
    )
    target.apply(warehouse.table("collision_updates"))
    return target.read()


class MonthlyCrashFolders(MatchingTarget):
    """The crash fact table partitioned by ``crash_month``, for consumers that read by month."""

    TABLE = "crashes_by_month"
    MONTH = "crash_month"

    def __init__(self, store: TableStore, segments: DataFrame):
        super().__init__(store, segments)
        self._baseline = Baseline(store, "months_before_refresh")

    def last_refresh(self) -> DataFrame:
        """Return ``rows_before``, ``rows_after`` and ``is_rewritten`` for each month."""
        return (
            self._baseline.report(self._untouched())
            .join(self._row_counts("rows_after"), self.MONTH, "left")
            .select(self.MONTH, "rows_before", "rows_after", "is_rewritten")
            .fillna(0)
        )

    def _row_counts(self, name: str) -> DataFrame:
        return (
            self.store.read(self.TABLE).groupBy(self.MONTH).agg(count("*").alias(name))
        )

    def _untouched(self) -> DataFrame:
        return self._row_counts("rows_before").withColumn("is_rewritten", lit(False))

    def _facts(self, crashes: DataFrame) -> DataFrame:
        month = label(expr("left(string(crash_date), 7)"))
        return crash_facts(self._match(crashes)).withColumn(self.MONTH, month)

    def _by_month(self, facts: DataFrame) -> DataFrame:
        # IDs increase over time, so a small month stays in one file and a large one is split.
        return repartition_for_write(facts, self.MONTH, "collision_id div 16384")

    def _create(self, crashes: DataFrame) -> None:
        self.store.write(self.TABLE, self._by_month(self._facts(crashes)), self.MONTH)

    def _replacements(
        self, changed_keys: ChangedKeys, crashes: DataFrame
    ) -> list[Replacement]:
        existing = self.store.read(self.TABLE)
        incoming = materialize(self._facts(crashes))
        superseded = existing.join(changed_keys.keys, "collision_id", "left_semi")
        affected_months = materialize(
            superseded.unionByName(incoming).select(self.MONTH).distinct()
        )
        partition_values = [row[self.MONTH] for row in affected_months.collect()]
        merged = (
            existing.filter(col(self.MONTH).isin(partition_values))
            .join(changed_keys.keys, "collision_id", "left_anti")
            .unionByName(incoming)
        )
        metrics = (
            self._baseline.carried_on(self._untouched())
            .unionByName(
                affected_months.selectExpr(
                    "*", "0L AS rows_before", "true AS is_rewritten"
                )
            )
            .groupBy(self.MONTH)
            .agg(*(F.max(name).alias(name) for name in ("rows_before", "is_rewritten")))
        )
        return [
            Replacement(self.TABLE, partition_values, self._by_month(merged)),
            self._baseline.replaced_by(metrics),
        ]


def refresh_monthly_crash_folders(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Refresh the monthly crash fact table, rewriting only the partitions affected by updates.

    Returns each month's row counts before and after, and whether consumers need to reload it.
    A run with no new updates repeats the report of the last run that applied any.
    """
    warehouse = Warehouse(spark, data_dir)
    target = MonthlyCrashFolders(TableStore(spark, target_dir), warehouse.segments)
    target.start_from(warehouse.table("collisions")).apply(
        warehouse.table("collision_updates")
    )
    return target.last_refresh()
