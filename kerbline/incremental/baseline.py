"""Baseline metrics for refresh reports, persisted to survive an interrupted run."""

from pyspark.sql import DataFrame

from kerbline import files
from kerbline.sources.store import Replacement, TableStore


class Baseline:
    """A table of pre-refresh metrics, committed together with the refresh's changes.

    The baseline stays open until the refresh is reported. A retry therefore also reports the
    interrupted run's changes, and a run with no new changes repeats the last report.
    """

    def __init__(self, store: TableStore, table: str):
        self._store, self._table = store, table
        self._receipt = store.path(f"_{table}_reported")

    def is_open(self) -> bool:
        """Return whether a change has been committed but not yet reported."""
        reported_run_id = files.read_text(self._store.spark, self._receipt)
        return self._store.run_of(self._table) not in (None, reported_run_id)

    def carried_on(self, current_metrics: DataFrame) -> DataFrame:
        """Return the stored baseline if it is still unreported, otherwise ``current_metrics``."""
        return self._store.read(self._table) if self.is_open() else current_metrics

    def replaced_by(self, metrics: DataFrame) -> Replacement:
        """Return the replacement that overwrites the baseline table with ``metrics``."""
        return Replacement(self._table, None, metrics)

    def report(self, current_metrics: DataFrame) -> DataFrame:
        """Mark the baseline as reported and return it, or ``current_metrics`` if none exists."""
        if not self._store.has(self._table):
            return current_metrics
        files.write_text(
            self._store.spark, self._receipt, self._store.run_of(self._table)
        )
        return self._store.read(self._table)
