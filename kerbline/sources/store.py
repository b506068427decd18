"""A directory of Parquet tables with recovery from interrupted writes.

Tables are plain Parquet directories that any tool can read. Only one job may write to a store at
a time. New data is written once to a staging directory and moved into place when complete.
Replaced data is backed up under ``_replaced``, except for partitions written by the same run.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline import files
from kerbline.concurrency import side_by_side

# Written after the data as a success marker; a table directory without it is incomplete.
_METADATA_FILE = "_table.json"
_STAGING_DIR = "_staging"
_REPLACED_DIR = "_replaced"
_PENDING_FILE = "_pending.json"


@dataclass(frozen=True)
class Replacement:
    """An overwrite of the given partitions, or of the whole table if ``partitions`` is None.

    A partition may become empty.
    """

    table: str
    partitions: Sequence[int | str] | None
    rows: DataFrame


def _overwrite(df: DataFrame, path: str, partition_by: str | None) -> None:
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by, compression="zstd")


class TableStore:
    """Named tables under a root directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = str(root_dir) if root_dir else files.create_scratch_dir(spark)
        self._written_here: set[str] = set()

    def path(self, *parts: str) -> str:
        """Return a path under the store's root directory."""
        return files.join(self.folder, *parts)

    def has(self, table: str, run_id: str | None = None) -> bool:
        """Return whether the table is fully written, and by ``run_id`` if one is given."""
        metadata = self._description(table)
        return bool(metadata) and run_id in (None, metadata["run_id"])

    def run_of(self, table: str) -> str | None:
        """Return the run ID of the table's last full write, or None if the table is missing."""
        return self._description(table).get("run_id")

    def read(self, table: str) -> DataFrame:
        """Read a fully written table."""
        return self._read_as(self._describe(table), self.path(table))

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        run_id: str | None = None,
    ) -> DataFrame:
        """Write a table and read it back. Any previous version stays until the write completes."""
        self._stage_table(table, df, partition_by, run_id)
        self._move_in(table)
        return self.read(table)

    def write_all(
        self, tables: Mapping[str, DataFrame], partition_by: str | None = None
    ) -> None:
        """Write independent tables concurrently."""
        with side_by_side(self.spark) as submit:
            for table, df in tables.items():
                submit(self.write, table, df, partition_by)

    def write_partition(self, table: str, value: int | str, df: DataFrame) -> None:
        """Add or overwrite one partition. ``df`` must not contain the partition column."""
        _overwrite(
            df,
            self.path(table, f"{self._describe(table)['partition_by']}={value}"),
            None,
        )

    def replace(self, *replacements: Replacement) -> None:
        """Update several tables in a single all-or-nothing commit."""
        with side_by_side(self.spark) as submit:
            for replacement in replacements:
                submit(self.stage, replacement)
        self.commit(*replacements)

    def stage(self, replacement: Replacement, run_id: str | None = None) -> DataFrame:
        """Write new rows to staging and read them back. They may derive from the current table."""
        table = replacement.table
        staging_path = self.path(_STAGING_DIR, replacement.table)
        if replacement.partitions is None:
            metadata = self._stage_table(table, replacement.rows, None, run_id)
        else:
            metadata = self._describe(table)
            _overwrite(replacement.rows, staging_path, metadata["partition_by"])
        return self._read_as(metadata, staging_path)

    def commit(self, *staged: Replacement) -> None:
        """Move staged data into place.

        Writing the pending manifest is the commit point: after that, ``finish_pending`` can roll
        the change forward. The manifest lists each directory and whether it has new rows.
        """
        manifest = {
            rel_path: files.exists(self.spark, self.path(_STAGING_DIR, rel_path))
            for replacement in staged
            for rel_path in self._folders(replacement)
        }
        files.write_text(self.spark, self.path(_PENDING_FILE), json.dumps(manifest))
        self.finish_pending()

    def finish_pending(self) -> None:
        """Complete any interrupted commit. Call this before reading tables to update them."""
        manifest = self._note(_PENDING_FILE)
        if manifest:
            with side_by_side(self.spark) as submit:
                for rel_path, has_rows in manifest.items():
                    submit(self._publish, rel_path, has_rows)
            files.write_text(self.spark, self.path(_PENDING_FILE), "{}")

    def _folders(self, replacement: Replacement) -> list[str]:
        if replacement.partitions is None:
            return [replacement.table]
        column = self._describe(replacement.table)["partition_by"]
        return [
            f"{replacement.table}/{column}={value}" for value in replacement.partitions
        ]

    def _stage_table(
        self, table: str, df: DataFrame, partition_by: str | None, run_id: str | None
    ) -> dict:
        table_exists = self.has(table)
        if not table_exists and files.exists(self.spark, self.path(table)):
            raise FileExistsError(
                f"{self.path(table)} is in the way and is no table of this store"
            )
        _overwrite(df, self.path(_STAGING_DIR, table), partition_by)
        metadata = {
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
            "run_id": run_id or uuid.uuid4().hex,
            "replaces": table_exists,
        }
        metadata_path = self.path(_STAGING_DIR, table, _METADATA_FILE)
        files.write_text(self.spark, metadata_path, json.dumps(metadata))
        return metadata

    def _publish(self, rel_path: str, has_rows: bool) -> None:
        if not has_rows:
            self._make_way(rel_path)
        elif files.exists(self.spark, self.path(_STAGING_DIR, rel_path)):
            self._move_in(rel_path)

    def _move_in(self, rel_path: str) -> None:
        self._make_way(rel_path)
        files.move(self.spark, self.path(_STAGING_DIR, rel_path), self.path(rel_path))
        self._written_here.add(rel_path)

    def _make_way(self, rel_path: str) -> None:
        if not files.exists(self.spark, self.path(rel_path)):
            return
        table, is_partition, _ = rel_path.partition("/")
        if is_partition and not self._written_here.isdisjoint([rel_path, table]):
            files.remove(self.spark, self.path(rel_path))
        else:
            backup_path = self.path(_REPLACED_DIR, uuid.uuid4().hex, rel_path)
            files.move(self.spark, self.path(rel_path), backup_path)

    def _read_as(self, metadata: dict, path: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            path
        )

    def _describe(self, table: str) -> dict:
        metadata = self._description(table)
        if not metadata:
            raise FileNotFoundError(
                f"{self.path(table)} is not a completely written table"
            )
        return metadata

    def _description(self, table: str) -> dict:
        """Return the table's metadata (empty if missing), completing any interrupted swap."""
        metadata = self._note(table, _METADATA_FILE)
        if not metadata and self._note(_STAGING_DIR, table, _METADATA_FILE).get(
            "replaces"
        ):
            self._move_in(table)
            return self._note(table, _METADATA_FILE)
        return metadata

    def _note(self, *parts: str) -> dict:
        """Read a JSON file. Return {} if it is missing or truncated by an interrupted write."""
        try:
            return json.loads(files.read_text(self.spark, self.path(*parts)) or "{}")
        except json.JSONDecodeError:
            return {}
