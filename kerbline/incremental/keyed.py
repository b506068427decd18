"""Upserts on Parquet tables partitioned by ranges (blocks) of an integer key.

IDs are sequential and changes mostly affect recent ones, so a batch touches few blocks and
only those are read and rewritten. Hash partitioning would make every batch touch every partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from kerbline.operators.skew import repartition_for_write
from kerbline.sources.store import Replacement, TableStore

# If the key range exceeds four billion, raise this setting to about a thousandth of the range.
BLOCK_SETTING = "spark.kerbline.keysPerBlock"
DEFAULT_KEYS_PER_BLOCK = 2**20
# Block numbers wrap around so that sparse keys cannot create one partition per key.
MAX_BLOCKS = 4096
_BLOCK_PREFIX = "block_of_"


class _BlockPartitioner:
    """Partitions rows into fixed-size key ranges.

    The block size is encoded in the partition column name, so a job whose block size differs from
    the table's fails instead of reading the wrong partition.
    """

    def __init__(self, store: TableStore, key: str, size: int | None):
        size = size or int(
            store.spark.conf.get(BLOCK_SETTING, str(DEFAULT_KEYS_PER_BLOCK))
        )
        self.column = f"{_BLOCK_PREFIX}{size}"
        self.number = expr(f"int(pmod({key} div {size}, {MAX_BLOCKS}))")
        self._key = key

    def arrange(self, df: DataFrame) -> DataFrame:
        return repartition_for_write(
            df.withColumn(self.column, self.number), self.column, self._key
        )


def write_keyed(
    store: TableStore,
    key: str,
    tables: Mapping[str, DataFrame],
    block_size: int | None = None,
) -> None:
    """Write tables partitioned for upserts by ``key``, a column or an integer SQL expression."""
    partitioner = _BlockPartitioner(store, key, block_size)
    store.write_all(
        {name: partitioner.arrange(df) for name, df in tables.items()},
        partitioner.column,
    )


def read_keyed(store: TableStore, table: str) -> DataFrame:
    """Read a block-partitioned table without its partition column."""
    df = store.read(table)
    return df.selectExpr(
        *[name for name in df.columns if not name.startswith(_BLOCK_PREFIX)]
    )


class ChangedKeys:
    """The keys in a batch, used to read and replace rows in tables partitioned by the same key.

    Pass ``columns`` as the join keys when the partitioning ``key`` does not identify a row.
    """

    def __init__(
        self,
        store: TableStore,
        batch: DataFrame,
        key: str,
        columns: Sequence[str] | None = None,
        block_size: int | None = None,
    ):
        self._store = store
        self._blocks = _BlockPartitioner(store, key, block_size)
        self.keys = batch.select(*(columns or [key]))
        # At most MAX_BLOCKS values are collected to the driver.
        self._touched = batch.agg(collect_set(self._blocks.number)).first()[0]

    def __bool__(self) -> bool:
        return bool(self._touched)

    def _stored(self, table: str, join_type: str) -> DataFrame:
        pruned = self._store.read(table).filter(
            col(self._blocks.column).isin(self._touched)
        )
        return pruned.join(self.keys, self.keys.columns, join_type).selectExpr(
            *pruned.columns
        )

    def rows_in(self, table: str) -> DataFrame:
        """Return the table's current rows for these keys."""
        return self._stored(table, "left_semi").drop(self._blocks.column)

    def replaced_in(self, table: str, df: DataFrame) -> Replacement:
        """Return a replacement that upserts ``df`` and deletes the changed keys absent from it."""
        merged = self._stored(table, "left_anti").unionByName(self._blocks.arrange(df))
        return Replacement(table, self._touched, merged)


def negate_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Negate all non-key columns, to retract previously aggregated rows."""
    return totals.withColumns(
        {name: -col(name) for name in totals.columns if name not in keys}
    )


def merge_totals(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two aggregate DataFrames by summing their non-key columns per key."""
    sum_exprs = [F.sum(name).alias(name) for name in totals.columns if name not in keys]
    return totals.unionByName(deltas).groupBy(*keys).agg(*sum_exprs)
