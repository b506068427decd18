"""Inspect a DataFrame's inputs and materialize results so that they survive executor loss."""

import math
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kerbline import files
from kerbline.concurrency import side_by_side

# Spark reports Long.MaxValue as the size of an input that it cannot measure.
_UNKNOWN_BYTES = 2**63 - 1
_scratch_by_df: WeakKeyDictionary[DataFrame, files.ScratchDirectory] = (
    WeakKeyDictionary()
)


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files. An unknown size counts as ``_UNKNOWN_BYTES``."""
    inputs = rows._jdf.logicalPlan().collectLeaves()
    return sum(inputs.apply(i).stats().sizeInBytes() for i in range(inputs.size()))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tasks_for(spark: SparkSession, size: int, bytes_per_task: int) -> int | None:
    """Return the number of tasks needed for ``size`` input bytes at ``bytes_per_task`` each.

    Return None if the size is unknown, or if Spark's defaults already give at least as many tasks.
    """
    num_tasks = math.ceil(size / bytes_per_task)
    default_tasks = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    return num_tasks if size < _UNKNOWN_BYTES and num_tasks > default_tasks else None


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write the rows to the cluster's shared checkpoint directory and read them back.

    Use it where a result feeds several branches or a loop. Parquet is used rather than
    ``checkpoint()`` because it allows downstream column pruning, and because Spark then plans joins
    from the actual size instead of an estimate that compounds with every iteration.
    """
    return _write_and_read(rows, files.ScratchDirectory(rows.sparkSession), compression)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    with side_by_side(spark) as submit:
        futures = [
            submit(_write_and_read, df, files.ScratchDirectory(spark)) for df in dfs
        ]
    return [future.result() for future in futures]


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize a large DataFrame bucketed by ``key``, so that joins on it avoid a shuffle.

    Bucketing requires a catalog table. It is dropped immediately; the result still reads its files.
    """
    spark = rows.sparkSession
    scratch = files.ScratchDirectory(spark)
    table_name = f"kerbline_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    rows.write.bucketBy(min(shuffle_partitions(spark), max_buckets), key).saveAsTable(
        table_name,
        format="parquet",
        path=files.join(scratch.path, "rows"),
        compression="zstd",
    )
    materialized_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    _scratch_by_df[materialized_df] = scratch
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files, if any, of DataFrames that will not be read again."""
    for df in dfs:
        if scratch := _scratch_by_df.pop(df, None):
            scratch.remove()


def materialize_and_release(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result, then release the one it was derived from."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def _write_and_read(
    rows: DataFrame, scratch: files.ScratchDirectory, compression: str = "snappy"
) -> DataFrame:
    path = files.join(scratch.path, "rows")
    rows.write.parquet(path, compression=compression)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _scratch_by_df[materialized_df] = scratch
    return materialized_df
