"""Helpers for reading file streams and writing each micro-batch to a stored table.

On restart, Spark replays the batch that was in progress. Every batch handler in this package is
idempotent, so each row is processed exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline import files
from kerbline.sources.schemas import SOURCE_SCHEMAS
from kerbline.sources.store import TableStore


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Without an ``interval``, the query processes all available files and exits, which suits a
    scheduled job. With one, such as ``"1 minute"``, it polls for new files until stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_feed(spark: SparkSession, data_dir: str, trigger_config: Pace) -> DataFrame:
    """Read the crash updates in ``collision_updates.parquet`` as a stream."""
    # Use a glob so the path can match either a single file or a landing directory.
    path = files.join(data_dir, "{collision_updates.parquet}")
    reader = spark.readStream.schema(SOURCE_SCHEMAS["collision_updates"])
    return reader.options(**get_file_stream_options(trigger_config)).parquet(path)


def get_file_stream_options(trigger_config: Pace) -> dict[str, int | str]:
    """Return file source options, overriding Spark's default of skipping files over a week old."""
    return {
        "maxFilesPerTrigger": trigger_config.files_per_batch,
        "maxFileAge": "36500d",
    }


def run_stream(
    stream_df: DataFrame,
    name: str,
    store: TableStore,
    batch_handler: Callable[[DataFrame, int], object],
    trigger_config: Pace,
) -> None:
    """Pass each batch's new or changed rows to ``batch_handler``, checkpointing in the store."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with files.short_lived_scratch(store.spark):
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", store.path("_progress", name))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
        .awaitTermination()
    )
