"""Exactly-once ingestion of crash CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from kerbline.plans.loads import line_outcomes, sort_crash_lines
from kerbline.sources.raw import empty_dataframe
from kerbline.sources.store import TableStore
from kerbline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_file_stream_options,
    run_stream,
)

BATCH_ID_COLUMN = "batch_id"


def read_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    trigger_config: Pace,
    line_sep: str | None = None,
) -> DataFrame:
    """Read files in the landing directory as a stream of ``file_name`` and ``line_text``.

    A large file may also be delivered as part files in a ``file_name=<name>`` directory.
    """
    lines = (
        spark.readStream.schema("line_text string")
        .options(**get_file_stream_options(trigger_config), recursiveFileLookup=True)
        .text(str(landing_dir), lineSep=line_sep)
    )

    def url_decode_sql(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    # The path is a URI and partition values are themselves URL-encoded, so decode them twice.
    partition_expr = f"regexp_extract({url_decode_sql('_metadata.file_path')}, '/file_name=([^/]+)/[^/]+$')"
    file_name_expr = f"coalesce(nullif({url_decode_sql(partition_expr)}, ''), {url_decode_sql('_metadata.file_name')})"
    return lines.selectExpr(f"{file_name_expr} AS file_name", "line_text")


def ingest_csv_files(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str | None = None,
    trigger_config: Pace = AVAILABLE_NOW,
    line_sep: str | None = None,
) -> DataFrame:
    """Load or quarantine each new file's lines; return line and crash counts by file and status.

    Both tables are partitioned by batch ID, so a replayed batch overwrites its own rows.
    Malformed lines may contain unclosed quotes, so quoting cannot determine record boundaries.
    Every line break ends a record unless a custom ``line_sep`` is given.
    """
    store = TableStore(spark, target_dir)
    lines = read_landing_folder(spark, landing_dir, trigger_config, line_sep)
    for table, df in sort_crash_lines(empty_dataframe(spark, lines.schema)).items():
        if not store.has(table):
            store.write(
                table,
                df.withColumn(BATCH_ID_COLUMN, lit(0).cast("long")),
                BATCH_ID_COLUMN,
            )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, df in sort_crash_lines(batch_df).items():
            store.write_partition(table, batch_id, df)

    run_stream(lines, "crash_csv_files", store, load_batch, trigger_config)
    return (
        line_outcomes(store)
        .groupBy("file_name", "status")
        .agg(
            count("*").alias("line_count"),
            count_distinct("collision_id").alias("crash_count"),
        )
    )
