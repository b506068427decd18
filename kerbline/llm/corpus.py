"""Input schema and shared helpers for the text operators.

A document has an integer ``doc_id`` and a ``text`` column. Null text is treated as an empty
string, and all other columns are ignored regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text``, its ``size`` in bytes, and any extra columns.

    The result is intended for Python workers. Both they and the JVM buffer several batches at a
    time, so this also sets a small Arrow batch size on the session unless one is configured.
    """
    if docs_df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs_df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        octet_length(text_or_empty()).alias("size"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Join up to ``max_rows`` labels to their documents as full-row ``doc`` and ``label`` structs.

    Labels are sampled by row hash, so the sample is deterministic. Its size is bounded, so it is
    broadcast to avoid shuffling the text.
    """
    sample_df = (
        labels_df.select(struct("*").alias("label"))
        .orderBy(xxhash64("label"))
        .limit(max_rows)
    )
    return docs_df.select(struct("*").alias("doc")).join(
        broadcast(sample_df), col("doc.doc_id") == col("label.doc_id")
    )
