"""Read and write CSV files with headers in the city's export format."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_csv,
    lit,
    lower,
    raise_error,
    rint,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from kerbline.operators.lineage import materialize
from kerbline.sources.csv_lines import record_pattern

# RFC 4180: quotes are escaped by doubling and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Columns that older crash exports don't have.
_OPTIONAL_COLUMNS = {"on_street_name", "cross_street_name"}
_SPLIT_KEYS = ("file", "split")
# Gzip is not splittable, so cap the rows per compressed file to allow parallel reads.
ROWS_PER_COMPRESSED_FILE = 50_000


def _normalize_column_name(header: str) -> str:
    return re.sub(r"\W+", "_", header.strip()).lower()


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its count of ``quotes``, source ``file`` and input ``split``."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
        """octet_length(value) - octet_length(replace(value, '"')) AS quotes""",
    )


def _strip_carriage_return(text: str) -> Column:
    return expr(
        rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"
    )


def _find_irregular_files(lines: DataFrame, fields: int) -> list[str]:
    """Return files with lines that are not complete records, collecting at most one row each."""
    line = _strip_carriage_return("line")
    # Spark's CSV reader would also treat an embedded carriage return as a line terminator.
    is_complete = line.rlike(record_pattern(fields)) & ~line.contains("\r")
    quote_counts = dict(
        lines.filter(~is_complete & (line != ""))
        .groupBy("file")
        .sum("quotes")
        .collect()
    )
    if unbalanced_files := [file for file in quote_counts if quote_counts[file] % 2]:
        raise ValueError(
            f"{min(unbalanced_files)} holds a malformed record with an unclosed quote"
        )
    return list(quote_counts)


def _with_quote_counts(lines: DataFrame) -> DataFrame:
    """Add each line's ``position`` in its partition and the running quote count ``before`` it.

    ``after_even`` and ``after_odd`` are the most recent positions where that count was even or odd.
    A window function would shuffle and sort all the text just to restore the original read order.
    """
    output_cols = [*lines.columns, "position", "before", "after_even", "after_odd"]

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lines_seen, quotes_seen, last_by_parity = 0, 0, [-1, -1]
        for batch in filter(len, batches):
            quote_counts = batch["quotes"].to_numpy().astype(np.int64)
            positions = lines_seen + np.arange(len(batch), dtype=np.int64)
            quotes_before = quotes_seen + quote_counts.cumsum() - quote_counts
            parity_positions = [
                np.maximum.accumulate(
                    np.where(
                        quotes_before % 2 == parity, positions, last_by_parity[parity]
                    )
                )
                for parity in (0, 1)
            ]
            yield pa.record_batch(
                [*batch.columns, positions, quotes_before, *parity_positions],
                names=output_cols,
            )
            lines_seen = lines_seen + len(batch)
            quotes_seen = quotes_seen + quote_counts.sum()
            last_by_parity = [values[-1] for values in parity_positions]

    added_fields = [
        StructField(name, LongType()) for name in output_cols[len(lines.columns) :]
    ]
    return lines.mapInArrow(
        add_running_counts, StructType([*lines.schema, *added_fields])
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble each CSV ``record`` from its lines, shuffling only multiline records.

    A line is a continuation if an odd number of quotes precedes it in its file. Lines are grouped
    by the position of their record's first line, which is carried across input splits by a summary
    table. The summary has one row per split and is broadcast.
    """
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lines = materialize(_with_quote_counts(lines), "zstd")
    record_start = expr("if(starts_on_odd, after_odd, after_even)")
    start_in_split = when(
        record_start >= col("first_line"),
        struct("split", record_start.alias("position")),
    )
    quote_offset = zeroifnull(F.sum("quotes").over(preceding_splits)) + col("before")
    split_summary = (
        lines.groupBy(*_SPLIT_KEYS)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.min("position").alias("first_line"),
            F.min("before").alias("before"),
            *(F.max(name).alias(name) for name in ("after_even", "after_odd")),
        )
        .withColumn("starts_on_odd", quote_offset % 2 == 1)
        .withColumn("earlier_start", F.max(start_in_split).over(preceding_splits))
        .select(*_SPLIT_KEYS, "first_line", "starts_on_odd", "earlier_start")
    )
    annotated_lines = lines.join(
        broadcast(split_summary), list(_SPLIT_KEYS)
    ).withColumn("is_header", expr("split = 0 AND position = first_line"))
    is_complete = (record_start == col("position")) & (col("quotes") % 2 == 0)
    sorted_lines = sort_array(collect_list(struct("split", "position", "line")))
    multiline_records = (
        annotated_lines.filter(~is_complete)
        .groupBy("file", coalesce(start_in_split, "earlier_start"))
        .agg(
            array_join(sorted_lines["line"], "\n").alias("line"),
            F.max("is_header").alias("is_header"),
        )
    )
    record_cols = ("file", "is_header", _strip_carriage_return("line").alias("record"))
    single_line_records = annotated_lines.filter(is_complete).select(*record_cols)
    return single_line_records.union(multiline_records.select(*record_cols)).filter(
        "record <> ''"
    )


def _read_irregular(lines: DataFrame, file_schema: StructType) -> DataFrame:
    def raise_parse_error(reason: str) -> Column:
        return raise_error(
            expr(f"concat(file, ' holds {reason}: ', left(record, 200))")
        )

    def to_lowercase_string(values: Column) -> Column:
        return lower(values.cast("string"))

    fields = from_csv("record", file_schema.toDDL(), _CSV_OPTIONS)
    is_data_row = (
        when(
            ~col("record").rlike(record_pattern(len(file_schema))),
            raise_parse_error("a malformed record"),
        )
        .when(~col("is_header"), True)
        .when(
            to_lowercase_string(fields)
            == to_lowercase_string(struct(*map(lit, file_schema.names))),
            False,
        )
        .otherwise(raise_parse_error("another header"))
    )
    # Validate in a projection: Spark would push a filter down to lines that are partial records.
    parsed_df = _assemble_records(lines).select(
        "is_header", when(is_data_row, fields).alias("row")
    )
    return materialize(parsed_df, "zstd").filter("NOT is_header").select("row.*")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns by normalized header, e.g. ``CRASH DATE`` as ``crash_date``.

    Extra columns and any column order are allowed, but all files must share the same header. Counts
    such as ``1.0`` are rounded half to even, and unparseable numbers become null. Quoted fields may
    contain line breaks; an initial scan detects the affected files. All files except gzip are
    splittable. A record with malformed quoting or the wrong number of fields raises an error.
    """
    reader = spark.read.options(**_CSV_OPTIONS, header=True)
    headers = {
        _normalize_column_name(header): header for header in reader.csv(path).columns
    }
    missing_cols = set(schema.names) - set(headers) - _OPTIONAL_COLUMNS
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {sorted(missing_cols)}")

    def cast_field(field: StructField) -> Column:
        raw_value = col(field.name) if field.name in headers else lit(None)
        value = (
            rint(raw_value.try_cast("double"))
            if field.dataType == IntegerType()
            else raw_value
        )
        return value.try_cast(field.dataType).alias(field.name)

    file_schema = StructType(
        [StructField(header, StringType()) for header in headers.values()]
    )
    df = reader.csv(path, file_schema, enforceSchema=False)
    lines = _lines(spark, path)
    if irregular_files := _find_irregular_files(lines, len(file_schema)):
        regular_df = df.filter(~col("_metadata.file_path").isin(irregular_files))
        df = regular_df.union(
            _read_irregular(
                lines.filter(col("file").isin(irregular_files)), file_schema
            )
        )
    return df.toDF(*headers).select(*map(cast_field, schema.fields))


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a DataFrame to a new directory of CSV files with headers such as ``CRASH DATE``."""
    headers = [
        name.upper() if name.endswith("_id") else name.upper().replace("_", " ")
        for name in df.columns
    ]
    writer = df.toDF(*headers).write.options(**_CSV_OPTIONS, header=True, quoteAll=True)
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=ROWS_PER_COMPRESSED_FILE
        )
    writer.csv(path)
