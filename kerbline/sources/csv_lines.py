"""Parse archived crash files line by line, since any line may be malformed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_csv, isnull, when

from kerbline.functions.crashes import FACTOR_COLUMNS
from kerbline.functions.parsing import empty_to_null, parse_date, parse_integer

LOADED = "loaded"
# CSV fields in file order, using their staging column names.
FIELDS = (
    "collision_id",
    "crash_date",
    "crash_time",
    "lat",
    "lon",
    "borough",
    *FACTOR_COLUMNS,
    "persons_injured",
    "persons_killed",
)
_COORDINATE_FIELDS = ("lat", "lon")
_COUNT_FIELDS = ("persons_injured", "persons_killed")
_HEADER_PREFIX = "COLLISION_ID,"

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_ID_PATTERN = r"\A\d{1,18}\z"
_NUMBER_PATTERN = r"\A-?\d{1,9}(?:\.\d+)?\z"


def record_pattern(fields: int) -> str:
    """Return a regex matching a well-formed CSV record with the given number of fields.

    This is needed because Spark's parser silently repairs malformed records.
    """
    return rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{fields - 1}}}\z"


def _validation_status() -> Column:
    has_bad_number = " OR ".join(
        f"{name} NOT RLIKE r'{_NUMBER_PATTERN}'"
        for name in _COORDINATE_FIELDS + _COUNT_FIELDS
    )
    return (
        when(~col("line_text").rlike(record_pattern(len(FIELDS))), "bad_shape")
        .when(
            isnull("collision_id") | ~col("collision_id").rlike(_ID_PATTERN), "bad_id"
        )
        .when(parse_date("crash_date").isNull(), "bad_date")
        .when(expr(has_bad_number), "bad_number")
        .when(isnull("lat") | isnull("lon"), "no_position")
        .otherwise(LOADED)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed ``FIELDS`` and a ``status``, skipping empty lines and headers.

    The status is ``loaded`` or the first validation error. Fields are null unless it is ``loaded``.
    """
    text = col("line_text")
    schema = ", ".join(f"{name} string" for name in FIELDS)
    raw_fields_df = (
        lines.filter((text != "") & ~text.startswith(_HEADER_PREFIX))
        .withColumn("_fields", from_csv(text, schema, {"escape": '"'}))
        .select(
            *lines.columns,
            *[empty_to_null(f"_fields.{name}").alias(name) for name in FIELDS],
        )
    )
    typed_cols = {
        **{name: col(name) for name in FIELDS},
        "collision_id": col("collision_id").try_cast("long"),
        "crash_date": parse_date("crash_date"),
        **{name: col(name).try_cast("double") for name in _COORDINATE_FIELDS},
        **{name: parse_integer(name, "int") for name in _COUNT_FIELDS},
    }
    is_loaded = col("status") == LOADED
    return raw_fields_df.withColumn("status", _validation_status()).withColumns(
        {name: when(is_loaded, value) for name, value in typed_cols.items()}
    )


def loaded_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed crash records with their source metadata."""
    return parsed_df.filter(col("status") == LOADED).drop("line_text", "status")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source metadata, raw text and rejection ``reason``."""
    rejected_df = parsed_df.filter(col("status") != LOADED)
    return rejected_df.drop(*FIELDS).withColumnRenamed("status", "reason")
