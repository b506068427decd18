"""Read street centerline shapefiles: decode chunks in parallel, then cast and build WKT in Spark."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, lit, shiftleft, size, try_element_at
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, LongType, StringType, StructType

from kerbline.functions import geometry
from kerbline.functions.parsing import empty_to_null, parse_integer
from kerbline.operators.lineage import materialize
from kerbline.operators.ordering import with_running_totals
from kerbline.operators.skew import salted_join
from kerbline.sources.schemas import CENTERLINE_ATTRIBUTES, SOURCE_SCHEMAS
from kerbline.sources.shapefile_records import expand_rows, part_features, sheet_parts

ATTRIBUTES = {"physicalid": LongType(), **CENTERLINE_ATTRIBUTES}
# Split shapefiles into chunks of this size so that one city-wide file is spread across many tasks.
RECORDS_PER_PART = 2_000

_PARTS_SCHEMA = "first_number int, shapes binary, header binary, records binary"
_RECORDS_SCHEMA = f"""
    record_number int,
    fields struct<{", ".join(f"{name}: string" for name in ATTRIBUTES)}>,
    pieces array<array<struct<lon: double, lat: double>>>
"""


def _parse_attribute(name: str, dtype: DataType) -> Column:
    text = f"trim(fields.{name})"
    value = (
        empty_to_null(text)
        if dtype == StringType()
        else parse_integer(text, dtype.simpleString())
    )
    return value.alias(name)


def _expand_in_arrow(
    df: DataFrame, expand: Callable, columns_ddl: str, batch_rows: int
) -> DataFrame:
    schema = StructType.fromDDL(
        f"file_id long, file_name string, problem string, {columns_ddl}"
    )
    options = {
        "expand": expand,
        "schema": to_arrow_schema(schema),
        "batch_rows": batch_rows,
    }
    return df.mapInArrow(partial(expand_rows, **options), schema)


def decode_shapefiles(shapefiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the features of valid shapefiles, and the unreadable files with their ``problem``.

    The input needs ``file_id``, ``file_name``, ``shp_bytes`` and ``dbf_bytes``. Any error rejects
    the entire shapefile, since shapes and attributes may be misaligned in a truncated file.
    """
    shapefiles = shapefiles.select("file_id", "file_name", "shp_bytes", "dbf_bytes")
    chunks = _expand_in_arrow(
        shapefiles,
        partial(sheet_parts, most_records=RECORDS_PER_PART),
        _PARTS_SCHEMA,
        50,
    )
    repartitioned = chunks.repartition("file_id", "first_number")
    records = materialize(
        _expand_in_arrow(repartitioned, part_features, _RECORDS_SCHEMA, 10_000)
    )
    errors = records.where("problem IS NOT NULL").select(
        "file_id", "file_name", "problem"
    )
    vertices = flatten("pieces")
    start, end = (try_element_at(vertices, lit(index)) for index in (1, -1))
    features = salted_join(
        records, errors, ["file_id"], ["record_number"], "anti"
    ).select(
        "file_id",
        "record_number",
        *[_parse_attribute(name, dtype) for name, dtype in ATTRIBUTES.items()],
        size("pieces").alias("piece_count"),
        size(vertices).alias("vertex_count"),
        start["lon"].alias("start_lon"),
        start["lat"].alias("start_lat"),
        end["lon"].alias("end_lon"),
        end["lat"].alias("end_lat"),
        geometry.line_text("pieces").alias("geom"),
    )
    return features, errors


def read_shapefiles(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively load and pair ``.shp`` and ``.dbf`` files, assigning IDs in path order."""

    def read_binary_files(extension: str) -> DataFrame:
        files_df = spark.read.load(
            directory,
            "binaryFile",
            pathGlobFilter=f"*.{extension}",
            recursiveFileLookup=True,
        )
        stem = "left(path, length(path) - 4)"
        return files_df.selectExpr(
            f"{stem} AS file_name", f"content AS {extension}_bytes"
        )

    shapefiles = read_binary_files("shp").join(
        read_binary_files("dbf"), "file_name", "full"
    )
    file_ids = with_running_totals(
        shapefiles.select("file_name"), ["file_name"], {"file_id": lit(1)}
    )
    return shapefiles.join(file_ids, "file_name")


def read_centerline(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of shapefiles as the raw ``street_segments`` source.

    Any unreadable shapefile raises ``ValueError``, since missing segments would cause crashes to be
    matched to the wrong streets.
    """
    features, errors = decode_shapefiles(read_shapefiles(spark, directory))
    if first_error := errors.first():
        raise ValueError(f"{first_error.file_name}: {first_error.problem}")
    fid = shiftleft("file_id", 32) + col("record_number")
    return features.withColumn("fid", fid).select(
        *SOURCE_SCHEMAS["street_segments"].names
    )
