"""Locate and read raw sources from a data directory in any supported format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline import files
from kerbline.sources.csv_exports import read_csv
from kerbline.sources.schemas import SOURCE_SCHEMAS
from kerbline.sources.shapefiles import read_centerline


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a file or directory.

    The centerline may also be a directory of shapefiles named ``street_segments``.
    """
    schema = SOURCE_SCHEMAS[name]
    base_path = files.join(data_dir, name)
    if files.exists(spark, f"{base_path}.parquet"):
        return spark.read.schema(schema).parquet(f"{base_path}.parquet")
    if files.exists(spark, f"{base_path}.csv"):
        return read_csv(spark, f"{base_path}.csv", schema)
    if name == "street_segments" and files.exists(spark, base_path):
        return read_centerline(spark, base_path)
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Spark's optimizer can propagate as an empty relation."""
    columns = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)
