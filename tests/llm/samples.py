"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.definitions import sql_definition

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    at bit block bucket candidates component content copies doc home ids key label node rank rate
    row score shard size slot spans term tile word words
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünïcödé İſ 字字 🙂🙂 e\u0301",
    "nul\0byte",
    "a" * 3000,
]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefgh"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def table(spark, rows, schema, num_partitions=3):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        num_partitions
    )
    return df.select(
        "*",
        *(
            lit("x").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in arrow_schema.names
        ),
    )


def create_documents_df(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir, table_name, definition):
    conn = duckdb.connect()
    conn.sql(
        f"CREATE VIEW {table_name} AS FROM '{Path(data_dir) / table_name}.parquet'"
    )
    return pa.table(conn.sql(sql_definition(definition)))
