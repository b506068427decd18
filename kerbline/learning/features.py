"""Encode categorical features as arrays of ``name=value`` terms for Spark ML to vectorize."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor

from kerbline.functions.parsing import minute_of_day

_HASHED_FEATURES = 4096


def terms(*columns: str) -> Column:
    """Build an array with one term per column, treating null as its own level."""
    terms_sql = ", ".join(
        f"concat_ws('=', '{name}', string({name}))" for name in columns
    )
    return expr(f"array({terms_sql})")


def with_calendar(crashes: DataFrame) -> DataFrame:
    """Add the ``hour``, ``is_weekend`` and ``season`` of each crash, null where unknown."""
    return crashes.withColumns(
        {
            "hour": floor(minute_of_day("crash_time") / 60),
            "is_weekend": expr("weekday(crash_date) >= 5"),
            "season": expr("month(crash_date) % 12 div 3"),
        }
    )


def with_hashed_features(df: DataFrame, terms_col: Column) -> DataFrame:
    """Hash the terms into a ``features`` vector, which needs no fitting pass or vocabulary."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return hashing_tf.transform(df.withColumn("terms", terms_col))
