"""Crashes during street works. Permits rarely have geometry, so they are joined by street name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, zeroifnull

from kerbline.functions.names import STREET, street_keys
from kerbline.operators.asof import count_in_periods
from kerbline.operators.lineage import materialize, materialize_all
from kerbline.operators.skew import salted_join
from kerbline.plans.warehouse import Warehouse


def count_crashes_before_and_during_permits(
    permits: DataFrame, matched_crashes: DataFrame, segments: DataFrame
) -> DataFrame:
    """Count crashes on each permit's street in the work period and an equal period before it."""
    keyed_segments = segments.withColumns(street_keys("borough", "full_street_name"))
    street_segments, valid_permits = materialize_all(
        keyed_segments.select("segment_id", *STREET),
        permits.filter("work_end_date >= work_start_date")
        .withColumns(street_keys("boroughname", "onstreetname"))
        .selectExpr(
            "permit_id",
            *STREET,
            "unix_date(work_start_date) AS first_day",
            "datediff(work_end_date, work_start_date) + 1 AS work_days",
        ),
    )
    daily_counts = (
        matched_crashes.groupBy("segment_id", unix_date("crash_date").alias("day"))
        .count()
        .join(street_segments, "segment_id")
        .groupBy(*STREET, "day")
        .agg(F.sum("count").alias("count"))
    )
    first_day = col("first_day")
    work_days = col("work_days")
    periods = {
        "crashes_during": (first_day, first_day + work_days - 1),
        "crashes_before": (first_day - work_days, first_day - 1),
    }
    with_segment_counts = salted_join(
        valid_permits,
        street_segments.groupBy(*STREET).count(),
        STREET,
        ["permit_id"],
        "left",
    )
    return count_in_periods(
        materialize(with_segment_counts), ["permit_id"], daily_counts, STREET, periods
    ).select(
        "permit_id", "work_days", zeroifnull("count").alias("segment_count"), *periods
    )


def crashes_during_street_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a street's crashes while each permit was active and in an equal period before it."""
    warehouse = Warehouse(spark, data_dir)
    return count_crashes_before_and_during_permits(
        warehouse.table("street_permits"), warehouse.crashes, warehouse.segments
    )
