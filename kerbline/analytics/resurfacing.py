"""Crashes before and after resurfacing, inferred from a jump in a segment's pavement rating."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, least, unix_date, when

from kerbline.analytics.pavement import daily_ratings
from kerbline.functions.numbers import global_aggregate
from kerbline.operators.asof import count_in_periods
from kerbline.operators.lineage import materialize_all
from kerbline.plans.warehouse import Warehouse


def detect_resurfacing_events(ratings: DataFrame, min_increase: float = 3) -> DataFrame:
    """Find consecutive daily ratings of a segment that rise by at least ``min_increase``."""
    segment_window = Window.partitionBy("segment_id").orderBy("day")
    return ratings.select(
        "segment_id",
        lag("day").over(segment_window).alias("last_seen_worn"),
        col("day").alias("first_seen_renewed"),
        lag("system_rating").over(segment_window).alias("rating_before"),
        col("system_rating").alias("rating_after"),
    ).filter(col("rating_after") - col("rating_before") >= min_increase)


def count_crashes_around_resurfacing(
    events: DataFrame, matched_crashes: DataFrame, days: int = 365
) -> DataFrame:
    """Count crashes in the ``days`` before and after each resurfacing event's two inspections.

    The interval between the inspections is excluded, since the works may fall anywhere in it.
    ``days_before`` and ``days_after`` give the days in each period covered by the crash data.
    """
    daily_counts = matched_crashes.groupBy(
        "segment_id", unix_date("crash_date").alias("day")
    ).count()
    events, daily_counts = materialize_all(events, daily_counts)
    worn_day = unix_date("last_seen_worn")
    renewed_day = unix_date("first_seen_renewed")
    periods = {
        "crashes_before": (worn_day - days, worn_day - 1),
        "crashes_after": (renewed_day + 1, renewed_day + days),
    }
    event_keys = ["segment_id", "last_seen_worn"]
    events_with_counts = count_in_periods(
        events, event_keys, daily_counts, ["segment_id"], periods
    )
    first_day, last_day = (
        global_aggregate(daily_counts, agg_fn("day")) for agg_fn in (F.min, F.max)
    )

    def count_covered_days(period_start: Column, period_end: Column) -> Column:
        overlap_days = (
            least(period_end, last_day) - greatest(period_start, first_day) + 1
        )
        return when(first_day.isNotNull() & (overlap_days > 0), overlap_days).otherwise(
            0
        )

    return events_with_counts.withColumns(
        {
            f"days_{period}": count_covered_days(*periods[f"crashes_{period}"])
            for period in ("before", "after")
        }
    )


def resurfacing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resurfaced segment's crashes in the year before with those in the year after."""
    warehouse = Warehouse(spark, data_dir)
    ratings = daily_ratings(warehouse.segments, warehouse.table("stg_pavement"))
    return count_crashes_around_resurfacing(
        detect_resurfacing_events(ratings), warehouse.crashes
    )
