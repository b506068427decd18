"""Temporal analysis: monthly and yearly trends, weekly profiles and secondary crashes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    max_by,
    struct,
    try_divide,
    when,
    year,
)

from kerbline.functions.crashes import harm_totals
from kerbline.functions.names import label
from kerbline.functions.numbers import global_aggregate
from kerbline.functions.parsing import minute_of_day
from kerbline.operators.lineage import materialize
from kerbline.operators.ordering import with_previous
from kerbline.plans.warehouse import Warehouse


def _filter_dated_crashes(crashes: DataFrame) -> DataFrame:
    return crashes.filter("crash_date IS NOT NULL")


def _filter_timed_crashes(crashes: DataFrame) -> DataFrame:
    """Keep crashes with a date and a parseable time, adding the ``minute`` of the day."""
    return (
        _filter_dated_crashes(crashes)
        .withColumn("minute", minute_of_day("crash_time"))
        .dropna(subset="minute")
    )


def _with_period_bounds(
    df: DataFrame, periods: DataFrame, period_column: str
) -> DataFrame:
    """Add the ``first`` and ``last`` period with a crash across the whole dataset."""
    bounds = global_aggregate(
        periods,
        struct(F.min(period_column).alias("first"), F.max(period_column).alias("last")),
    )
    return df.withColumn("span", bounds).select(*df.columns, "span.*")


def monthly_trend(crashes: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per borough, with a 12-month rolling sum and lag."""
    month_index = expr("year(crash_date) * 12 + month(crash_date) - 1 AS month")
    totals = materialize(
        _filter_dated_crashes(crashes)
        .groupBy(label(col("borough")).alias("borough"), month_index)
        .agg(*harm_totals())
    )
    calendar = _with_period_bounds(
        totals.select("borough").distinct(), totals, "month"
    ).selectExpr("borough", "first", "explode(sequence(first, last)) AS month")
    borough_window = Window.partitionBy("borough").orderBy("month")
    rolling_severity = F.sum("total_severity").over(borough_window.rowsBetween(-11, 0))
    return (
        calendar.join(totals, ["borough", "month"], "left")
        .fillna(0, ["crash_count", "total_severity"])
        .select(
            "borough",
            expr("make_date(month div 12, pmod(month, 12) + 1, 1) AS month_start"),
            "crash_count",
            "total_severity",
            when(expr("month - first >= 11"), rolling_severity).alias(
                "severity_12_months"
            ),
            lag("crash_count", 12).over(borough_window).alias("crashes_year_before"),
        )
    )


def monthly_borough_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly time series of crash counts and severity for each borough.

    The 12-month rolling sum and prior-year count help separate the trend from seasonality.
    """
    return monthly_trend(Warehouse(spark, data_dir).crashes)


def weekly_profile(crashes: DataFrame) -> DataFrame:
    """Aggregate crashes by road class, day of week (1 is Monday) and hour."""
    class_total = F.sum("crash_count").over(Window.partitionBy("roadway_type"))
    return (
        _filter_timed_crashes(crashes)
        .groupBy(
            "roadway_type",
            expr("weekday(crash_date) + 1 AS day_of_week"),
            expr("int(minute div 60) AS hour_of_day"),
        )
        .agg(*harm_totals())
        .withColumn("share_of_class", col("crash_count") / class_total)
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each road class's crashes by hour of the week, to help schedule enforcement."""
    return weekly_profile(Warehouse(spark, data_dir).crashes)


def yearly_trends(crashes: DataFrame) -> DataFrame:
    """Compute the least-squares slope, peak and latest value of each segment's yearly crash count.

    Years are mean-centred, so a year without crashes adds nothing to the slope and needs no row.
    """
    yearly_counts = materialize(
        _filter_dated_crashes(crashes)
        .groupBy("segment_id", year("crash_date").alias("year"))
        .agg(count("*").alias("crashes"))
    )
    num_years = expr("double(last - first + 1)")
    slope_numerator = expr("sum(crashes * (2 * year - first - last)) / 2")
    return (
        _with_period_bounds(yearly_counts, yearly_counts, "year")
        .groupBy("segment_id", "first", "last")
        .agg(
            F.sum("crashes").alias("crash_count"),
            try_divide(
                slope_numerator, num_years * (num_years * num_years - 1) / 12
            ).alias("yearly_slope"),
            max_by("year", struct("crashes", "year")).alias("peak_year"),
            F.max("crashes").alias("peak_count"),
            expr("sum(if(year = last, crashes, 0)) AS latest_count"),
        )
        .drop("first", "last")
    )


def segment_crash_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each segment's yearly crash counts to identify worsening segments."""
    return yearly_trends(Warehouse(spark, data_dir).crashes)


def find_secondary_crashes(crashes: DataFrame, within_minutes: int = 60) -> DataFrame:
    """Return crashes at most ``within_minutes`` after the previous crash on the same segment."""
    crash_times = materialize(
        _filter_timed_crashes(crashes).selectExpr(
            "segment_id",
            "unix_date(crash_date) * 1440L + minute AS moment",
            "collision_id",
        )
    )
    gap_minutes = col("moment") - col("previous_moment")
    return (
        with_previous(crash_times, ["segment_id", "moment", "collision_id"])
        .filter(
            (col("segment_id") == col("previous_segment_id"))
            & (gap_minutes <= within_minutes)
        )
        .select(
            "collision_id",
            "segment_id",
            "previous_collision_id",
            gap_minutes.cast("int").alias("gap_minutes"),
        )
    )


def secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List crashes that occurred within an hour of the previous crash on the same segment.

    Many are caused by congestion from the first crash, so they measure how fast scenes are cleared.
    """
    return find_secondary_crashes(Warehouse(spark, data_dir).crashes)
