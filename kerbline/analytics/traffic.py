"""Traffic volumes and exposure-adjusted crash rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, hour

from kerbline.functions import geometry
from kerbline.functions.crashes import harm_totals
from kerbline.functions.numbers import global_aggregate
from kerbline.operators.lineage import materialize
from kerbline.plans.warehouse import Warehouse


def daily_volumes(counts: DataFrame) -> DataFrame:
    """Compute average daily traffic per segment, using only directions that cover all 24 hours.

    Hourly readings uploaded more than once are deduplicated, keeping the highest volume.
    """
    reading_keys = ["physicalid", "direction", "counted_at"]
    return (
        counts.dropna(subset=reading_keys)
        .filter("volume >= 0")
        .groupBy(*reading_keys)
        .agg(F.max("volume").alias("volume"))
        .groupBy("physicalid", "direction", hour("counted_at"))
        .agg(avg("volume").alias("volume"), count("*").alias("readings"))
        # At most 24 rows per direction remain, and the next two aggregations share one shuffle.
        .repartition("physicalid")
        .groupBy("physicalid", "direction")
        .agg(
            F.sum("volume").alias("volume"),
            F.sum("readings").alias("readings"),
            count("*").alias("hours"),
        )
        .filter("hours = 24")
        .groupBy(col("physicalid").alias("segment_id"))
        .agg(
            F.sum("volume").alias("daily_volume"),
            count("*").alias("direction_count"),
            F.sum("readings").alias("reading_count"),
        )
    )


def segment_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily traffic for segments with counts covering all 24 hours."""
    return daily_volumes(Warehouse(spark, data_dir).table("traffic_counts"))


def exposure(crashes: DataFrame, segments: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return segments with traffic, adding ``miles``, dated crash totals and ``million_vehicles``."""
    totals = materialize(
        crashes.filter("crash_date IS NOT NULL")
        .groupBy("segment_id")
        .agg(
            *harm_totals(),
            F.min("crash_date").alias("first"),
            F.max("crash_date").alias("last")
        )
    )
    period_days = global_aggregate(totals, datediff(F.max("last"), F.min("first")) + 1)
    return (
        segments.join(volumes.filter("daily_volume > 0"), "segment_id")
        .withColumns({"days": period_days, "miles": geometry.length_miles("geom")})
        .filter("days IS NOT NULL")
        .join(totals, "segment_id", "left")
        .fillna(0, ["crash_count", "total_severity"])
        .withColumn("million_vehicles", expr("daily_volume * days / 1000000"))
    )


def rates_per_vehicle(
    crashes: DataFrame, segments: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Normalize each segment's dated crash totals by its traffic over the whole crash period."""
    return exposure(crashes, segments, volumes).selectExpr(
        "segment_id",
        "million_vehicles",
        "crash_count",
        "total_severity",
        "crash_count / million_vehicles AS crashes_per_million_vehicles",
        "total_severity / million_vehicles AS severity_per_million_vehicles",
        "try_divide(crashes_per_million_vehicles, miles) AS crashes_per_million_vehicle_miles",
    )


def exposure_crash_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crash rates per million vehicles for each segment with traffic counts.

    A high-volume road can have many crashes without a higher risk per vehicle.
    """
    warehouse = Warehouse(spark, data_dir)
    volumes = daily_volumes(warehouse.table("traffic_counts"))
    return rates_per_vehicle(warehouse.crashes, warehouse.segments, volumes)
