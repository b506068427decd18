"""Density-based clustering of harmful crashes, independent of segment boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbline.functions.crashes import harm_totals, is_harmful
from kerbline.functions.geometry import ROUNDING_TOLERANCE
from kerbline.operators.clustering import cluster_by_density
from kerbline.plans.warehouse import Warehouse


def find_hotspots(
    crashes: DataFrame, radius: float = 0.0003, min_crashes: int = 10
) -> DataFrame:
    """Return each DBSCAN cluster's size, severity and centroid, keyed by its lowest core crash id.

    Crashes with identical coordinates are aggregated into a single weighted point.
    """
    weighted_points = crashes.groupBy("lon", "lat").agg(
        F.min("collision_id").alias("collision_id"), *harm_totals()
    )

    def weighted_mean(axis: str) -> Column:
        return expr(f"sum({axis} * crash_count) / sum(crash_count) AS center_{axis}")

    return (
        cluster_by_density(
            weighted_points,
            radius + ROUNDING_TOLERANCE,
            min_crashes,
            "collision_id",
            "crash_count",
        )
        .groupBy("cluster_id")
        .agg(
            expr("sum(crash_count) FILTER (WHERE is_core) AS core_count"),
            F.sum("crash_count").alias("crash_count"),
            F.sum("total_severity").alias("total_severity"),
            weighted_mean("lon"),
            weighted_mean("lat"),
        )
    )


def crash_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster harmful crashes by density into hotspots of arbitrary shape."""
    return find_hotspots(Warehouse(spark, data_dir).crashes_where(is_harmful()))
