"""Cluster segments by the distribution of contributing factors in their crashes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    desc,
    expr,
    lit,
    posexplode,
    when,
)

from kerbline.functions.crashes import cites_factor
from kerbline.models.reports import aggregate_factors
from kerbline.operators.lineage import materialize
from kerbline.plans.warehouse import Warehouse


def factor_profiles(
    matched_crashes: DataFrame, factors: int = 10, min_crashes: int = 10
) -> DataFrame:
    """Compute each top factor's frequency per segment, among crashes that cite any factor."""
    factor_counts = materialize(aggregate_factors(matched_crashes, "segment_id"))
    top_factors = (
        factor_counts.groupBy("contributing_factor")
        .agg(F.sum("citing_crashes").alias("citations"))
        .orderBy(desc("citations"), "contributing_factor")
        .take(factors)
    )
    count_exprs = [
        F.sum(
            when(col("contributing_factor") == name, col("citing_crashes")).otherwise(0)
        )
        for name, _ in top_factors
    ]
    return (
        factor_counts.groupBy("segment_id")
        .agg(
            F.sum("led_crashes").alias("crash_count"),
            array(*count_exprs).alias("citing"),
        )
        .filter(col("crash_count") >= min_crashes)
        .selectExpr(
            "segment_id",
            "crash_count",
            "transform(citing, n -> n / crash_count) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each profile's k-means ``cluster_number`` and its distance to the centroid."""
    profiles = materialize(profiles).withColumn(
        "features", array_to_vector(col("profile"))
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_number", lit(0))
    else:
        k_means = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3)
        assignments = (
            k_means.setPredictionCol("cluster_number").fit(profiles).transform(profiles)
        )
    # One row per cluster, so this can be broadcast.
    centroids = (
        assignments.select("cluster_number", posexplode("profile"))
        .groupBy("cluster_number", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("cluster_number")
        .agg(expr("sort_array(collect_list(struct(pos, mean))).mean AS centre"))
    )
    sq_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return assignments.join(broadcast(centroids), "cluster_number").selectExpr(
        "segment_id",
        "crash_count",
        "cluster_number",
        f"sqrt(aggregate({sq_diffs}, 0D, (total, square) -> total + square)) AS distance_to_center",
    )


def segment_factor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group segments with enough crashes into five clusters by contributing factor profile.

    Segments in the same cluster are candidates for the same countermeasure.
    """
    crashes_with_factors = Warehouse(spark, data_dir).crashes_where(cites_factor())
    return cluster_profiles(factor_profiles(crashes_with_factors))
