"""Audits of the coverage and accuracy of matching crashes to street segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    log2,
    percentile_approx,
    posexplode,
    row_number,
    shiftright,
    try_divide,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from kerbline.functions import geometry
from kerbline.functions.crashes import cites_factor
from kerbline.functions.names import UNKNOWN, borough_key, label
from kerbline.functions.numbers import global_aggregate
from kerbline.models.intermediate import MATCH_RADIUS, match_crashes
from kerbline.models.staging import cast_collisions
from kerbline.operators.lineage import materialize
from kerbline.operators.spatial import (
    DISTANCE,
    PAIR_PARTITION_KEYS,
    join_edges_within,
    line_edges,
)
from kerbline.plans.warehouse import Warehouse


def candidate_segments(
    crashes: DataFrame, segments: DataFrame, radius: float = MATCH_RADIUS
) -> DataFrame:
    """Return crash-segment pairs within ``radius``, with distance and per-crash candidate count."""
    points = crashes.select("collision_id", "lon", "lat")
    edges = line_edges(segments.select("segment_id", "geom"))
    crash_keys = [*PAIR_PARTITION_KEYS, "collision_id"]
    return (
        join_edges_within(points, edges, radius, ["collision_id"])
        .groupBy(*crash_keys, "segment_id")
        .agg(F.min(DISTANCE).alias(DISTANCE))
        .withColumn("candidate_count", count("*").over(Window.partitionBy(*crash_keys)))
        .drop(*PAIR_PARTITION_KEYS)
    )


def crash_segment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all segments within the match radius of each crash, not just the nearest.

    A high ``candidate_count`` with similar distances indicates an ambiguous match.
    """
    warehouse = Warehouse(spark, data_dir)
    return candidate_segments(warehouse.table("stg_collisions"), warehouse.segments)


def count_exclusions_by_year(collisions: DataFrame, segments: DataFrame) -> DataFrame:
    """Count raw crashes and casualties by year (0 if unknown) and first report exclusion reason."""
    outcome = (
        when(isnull("lon") | isnull("lat"), "no_position")
        .when(geometry.is_zero_position("lon", "lat"), "zero_position")
        .when(isnull("segment_id"), "off_network")
        .when(~col("cites_factor"), "no_factor")
        .otherwise("usable")
    )
    year_total = F.sum("crash_count").over(Window.partitionBy("crash_year"))
    crashes = cast_collisions(collisions).withColumn("cites_factor", cites_factor())
    return (
        match_crashes(crashes, segments, keep_unmatched=True)
        .groupBy(
            zeroifnull(year("crash_date")).alias("crash_year"), outcome.alias("outcome")
        )
        .agg(
            count("*").alias("crash_count"),
            F.sum(zeroifnull("persons_injured")).alias("persons_injured"),
            F.sum(zeroifnull("persons_killed")).alias("persons_killed"),
        )
        .withColumn("share_of_year", col("crash_count") / year_total)
    )


def geocoding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all raw crashes per year by whether the reports include them and, if not, why.

    Trends in the reports are unreliable if coverage changes over the same period.
    """
    warehouse = Warehouse(spark, data_dir)
    return count_exclusions_by_year(warehouse.table("collisions"), warehouse.segments)


def count_matches_by_radius(
    crashes: DataFrame,
    segments: DataFrame,
    radii_microdegrees: Sequence[int] = (100, 250, 500, 1000, 2000),
) -> DataFrame:
    """Count the crashes with at least one segment, and with multiple segments, within each radius.

    A single join at the largest radius covers all radii. Multiple segments are in range exactly
    when their min and max ids differ, so neither duplicate edges nor distinct counts are needed.
    """
    locations = crashes.groupBy("lon", "lat").agg(count("*").alias("crashes"))
    edges = (
        line_edges(segments.select("segment_id", "geom"))
        .groupBy(*geometry.EDGE_COLUMNS)
        .agg(F.min("segment_id").alias("lowest"), F.max("segment_id").alias("highest"))
    )

    def has_multiple_segments(radius: int) -> Column:
        """Flag locations with multiple segments within the radius; null if there are none."""
        filter_sql = f"FILTER (WHERE {DISTANCE} <= {radius / 1e6}D)"
        return expr(
            f"min(lowest) {filter_sql} < max(highest) {filter_sql} AS several_{radius}"
        )

    def count_matches(radius: int) -> Column:
        return expr(
            f"""named_struct(
                'radius_microdegrees', {radius},
                'matched_count', nvl(sum(crashes) FILTER (WHERE several_{radius} IS NOT NULL), 0),
                'ambiguous_count', nvl(sum(crashes) FILTER (WHERE several_{radius}), 0))"""
        )

    return (
        join_edges_within(
            locations, edges, max(radii_microdegrees) / 1e6, ["lon", "lat"]
        )
        .groupBy(*PAIR_PARTITION_KEYS, *locations.columns)
        .agg(*map(has_multiple_segments, radii_microdegrees))
        .agg(array(*map(count_matches, radii_microdegrees)).alias("radii"))
        .select(inline("radii"))
        .withColumn(
            "matched_share",
            try_divide("matched_count", global_aggregate(crashes, count("*"))),
        )
    )


def match_radius_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and ambiguously matched crashes for five match radii.

    This shows the trade-off: a larger radius matches more crashes but increases ambiguity.
    """
    warehouse = Warehouse(spark, data_dir)
    return count_matches_by_radius(
        warehouse.table("stg_collisions"), warehouse.segments
    )


def compare_boroughs(matched: DataFrame) -> DataFrame:
    """Count crashes by the matched segment's borough and the reported borough."""
    segment_borough = col("segment_borough")
    reported_borough = col("reported_borough")
    both_known = (segment_borough != UNKNOWN) & (reported_borough != UNKNOWN)
    borough_total = F.sum("crash_count").over(Window.partitionBy(segment_borough))
    return (
        matched.groupBy("borough", "reported_borough")
        .count()
        .groupBy(
            label(col("borough")).alias("segment_borough"),
            label(borough_key(reported_borough)).alias("reported_borough"),
        )
        .agg(F.sum("count").alias("crash_count"))
        .withColumn("share", col("crash_count") / borough_total)
        .withColumn("agrees", when(both_known, segment_borough == reported_borough))
    )


def borough_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the matched segment's borough against the reported borough.

    A mismatch suggests bad coordinates or a data entry error.
    """
    return compare_boroughs(Warehouse(spark, data_dir).crashes)


def distance_percentiles(
    matched: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate match distance percentiles per road class, using a mergeable quantile sketch."""
    estimates = percentile_approx(DISTANCE, [p / 100 for p in percentiles], 10_000)
    return (
        matched.groupBy("roadway_type")
        .agg(count("*").alias("crash_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("place", DISTANCE))
        .withColumn("percentile", get(lit(list(percentiles)), "place"))
        .select("roadway_type", "percentile", "crash_count", DISTANCE)
    )


def approx_match_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the match distance for each road class.

    A 99th percentile close to the match radius means the radius is excluding valid matches.
    """
    return distance_percentiles(Warehouse(spark, data_dir).crashes)


def _select_sample_candidates(
    crashes: DataFrame, stratum_keys: list[str], row_hash: Column, size: int
) -> DataFrame:
    """Return a small superset of each stratum's ``size`` lowest-hash rows, with ``stratum_size``.

    Hashes are counted in buckets that double in width, and the lowest buckets are kept until they
    contain enough rows.
    """
    bucket = floor(log2(shiftright(row_hash, 12) + 2**51 + 1)).alias("band")
    preceding_count = F.sum("tickets").over(
        Window.partitionBy(*stratum_keys).orderBy("band")
    ) - col("tickets")
    cutoffs = (
        crashes.groupBy(*stratum_keys, bucket)
        .agg(count("*").alias("tickets"), F.max(row_hash).alias("highest"))
        .withColumn("cutoff", when(preceding_count < size, col("highest")))
        .groupBy(*stratum_keys)
        .agg(F.sum("tickets").alias("stratum_size"), F.max("cutoff").alias("cutoff"))
    )
    # Safe to broadcast: both stratum columns are decoded from short code lists.
    return crashes.join(broadcast(cutoffs), stratum_keys).filter(
        row_hash <= col("cutoff")
    )


def stratified_sample(matched: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` crashes per borough and road class, weighted to represent the stratum.

    Sampling takes the lowest hashes of id and seed, so it does not depend on row order.
    Only a small set of candidates is sorted, regardless of stratum size.
    """
    stratum_keys = ["borough", "roadway_type"]
    crashes = materialize(
        matched.withColumn("borough", label(col("borough"))).select(
            "collision_id", "segment_id", *stratum_keys
        )
    )
    row_hash = xxhash64(lit(seed), "collision_id")
    stratum_window = Window.partitionBy(*stratum_keys).orderBy(row_hash)
    return (
        _select_sample_candidates(crashes, stratum_keys, row_hash, size)
        .withColumn("draw", row_number().over(stratum_window))
        .filter(col("draw") <= size)
        .withColumn("weight", col("stratum_size") / least("stratum_size", lit(size)))
        .select(*crashes.columns, "stratum_size", "weight")
    )


def match_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 matches per borough and road class for manual review on a map.

    The sample is deterministic, and ``weight`` extrapolates findings to the full population.
    """
    return stratified_sample(Warehouse(spark, data_dir).crashes)
