"""Models of expected crash frequency per segment, based on road design and crash history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, floor, log2, struct, var_pop

from kerbline.functions import geometry
from kerbline.functions.crashes import is_harmful
from kerbline.functions.numbers import global_aggregate
from kerbline.learning.features import terms
from kerbline.learning.poisson import fit_poisson
from kerbline.models import marts
from kerbline.operators.lineage import materialize
from kerbline.operators.skew import salted_join
from kerbline.plans.warehouse import Warehouse

ROAD_DESIGN_COLUMNS = (
    "roadway_type",
    "speed_limit",
    "number_of_travel_lanes",
    "bike_lane",
    "one_way",
    "borough",
)


def expected_crashes(segment_harm: DataFrame) -> DataFrame:
    """Fit a Poisson regression of crashes on ``ROAD_DESIGN_COLUMNS``, with length as exposure.

    Total miles and crashes per design are sufficient statistics, so the solver iterates over those
    aggregates. Segments are scanned only for aggregation and scoring.
    """
    segments = materialize(
        segment_harm.select(
            "segment_id",
            "length_miles",
            "crash_count",
            terms(*ROAD_DESIGN_COLUMNS).alias("terms"),
        )
    ).filter("length_miles > 0")
    design_totals = segments.groupBy("terms").agg(
        F.sum("length_miles").alias("exposure"), F.sum("crash_count").alias("events")
    )
    rates = fit_poisson(materialize(design_totals))
    return salted_join(segments, rates, ["terms"], ["segment_id"]).selectExpr(
        "segment_id",
        "length_miles",
        "crash_count",
        "length_miles * rate AS expected_count",
    )


def crash_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's observed crash count and the count expected for its length and design.

    All attributes are fitted jointly, so a large positive residual is not explained by design.
    """
    return expected_crashes(Warehouse(spark, data_dir).segment_harm)


def _with_peer_aggregates(segments: DataFrame, *aggs: Column) -> DataFrame:
    """Add aggregates per ``peers`` group, using a salted join as one group may hold most rows."""
    return salted_join(
        segments, segments.groupBy("peers").agg(*aggs), ["peers"], ["segment_id"]
    )


def shrink_to_peers(
    segment_harm: DataFrame,
    peer_columns: Sequence[str] = ("roadway_type", "speed_limit"),
) -> DataFrame:
    """Shrink harmful counts toward the peer mean by the share of variance due to Poisson noise."""
    segments = materialize(
        segment_harm.filter("geom IS NOT NULL").select(
            "segment_id", "harmful_count", struct(*peer_columns).alias("peers")
        )
    )
    aggs = avg("harmful_count").alias("peer_mean"), var_pop("harmful_count").alias(
        "spread"
    )
    return (
        _with_peer_aggregates(segments, *aggs)
        .selectExpr(
            "segment_id",
            "harmful_count",
            "peer_mean",
            "if(spread > peer_mean, peer_mean / spread, 1) AS prior_weight",
            "prior_weight * peer_mean + (1 - prior_weight) * harmful_count AS smoothed_count",
        )
        .orderBy(desc("smoothed_count"), "segment_id")
    )


def empirical_bayes_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by harmful crash count after empirical Bayes shrinkage."""
    warehouse = Warehouse(spark, data_dir)
    harmful_crashes = warehouse.crashes_where(is_harmful())
    return shrink_to_peers(marts.segment_harm(warehouse.segments, harmful_crashes))


def forecast_year(
    matched_crashes: DataFrame,
    segments: DataFrame,
    year: int,
    yearly_decay: float = 0.9,
) -> DataFrame:
    """Return each segment's observed counts and its ``forecast`` based on earlier years only.

    ``record`` is the segment's historical crash count with exponential decay by year. It is shrunk
    toward the mean for segments of similar design and length, using the posterior mean under an
    exponential prior. The results are then scaled to the previous year's network total.
    """
    crash_history = (
        matched_crashes.selectExpr("segment_id", f"{year} - year(crash_date) AS age")
        .groupBy("segment_id")
        .agg(
            expr("count_if(age = 1) AS last_year"),
            expr("count_if(age = 0) AS outcome"),
            expr(
                f"sum(pow({yearly_decay}D, age - 1)) FILTER (WHERE age > 0) AS record"
            ),
        )
    )
    length_class = floor(log2(geometry.length_miles("geom")))
    peers = struct(
        "roadway_type", "number_of_travel_lanes", length_class.alias("length_class")
    )
    segment_history = materialize(
        segments.select("segment_id", peers.alias("peers"))
        .join(crash_history, "segment_id", "left")
        .fillna(0)
    )
    # Add a pseudocount of 0.5 to the totals so that no segment gets a zero forecast.
    prior = expr("(sum(record) + 0.5) / count(*) AS prior")
    posteriors = materialize(
        _with_peer_aggregates(segment_history, prior).selectExpr(
            "segment_id",
            "last_year",
            "outcome",
            "prior * (record + 1) / (prior + 1) AS posterior",
        )
    )
    scale = global_aggregate(
        posteriors, expr("(sum(last_year) + 0.5) / sum(posterior)")
    )
    return posteriors.select(
        "segment_id",
        col("last_year").alias(f"crashes_{year - 1}"),
        col("outcome").alias(f"crashes_{year}"),
        (col("posterior") * scale).alias("forecast"),
    )


def forecast_segment_crashes(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast each segment's crashes in ``year`` from earlier years, alongside observed counts."""
    warehouse = Warehouse(spark, data_dir)
    return forecast_year(warehouse.crashes, warehouse.segments, year)
