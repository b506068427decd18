"""Sensitivity of segment severity rankings to the death weight and the year analysed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from kerbline.functions.crashes import DEATH_WEIGHT, is_harmful, severity
from kerbline.operators.lineage import materialize
from kerbline.operators.ordering import top_n_per_group
from kerbline.plans.warehouse import Warehouse

DEFAULT_TOP_N = 100


def rank_segments_by_death_weight(
    matched_crashes: DataFrame,
    weights: Sequence[int] = (1, DEATH_WEIGHT, 20, 100),
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the ``top_n`` segments by severity for each death weight, including ties.

    ``standard_rank`` is the segment's rank under the default weight, or null if outside ``top_n``.
    """
    score_exprs = [
        struct(
            lit(weight).alias("death_weight"), F.sum(severity(weight)).alias("score")
        )
        for weight in weights
    ]
    scored = (
        matched_crashes.groupBy("segment_id")
        .agg(array(*score_exprs).alias("scores"))
        .select("segment_id", inline("scores"))
        .filter("score > 0")
    )
    standard_rank = F.max(when(col("death_weight") == DEATH_WEIGHT, col("score_rank")))
    return top_n_per_group(
        scored, "death_weight", "score", top_n, "score_rank"
    ).withColumn("standard_rank", standard_rank.over(Window.partitionBy("segment_id")))


def severity_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which segments enter or leave the top 100 by severity as the death weight changes."""
    return rank_segments_by_death_weight(Warehouse(spark, data_dir).crashes)


def compare_top_segments_year_over_year(
    harmful_crashes: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Track each year's ``top_n`` segments, including ties, into the next year if it has data.

    The year-over-year drop reflects regression to the mean without any treatment, which could be
    wrongly attributed to a safety program at those sites.
    """
    yearly_scores = materialize(
        harmful_crashes.filter("crash_date IS NOT NULL")
        .groupBy("segment_id", year("crash_date").alias("crash_year"))
        .agg(F.sum(severity()).alias("score"))
    )
    top_segments = top_n_per_group(yearly_scores, "crash_year", "score", top_n, "place")
    join_keys = ["segment_id", "crash_year"]
    shifted_keys = ("segment_id", "crash_year - 1 AS crash_year")
    next_year_scores = yearly_scores.selectExpr(*shifted_keys, "score AS next_score")
    return (
        top_segments.join(next_year_scores, join_keys, "left")
        .join(
            top_segments.selectExpr(*shifted_keys, "place AS next_place"),
            join_keys,
            "left",
        )
        .groupBy("crash_year")
        .agg(
            count("*").alias("listed_count"),
            count("next_place").alias("listed_again_count"),
            F.sum("score").alias("total_severity"),
            zeroifnull(F.sum("next_score")).alias("next_year_severity"),
        )
        .join(next_year_scores.select("crash_year").distinct(), "crash_year")
        .withColumn("retained_share", expr("next_year_severity / total_severity"))
    )


def ranking_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each year's top 100 segments remain in the top 100 the next year."""
    return compare_top_segments_year_over_year(
        Warehouse(spark, data_dir).crashes_where(is_harmful())
    )
