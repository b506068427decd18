"""Crash-level classifiers, trained on earlier years with later years held out for evaluation."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    log,
    struct,
    substring_index,
    zeroifnull,
)

from kerbline.functions.crashes import (
    FACTOR_COLUMNS,
    cited_factors,
    specified_factor,
    severity_score,
)
from kerbline.functions.numbers import global_aggregate
from kerbline.learning.features import with_hashed_features, terms, with_calendar
from kerbline.operators.dedupe import first_per_key
from kerbline.operators.lineage import materialize
from kerbline.plans.warehouse import Warehouse

# Crashes before this date form the training set.
HOLDOUT_START = date(2024, 1, 1)
# Omit speed limit and lanes: they correlate with road class, so naive Bayes would double-count.
_CONTEXT_FEATURES = ("roadway_type", "is_harmful", "hour", "is_weekend", "season")
# Pseudocount for smoothing toward overall feature frequencies, to avoid overfitting rare factors.
_PRIOR_CRASHES = 10
# Added to upper bounds so that rounding error cannot prune a factor tied for the best score.
_ROUNDING_TOLERANCE = 1e-6


def score_injury_risk(
    matched_crashes: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Score holdout injury risk by logistic regression on road design, time, vehicles and factors.

    Crashes with identical features and label are aggregated into one weighted example, so the cost
    of each iteration scales with distinct combinations rather than with the number of crashes.
    """
    feature_cols = (
        "roadway_type",
        "speed_limit",
        "hour",
        "is_weekend",
        "vehicles",
        "factor_1",
    )
    vehicle_count = expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in FACTOR_COLUMNS)
    )
    crashes = materialize(
        with_calendar(matched_crashes)
        .withColumn("vehicles", vehicle_count)
        .select(
            "collision_id",
            (severity_score() > 0).alias("is_harmful"),
            (col("crash_date") >= holdout_start).alias("is_held_out"),
            cited_factors().alias("factors"),
            *feature_cols,
        )
    )

    def encode_features(df: DataFrame) -> DataFrame:
        return with_hashed_features(df, concat(terms(*feature_cols), "factors"))

    train_df = materialize(
        crashes.filter("NOT is_held_out AND is_harmful IS NOT NULL")
        .groupBy(*feature_cols, "factors", expr("double(is_harmful) AS label"))
        .count()
    )
    holdout_df = crashes.filter("is_held_out")
    if train_df.isEmpty():
        return holdout_df.selectExpr(
            "collision_id", "is_harmful", "0.5D AS probability"
        )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.01, tol=1e-4
    )
    predictions = regression.fit(encode_features(train_df)).transform(
        encode_features(holdout_df)
    )
    probability = vector_to_array(col("probability"))[1]
    return predictions.select(
        "collision_id", "is_harmful", probability.alias("probability")
    )


def injury_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the casualty probability of each crash from 2024 on, training on earlier crashes."""
    return score_injury_risk(Warehouse(spark, data_dir).crashes)


def _compute_score_upper_bounds(counts: DataFrame, marginals: DataFrame) -> DataFrame:
    """Compute an upper bound (``ceiling``) on each factor's score above any context's baseline.

    The bound is the log of the factor's total count plus the log of each feature's maximum lift.
    Maximum lifts are at least 1, so the bound still holds when a value unseen in training is
    skipped. Factors with identical counts always tie, so only the first by name is kept.
    """
    deduped_counts = (
        counts.groupBy("factor")
        .agg(expr("sort_array(collect_list(struct(trait, count))) AS counts"))
        .groupBy("counts")
        .agg(F.min("factor").alias("factor"))
        .selectExpr("factor", "array_max(counts.count) AS total", "inline(counts)")
    )
    lift = (col("count") / col("share") + _PRIOR_CRASHES) / (
        col("total") + _PRIOR_CRASHES
    )
    return (
        deduped_counts.join(marginals, "trait")
        .groupBy("factor", "total", substring_index("trait", "=", 1))
        .agg(F.max(lift).alias("lift"))
        .groupBy("factor", "total")
        .agg((log("total") + F.sum(log("lift")) + _ROUNDING_TOLERANCE).alias("ceiling"))
    )


def _predict_factors(train_df: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return each context's ``predicted_factor``, given counts per ``situation`` and ``factor``.

    Counts stay in DataFrames because factors are free text with unbounded cardinality. A context's
    pruning threshold is the best score among its reported factors, the most frequent factor for
    each of its feature values and the most frequent overall. Every factor whose upper bound meets
    that threshold is then scored, so the result matches an exhaustive search.
    """
    context_terms = terms(*[f"situation.{name}" for name in _CONTEXT_FEATURES])
    # Append an empty term to every crash so that its counts give the per-factor totals.
    term = explode(array_append(context_terms, ""))
    counts = materialize(
        train_df.withColumn("trait", term)
        .groupBy("trait", "factor")
        .agg(F.sum("count").alias("count"))
    )
    term_stats = counts.groupBy("trait").agg(
        F.sum("count").alias("crashes"),
        expr("max(struct(count, factor)).factor AS factor"),
    )
    top_factors = contexts.withColumn("trait", term).join(term_stats, "trait")
    candidates = (
        top_factors.select("situation", "factor")
        .union(train_df.drop("count"))
        .distinct()
    )

    share = col("crashes") / global_aggregate(train_df, F.sum("count"))
    # Safe to broadcast: the five features have about forty distinct values in total.
    marginals = broadcast(materialize(term_stats.select("trait", share.alias("share"))))
    factor_total = F.max("count")
    log_likelihood = F.sum(log("blended")) - count("*") * log(
        factor_total + _PRIOR_CRASHES
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.withColumn("trait", term)
            .join(counts, ["trait", "factor"], "left")
            .join(marginals, "trait")
            .withColumn("blended", zeroifnull("count") + _PRIOR_CRASHES * col("share"))
            .groupBy("situation", "factor")
            .agg(
                F.round(log(factor_total) + log_likelihood, 9).alias("score"),
                F.sum(log("share")).alias("baseline"),
            )
        )

    thresholds = (
        score_pairs(candidates)
        .groupBy("situation")
        .agg(expr("max(score - baseline) AS bar"))
    )
    eligible_pairs = _compute_score_upper_bounds(counts, marginals).join(
        broadcast(thresholds), col("ceiling") >= col("bar")
    )
    predictions = first_per_key(
        score_pairs(eligible_pairs), ["situation"], "score DESC, factor"
    )
    return predictions.selectExpr("situation", "factor AS predicted_factor")


def suggest_factors(
    matched_crashes: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the first contributing factor from road class, time and harm using naive Bayes."""
    crashes = materialize(
        with_calendar(matched_crashes)
        .withColumn("is_harmful", severity_score() > 0)
        .select(
            "collision_id",
            specified_factor(col("factor_1")).alias("reported_factor"),
            (col("crash_date") >= holdout_start).alias("is_held_out"),
            struct(*_CONTEXT_FEATURES).alias("situation"),
        )
    )
    counts = materialize(
        crashes.groupBy("situation", "reported_factor", "is_held_out").count()
    )
    train_df = counts.filter(
        "NOT is_held_out AND reported_factor IS NOT NULL"
    ).selectExpr("situation", "reported_factor AS factor", "count")
    # Safe to broadcast: the low-cardinality features yield at most 5,625 contexts for any input.
    predictions = broadcast(
        _predict_factors(train_df, counts.select("situation").distinct())
    )
    return crashes.join(predictions, "situation", "left").select(
        "collision_id", "reported_factor", "predicted_factor"
    )


def predict_missing_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely first contributing factor for every crash.

    Predictions impute missing factors; crashes with a reported factor measure their accuracy.
    """
    return suggest_factors(Warehouse(spark, data_dir).crashes)
