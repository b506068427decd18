"""Poisson regression on categorical features of arbitrary cardinality.

Iterative proportional fitting (IPF) rescales each level's groups until expected events match
observed events. It needs no matrix, but converges slowly when levels are nearly collinear, such as
those of a single hotspot. The levels with the most events are therefore fitted jointly by Newton's
method with a line search, alternating with IPF. The common fixed point of the two methods is the
maximum likelihood estimate.
"""

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    exp,
    expr,
    format_string,
    from_json,
    lit,
    size,
    transform,
    when,
)

from kerbline.operators.lineage import materialize, materialize_and_release
from kerbline.operators.skew import salted_join

# Number of top terms fitted jointly by Newton's method. Affects speed, not the result.
JOINT_TERMS = 128
# Absolute and relative convergence tolerances for each term's expected vs. observed events.
_TOLERANCE_EVENTS, _TOLERANCE_SHARE = 0.02, 1e-6
_LIGHT_TOLERANCE_EVENTS = 0.1
_LIGHT_TOLERANCE_SHARE = 0.002
_MAX_STEP_SIZE = 4.0
_MAX_ITERATIONS = 500


def _multiplier(effects: Mapping[str, float]) -> Column:
    """Return the row's rate multiplier, given the log-scale effects of its ``joint`` terms."""
    effect_map = from_json(lit(json.dumps(effects)), "map<string, double>")
    return exp(aggregate("joint", lit(0.0), lambda acc, term: acc + effect_map[term]))


def _compute_information_matrix(
    groups: DataFrame, effects: Mapping[str, float]
) -> np.ndarray:
    """Sum expected events for each pair of co-occurring terms; the diagonal holds term totals."""
    pair_totals = (
        groups.select(
            "joint", (expr("exposure * rate") * _multiplier(effects)).alias("expected")
        )
        .selectExpr("expected", "explode(joint) AS one", "explode(joint) AS other")
        .groupBy("one", "other")
        .agg(F.sum("expected"))
    )
    term_index = {term: index for index, term in enumerate(effects)}
    matrix = np.zeros((len(term_index), len(term_index)))
    for row_term, col_term, expected in pair_totals.collect():
        matrix[term_index[row_term], term_index[col_term]] = expected
    return matrix


def _newton_step(information_matrix: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step by least squares, as collinearity makes the matrix singular."""
    scale = 1 / np.sqrt(np.diag(information_matrix))
    scaled_matrix = information_matrix * np.outer(scale, scale)
    step = scale * np.linalg.lstsq(scaled_matrix, gradient * scale, rcond=1e-13)[0]
    return step * min(1, _MAX_STEP_SIZE / np.abs(step).max())


def _fit_jointly(groups: DataFrame) -> dict[str, float]:
    """Fit maximum likelihood log-scale effects for the ``joint`` terms, given the current rates.

    Spark sums the expected events for each pair of co-occurring terms, which gives the
    log-likelihood, gradient and information matrix in one pass.
    """
    term_stats = (
        groups.selectExpr("*", "explode(joint) AS term")
        .groupBy("term")
        .agg(F.sum("events"), expr("sum(exposure * rate)"), F.max(size("joint")))
        .collect()
    )
    if not term_stats:
        return {}
    names, observed, initial_expected, num_categories = map(
        np.array, zip(*sorted(term_stats), strict=True)
    )
    overall_ratio = max(observed.sum(), _TOLERANCE_SHARE) / initial_expected.sum()
    coefficients = np.log(overall_ratio) / num_categories
    step = 0.0
    best_log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        effects = dict(zip(names, coefficients + step, strict=True))
        information_matrix = _compute_information_matrix(groups, effects)
        expected = np.diag(information_matrix)
        if np.allclose(
            expected, observed, rtol=_TOLERANCE_SHARE, atol=_TOLERANCE_EVENTS
        ):
            return effects
        gradient = observed - expected
        log_likelihood = (
            observed @ (coefficients + step) - (expected / num_categories).sum()
        )
        # Rounding can hide a gain near the optimum; a positive directional derivative confirms it.
        if log_likelihood >= best_log_likelihood or gradient @ step > 0:
            coefficients = coefficients + step
            best_log_likelihood = log_likelihood
            step = _newton_step(information_matrix, gradient)
        else:
            step = step / 2
    raise RuntimeError(f"The Poisson fit did not converge in {_MAX_ITERATIONS} passes.")


def _non_joint_term_totals(groups: DataFrame) -> DataFrame:
    """Sum ``observed`` and ``expected`` events for each ``term`` that is not fitted jointly."""
    return (
        groups.selectExpr("*", "posexplode(terms) AS (category, term)")
        .filter("term <> joint[category]")
        .groupBy("category", "term")
        .agg(expr("sum(events) AS observed"), expr("sum(exposure * rate) AS expected"))
    )


def _find_unconverged_categories(groups: DataFrame) -> list[int]:
    tolerance = f"{_LIGHT_TOLERANCE_EVENTS} + {_LIGHT_TOLERANCE_SHARE} * observed"
    unconverged = _non_joint_term_totals(groups).filter(
        f"abs(expected - observed) > {tolerance}"
    )
    return sorted(
        row.category for row in unconverged.select("category").distinct().collect()
    )


def _fit_proportionally(groups: DataFrame, category: int) -> DataFrame:
    totals = _non_joint_term_totals(groups).filter(f"category = {category}")
    keyed_groups = groups.withColumn("term", col("terms")[category])
    return (
        salted_join(keyed_groups, totals, ["term"], ["terms"], "left")
        .withColumn("rate", expr("rate * coalesce(try_divide(observed, expected), 1)"))
        .select(*groups.columns)
    )


def fit_poisson(groups: DataFrame) -> DataFrame:
    """Add each group's ``rate`` per unit of exposure, fitted by unpenalized maximum likelihood.

    Each input row needs ``terms`` (one per category), a positive ``exposure`` and ``events``.
    """
    top_terms = (
        groups.selectExpr("*", "explode(terms) AS term")
        .groupBy("term")
        .agg(F.sum("events").alias("events"))
        .orderBy(desc("events"), "term")
        .take(JOINT_TERMS)
    )

    def to_joint_term(term: Column, category: Column) -> Column:
        """Keep the top terms and pool the rest into one term per category."""
        is_top_term = term.isin([row.term for row in top_terms])
        return when(is_top_term, term).otherwise(
            format_string("others of %d", category)
        )

    fitted = materialize(
        groups.withColumns(
            {"joint": transform("terms", to_joint_term), "rate": lit(1.0)}
        )
    )
    for _ in range(_MAX_ITERATIONS):
        new_rate = col("rate") * _multiplier(_fit_jointly(fitted.filter("rate > 0")))
        fitted = materialize_and_release(
            fitted, fitted.withColumn("rate", coalesce(new_rate, lit(0.0)))
        )
        if not (categories := _find_unconverged_categories(fitted)):
            return fitted.drop("joint")
        for category in categories:
            fitted = materialize_and_release(
                fitted, _fit_proportionally(fitted, category)
            )
    raise RuntimeError(f"The Poisson fit did not converge in {_MAX_ITERATIONS} sweeps.")
