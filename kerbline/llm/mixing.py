"""Mixing a corpus to target weights when documents belong to domains only with some probability.

A classifier gives each document a posterior over the domains. A document of n tokens that is used
at rate r then adds r * n * posterior tokens to each domain in expectation, and the rates are fitted
so that these totals meet the targets. Only built-in functions are used. Tokens are the words
between white space.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from kerbline.llm.corpus import text_or_empty
from kerbline.operators.lineage import materialize, materialize_and_release

# Words are hashed to this many terms, which bounds the broadcast classifier.
NUM_TERMS = 2**17
# The weight of all domains' pooled words in the word distribution of each.
_SMOOTHING = 0.1
# Gradient steps that are stacked in one plan before the rates are written again.
_CHECKPOINT_INTERVAL = 5
# A step that makes up less than this share of what is missing shows that the rest is out of reach.
_STALL_THRESHOLD = 1e-3


class DomainClassifier(NamedTuple):
    """Multinomial naive Bayes: ``weights`` has a ``term`` and its ``evidence`` for each domain."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def _explode_terms(docs: DataFrame, *kept: str) -> DataFrame:
    """One row per word, or one with a null ``term`` for a text without any."""
    words = regexp_extract_all(lower(text_or_empty()), lit(r"\S+"), 0)
    term = when(col("word").isNotNull(), pmod(F.hash("word"), lit(NUM_TERMS)))
    exploded = docs.select(*kept, explode_outer(words).alias("word"))
    return exploded.select(*kept, term.alias("term"))


def _vector(values: Iterable[Column]) -> Column:
    return array(*values).cast("array<double>")


def fit_domain_classifier(
    labelled: DataFrame, domains: Iterable[str]
) -> DomainClassifier:
    """Learn the given domains from a table of ``text`` and ``domain``.

    Rows of any other domain, or of a null one, are ignored. A domain without a single labelled
    word is left out of the classifier. Priors are the domains' shares of the labelled words.
    """
    counts = materialize(
        _explode_terms(labelled.filter(col("domain").isin(list(domains))), "domain")
        .filter("term IS NOT NULL")
        .groupBy("domain", "term")
        .count()
    )
    totals = dict(sorted(counts.groupBy("domain").sum("count").collect()))
    overall = sum(totals.values())

    def evidence(domain: str) -> Column:
        own = F.sum(when(col("domain") == domain, col("count")).otherwise(0))
        lift = (own / totals[domain]) / (F.sum("count") / overall)
        return log((1 - _SMOOTHING) * lift + _SMOOTHING)

    weights = counts.groupBy("term").agg(
        _vector(map(evidence, totals)).alias("evidence")
    )
    log_priors = [math.log(total / overall) for total in totals.values()]
    return DomainClassifier(
        list(totals), log_priors, materialize_and_release(counts, weights)
    )


def domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``posteriors``, a map from domain to probability.

    The words of a text are far from independent, so their evidence is divided by the square root
    of their number; plain naive Bayes would be certain even about a text of two halves. A text
    without words gets the priors. Rows that share an id, a null one too, count as one document.
    """
    tokens = count("term")
    logits = _vector(
        prior + coalesce(try_divide(F.sum(col("evidence")[at]), sqrt(tokens)), lit(0.0))
        for at, prior in enumerate(classifier.log_priors)
    )
    shares = expr(
        "transform(odds, own -> own / aggregate(odds, 0D, (sum, each) -> sum + each))"
    )
    names = lit(classifier.domains).cast("array<string>")
    return (
        _explode_terms(docs, "doc_id")
        .join(broadcast(classifier.weights), "term", "left")
        .groupBy("doc_id")
        .agg(tokens.alias("n_tokens"), logits.alias("logits"))
        .withColumn(
            "odds", expr("transform(logits, own -> exp(own - array_max(logits)))")
        )
        .select(
            "doc_id", "n_tokens", map_from_arrays(names, shares).alias("posteriors")
        )
    )


def _posterior(domain: str) -> Column:
    return coalesce(try_element_at("posteriors", lit(domain)), lit(0.0))


def expected_tokens(rates: DataFrame, domains: Sequence[str]) -> dict[str, float]:
    """The tokens that each domain is expected to get at the documents' ``rate``."""
    totals = (
        F.sum(col("rate") * col("n_tokens") * _posterior(name)) for name in domains
    )
    found = rates.agg(_vector(totals)).first()[0]
    return {name: total or 0.0 for name, total in zip(domains, found, strict=True)}


def fit_rates(
    posteriors: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> DataFrame:
    """Add the non-negative ``rate`` at which to use each document of ``domain_posteriors``.

    The targets are relative weights for ``total_tokens``, by default as many as the targeted
    domains have now. Domains that the corpus lacks give up their weight to the others.

    Accelerated projected gradient descent (Beck and Teboulle, 2009) starts from rate 1 and
    minimises the sum over domains of (expected - wanted)^2 / present tokens. Measured with
    documents weighted by length, that has curvature 1, so no step size needs tuning. Each step
    is one aggregation that returns a number per domain. The descent ends when no total misses its
    target by more than ``tolerance`` of the whole, or at the least squares of targets that are out
    of reach. Documents without tokens keep rate 1.
    """
    if any(weight < 0 for weight in targets.values()):
        raise ValueError("Target weights cannot be negative.")
    stored = rates = materialize(
        posteriors.selectExpr(
            "doc_id", "n_tokens", "posteriors", "1D AS rate", "1D AS last_rate"
        )
    )
    present = {
        name: n for name, n in expected_tokens(rates, list(targets)).items() if n >= 0.5
    }
    weight = sum(targets[name] for name in present)
    if not weight:
        return rates.drop("last_rate")
    whole = sum(present.values()) if total_tokens is None else total_tokens
    wanted = {name: whole * targets[name] / weight for name in present}

    now = before = present
    for step in range(max_steps):
        momentum = max(step - 1, 0) / (step + 2)
        coasted = col("rate") + momentum * (col("rate") - col("last_rate"))
        ahead = {
            name: now[name] + momentum * (now[name] - before[name]) for name in present
        }
        gradient = sum(
            _posterior(name) * ((ahead[name] - wanted[name]) / present[name])
            for name in present
        )
        projected = when(col("n_tokens") > 0, greatest(coasted - gradient, lit(0.0)))
        rates = rates.withColumns(
            {"rate": projected.otherwise(1.0), "last_rate": col("rate")}
        )
        if (step + 1) % _CHECKPOINT_INTERVAL == 0:
            stored = rates = materialize_and_release(stored, rates)
        before, now = now, expected_tokens(rates, list(present))
        missing, moved = (
            max(abs(now[name] - of[name]) for name in now) for of in (wanted, ahead)
        )
        if missing <= tolerance * whole or moved <= _STALL_THRESHOLD * missing:
            break
    return rates.drop("last_rate")


def draw_copies(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies``: the rate, rounded up or down by a hash of the id so as to keep its mean."""
    chance = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2.0**53
    return rates.withColumn("copies", floor(col("rate") + chance))


def plan_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` for each document.

    ``labelled`` has a ``text`` and its ``domain``, and ``targets`` gives each domain's weight.

    Null and empty texts have no tokens and are kept once, as is everything when nothing is
    labelled. Equal texts get equal rates. Rows that share an id, a null one too, are planned as
    one document. Other columns are ignored, and an empty table gives an empty plan.
    """
    posteriors = domain_posteriors(docs, fit_domain_classifier(labelled, targets))
    return draw_copies(fit_rates(posteriors, targets, total_tokens), seed)


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Every row with all its columns, as many times as the plan has ``copies`` of its id."""
    # The plan has a row per document, so it is never one to broadcast.
    drawn = plan.filter("copies > 0").hint("merge")
    return (
        docs.select(struct("*").alias("doc"))
        .join(drawn, col("doc.doc_id").eqNullSafe(col("doc_id")))
        .select("doc", explode(sequence(lit(1), "copies")))
        .select("doc.*")
    )
