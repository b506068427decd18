"""Compare salted joins, global ordering and as-of joins with naive implementations."""

import random

import pytest
from pyspark.sql.functions import col, desc, lit

from kerbline.operators.asof import join_as_of_day
from kerbline.operators.ordering import rank_by, with_running_totals, with_previous
from kerbline.operators.skew import salted_join
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster", "salt_everything")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with over a third of its rows on key 0 and some null keys."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 <> 1 THEN int(id * 7919 % 101) END"
    )
    return spark.range(3000).selectExpr("id", f"{key_expr} AS key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(120).selectExpr("nullif(id % 60, 7) AS key", "id AS payload")
    salted_df = salted_join(skewed, right_df, ["key"], ["id"], how)
    assert_same_rows(salted_df, skewed.join(right_df, "key", how))


def test_running_totals_accumulate_across_partitions(skewed):
    actual = with_running_totals(
        skewed, [desc("key"), "id"], {"total": col("id"), "place": lit(1)}
    )
    window = "OVER (ORDER BY key DESC, id)"
    assert_same_rows(
        actual, skewed.selectExpr("*", f"sum(id) {window}", f"count(*) {window}")
    )


def test_ties_share_rank_and_duplicate_keys_count_once(skewed):
    scored_df = skewed.dropna()
    expected = scored_df.selectExpr("*", "rank() OVER (ORDER BY key DESC)")
    assert_same_rows(
        rank_by(scored_df.union(scored_df), "id", "key", "rank"),
        expected.union(expected),
    )


def test_with_previous_matches_lag_across_partitions(skewed):
    window = "OVER (ORDER BY key, id)"
    expected = skewed.selectExpr("*", f"lag(key) {window}", f"lag(id) {window}")
    assert_same_rows(with_previous(skewed, ["key", "id"]), expected)


def test_as_of_join_returns_latest_state_on_or_before_day(spark):
    rng = random.Random(1)
    history = {(rng.randrange(4), rng.randrange(30)): state for state in range(25)}
    lookups = [(n, rng.choice([0, 0, 1, 2, 9]), rng.randrange(30)) for n in range(200)]

    def get_state_as_of(key, day):
        return history.get(
            max(
                (key_day for key_day in history if (key, 0) <= key_day <= (key, day)),
                default=0,
            )
        )

    null_lookups = [(200, None, 5), (201, 0, None)]
    actual = join_as_of_day(
        spark.createDataFrame(lookups + null_lookups, "id int, key int, day int"),
        spark.createDataFrame(
            [(*key_day, s) for key_day, s in history.items()], "key int, day int, s int"
        ),
        ["key"],
        "day",
        ["id"],
    )
    expected = [(n, get_state_as_of(key, day)) for n, key, day in lookups] + [
        (200, None),
        (201, None),
    ]
    assert_same_rows(actual.select("id", "s"), expected)
