"""Check that the stratified review sample is exact and avoids sorting entire strata."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from kerbline.quality.match_audits import stratified_sample
from tests.support import assert_same_rows


@pytest.fixture
def matched(spark):
    """Return matched crashes in strata of 1, 100, 101 and 49,798 rows."""
    return spark.range(50_000).selectExpr(
        "id AS collision_id",
        "id % 7 AS segment_id",
        "'queens' AS borough",
        """CASE WHEN id < 1 THEN 'alley' WHEN id < 101 THEN 'ramp'
                WHEN id < 202 THEN 'highway' ELSE 'street' END AS roadway_type""",
    )


@pytest.mark.parametrize("size", [0, 1, 100])
def test_sample_selects_lowest_hashes_per_stratum(matched, size):
    stratum_window = Window.partitionBy("roadway_type")
    hash_rank = row_number().over(
        stratum_window.orderBy(xxhash64(lit(3), "collision_id"))
    )
    ranked_df = matched.select(
        "collision_id", count("*").over(stratum_window), hash_rank.alias("draw")
    )
    actual = stratified_sample(matched, size, seed=3).select(
        "collision_id", "stratum_size"
    )
    assert_same_rows(actual, ranked_df.filter(col("draw") <= size).drop("draw"))


def test_crashes_are_filtered_by_hash_threshold_before_sort(matched, capsys):
    stratified_sample(matched).explain()
    plan_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "xxhash64" in node
    ]
    assert any("BroadcastHashJoin" in node and "<=" in node for node in plan_nodes)
