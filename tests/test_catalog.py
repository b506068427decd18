"""Tests for counting duplicate rows at a model's grain."""

from kerbline.quality import catalog


def test_grain_counts_group_consecutive_ids_into_buckets(spark):
    crashes = spark.range(6400).toDF("collision_id")
    counts = catalog.grain_counts(crashes, ("collision_id",)).select("rows", "values")
    assert counts.collect() == [(64, 64)] * 100


def test_surplus_rows_are_exact_for_null_negative_and_extreme_ids(spark):
    ids = [None, None, 0, 0, 1, 63, 63, 64, -1, -1, -64, -65, 2**63 - 1, -(2**63)]
    pairs = [
        (collision_id, factor)
        for collision_id in ids
        for factor in ("Glare", "glare", None)
    ]
    df = spark.createDataFrame(pairs, "collision_id long, contributing_factor string")
    lineage = catalog.describe_model_lineage("int_crash_factors_unpivoted", df).first()
    assert (lineage.row_count, lineage.surplus_rows) == (
        len(pairs),
        len(pairs) - len(set(pairs)),
    )
