"""Check that street matching scales by increasing the task count rather than the task size."""

import random

import pytest
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from kerbline.functions.geometry import EDGE_COLUMNS, distance_to_edge
from kerbline.models.intermediate import match_crashes
from kerbline.operators import skew, spatial
from kerbline.operators.lineage import input_bytes, materialize
from kerbline.quality.match_audits import candidate_segments
from tests.support import assert_same_rows


def generate_city(spark, num_segments):
    """Generate widely spaced street segments with ten crashes each."""
    wkt_expr = (
        "format_string('LINESTRING (%f 1, %f 1)', id / 1e2, id / 1e2 + 1e-3) AS geom"
    )
    crashes_df = spark.range(10 * num_segments, numPartitions=1).selectExpr(
        "id AS collision_id",
        "(id div 10) / 1e2 + id % 10 / 1e4 AS lon",
        "1.0002D AS lat",
    )
    segments_df = spark.range(num_segments, numPartitions=1).selectExpr(
        "id AS segment_id", wkt_expr
    )
    return materialize(crashes_df), materialize(segments_df)


@pytest.fixture(scope="module")
def cities(spark):
    return generate_city(spark, 1000), generate_city(spark, 4000)


@pytest.fixture(autouse=True)
def small_tasks(cities, monkeypatch):
    monkeypatch.setattr(
        spatial, "TASK_INPUT_BYTES", sum(map(input_bytes, cities[0])) // 10
    )


def assert_task_size_bounded(match_fn, cities):
    small_city_counts, large_city_counts = (
        [
            row[1]
            for row in match_fn(*city).groupBy(spark_partition_id()).count().collect()
        ]
        for city in cities
    )
    assert (sum(small_city_counts), sum(large_city_counts)) == (10_000, 40_000)
    assert max(large_city_counts) < 1.5 * max(small_city_counts)


def test_matches_per_task_stay_bounded_as_input_grows(cities):
    assert_task_size_bounded(match_crashes, cities)


def test_each_join_side_is_repartitioned_once(cities, capsys):
    match_crashes(*cities[0]).explain()
    shuffles = [
        node for node in capsys.readouterr().out.splitlines() if "- Exchange" in node
    ]
    assert sum("_salt" in shuffle for shuffle in shuffles) == 2


def test_repartitioning_salted_cells_preserves_matches(spark, cities, salt_everything):
    crashes_df, segments_df = cities[0]
    unmatched_df = materialize(spark.sql("VALUES (-1L, NULL, 1D), (-2L, -50D, -50D)"))
    actual = match_crashes(
        crashes_df.union(unmatched_df), segments_df, keep_unmatched=True
    )
    expected = [
        (-1, None),
        (-2, None),
        *((collision_id, collision_id // 10) for collision_id in range(10_000)),
    ]
    assert_same_rows(actual.select("collision_id", "segment_id"), expected)


def test_candidates_per_task_stay_bounded_as_input_grows(cities):
    assert_task_size_bounded(candidate_segments, cities)


def test_skewed_location_is_split_across_more_tasks_as_input_grows(
    cities, salt_everything, monkeypatch
):
    monkeypatch.setattr(skew, "shuffle_partitions", lambda spark: 1)

    def find_candidates_with_skew(crashes_df, segments_df):
        skewed_lon = expr("if(collision_id % 10 = 0, lon, 0.0005D)")
        return candidate_segments(crashes_df.withColumn("lon", skewed_lon), segments_df)

    assert_task_size_bounded(find_candidates_with_skew, cities)


def test_large_edge_table_is_not_replicated_per_cell_before_shuffle(
    cities, monkeypatch
):
    shuffled_row_counts = []
    original_repartition = spatial._deal_out

    def count_and_repartition(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(spatial, "_deal_out", count_and_repartition)
    crashes_df, segments_df = cities[0]
    # Each edge's search buffer overlaps four grid cells in the middle of a single tile.
    edges_df = segments_df.selectExpr(
        "segment_id * 0.008D + 0.0038D AS a_lon",
        "1.004D AS a_lat",
        "a_lon + 0.0004D AS b_lon",
        "a_lat AS b_lat",
    )
    spatial.join_edges_within(crashes_df, edges_df, 0.001, ["collision_id"])
    assert shuffled_row_counts == [10_000, 1000]


@pytest.mark.parametrize("radius", [0.0003, 0.001, 0.0025])
def test_shuffling_by_tile_does_not_drop_or_duplicate_pairs(
    spark, radius, salt_everything, monkeypatch
):
    monkeypatch.setattr(spatial, "tasks_for", lambda *sizes: 11)
    rng = random.Random(5)

    def generate_random_coords(num_rows, *columns):
        """Generate coordinates across the equator and prime meridian, often on cell boundaries."""
        rows = [
            (n, *(rng.randint(-40, 40) / 2e3 for _ in columns[1:]))
            for n in range(num_rows)
        ]
        return spark.createDataFrame(rows, columns)

    points_df = generate_random_coords(1500, "point", "lon", "lat")
    edges_df = generate_random_coords(300, "edge", *EDGE_COLUMNS).filter(
        "a_lon <= b_lon"
    )
    actual = spatial.join_edges_within(points_df, edges_df, radius, ["point"])
    expected = points_df.crossJoin(broadcast(edges_df)).filter(
        distance_to_edge() <= radius
    )
    assert_same_rows(actual.select("point", "edge"), expected.select("point", "edge"))
