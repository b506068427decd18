"""Check that physical plans scale to large and skewed datasets."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbline.analytics.rankings import corridors_per_mile
from kerbline.models.intermediate import match_crashes
from kerbline.operators.lineage import materialize
from kerbline.operators.spatial import join_edges_within, match_shapes_to_lines
from kerbline.plans.warehouse import Warehouse
from tests.support import line


@pytest.fixture
def plan_of(spark, small_city, capsys):
    def explain(model_name):
        Warehouse(spark, small_city).table(model_name).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_street_match_uses_equi_join_with_column_pruning(plan_of):
    plan = plan_of("int_collisions_geocoded")
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan
    assert (
        "ReadSchema: struct<collision_id:bigint,latitude:double,longitude:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in plan


def test_corridor_report_shuffles_crashes_by_cell_not_collision_id(
    plan_of, salt_everything
):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)", plan_of("rpt_dangerous_corridors")
    )
    assert any("_cell" in keys and "_salt" in keys for keys in shuffle_keys)
    assert not any("collision_id" in keys for keys in shuffle_keys)


def test_factor_junction_table_requires_no_shuffle(plan_of):
    assert "Exchange" not in plan_of("fct_crash_factors")


def test_segments_are_deduplicated_before_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of("stg_street_segments")


def test_skewed_crash_location_is_distributed_across_partitions(spark, as_on_a_cluster):
    crashes_df = spark.range(200_000).selectExpr(
        "id AS collision_id", "if(id % 2 = 0, 0.5, id / 2e5) AS lon", "1D AS lat"
    )
    overlapping_segments = [
        (segment_id, line((0, 1), (1, 1))) for segment_id in range(1000)
    ]
    matched_df = match_crashes(
        crashes_df,
        spark.createDataFrame(overlapping_segments, "segment_id long, geom string"),
    )
    partition_sizes = [
        row[1] for row in matched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 4


def test_cell_with_few_points_and_many_edges_is_split_across_partitions(
    spark, as_on_a_cluster
):
    points_df = spark.range(1900).selectExpr(
        "id", "0.0005D + id / 1e8 AS lon", "0.0005D AS lat"
    )
    edges_df = spark.range(5000).selectExpr(
        "0.0004D AS a_lon", "id / 1e7 AS a_lat", "0.0006D AS b_lon", "a_lat AS b_lat"
    )
    pairs_df = join_edges_within(points_df, edges_df, 0.001, ["id"])
    partition_sizes = [
        row[1] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1900 * 5000
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_exploding_vertices_does_not_duplicate_geometry_column(spark, capsys):
    shapes_df = spark.createDataFrame(
        [(1, line((0, 0), (1, 0)))], "shape long, geom string"
    )
    match_shapes_to_lines(
        shapes_df, shapes_df.toDF("line", "geom"), 0.001, "shape", "line"
    ).explain()
    passthrough_columns = re.findall(
        r"Generate posexplode.*, \[(.*?)\], false", capsys.readouterr().out
    )
    assert passthrough_columns and not any(
        "geom" in columns for columns in passthrough_columns
    )


def test_small_batch_prefilters_segments_with_broadcast_semi_join(spark, capsys):
    wkt_expr = (
        "format_string('LINESTRING (%f 1, %f 1)', id / 1e3, (id + 1) / 1e3) AS geom"
    )
    segments_df = materialize(
        spark.range(50_000).selectExpr("id AS segment_id", wkt_expr)
    )
    batch_df = materialize(
        spark.sql("SELECT 1L AS collision_id, 0.0425D AS lon, 1.0002D AS lat")
    )
    matched_df = match_crashes(batch_df, segments_df)
    matched_df.explain()
    assert re.search("BroadcastHashJoin .*_cell.* LeftSemi", capsys.readouterr().out)
    assert matched_df.first().segment_id == 42


def test_sorting_by_score_per_mile_does_not_recompute_factor_ranks(
    spark, small_city, capsys
):
    corridors_per_mile(spark, small_city).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning" in plan
    assert "Window" not in plan and "Aggregate" not in plan
