"""Compare grid-based spatial joins with a brute-force search over all pairs."""

import math
import random
from itertools import pairwise

import pytest

from kerbline.operators import spatial
from tests.support import assert_same_rows, line


def distance_to_line(point, vertices):
    def distance_to_edge(a, b):
        fraction = min(max(((point - a) / (b - a)).real, 0), 1) if a != b else 0
        return abs(point - a - fraction * (b - a))

    return min(
        distance_to_edge(complex(*a), complex(*b)) for a, b in pairwise(vertices)
    )


@pytest.fixture(scope="module")
def scene(spark):
    """Generate points and short and long lines near the origin, where cell indices change sign."""
    rng = random.Random(3)

    def sample_point(lon, lat, stddev):
        return round(rng.gauss(lon, stddev), 7), round(rng.gauss(lat, stddev), 7)

    lines = {}
    for line_id in range(60):
        start, stddev = sample_point(0, 0, 0.01), rng.choice([0, 0.001, 0.001, 0.02])
        lines[line_id] = [
            start,
            *(sample_point(*start, stddev) for _ in range(rng.randint(1, 3))),
        ]
    lines |= {
        60: [(0.002, -0.01), (0.002, 0.01)],
        61: [(0.01, -0.004), (-0.01, -0.004)],
    }
    points = {
        point_id: sample_point(0, 0, rng.choice([0.01, 0.06]))
        for point_id in range(600)
    }
    distances = [
        (point_id, line_id, distance_to_line(complex(*point), vertices))
        for point_id, point in points.items()
        for line_id, vertices in lines.items()
    ]
    invalid_points = [
        (-1, math.nan, 0.0),
        (-2, 0.0, -math.inf),
        (-3, None, 0.0),
        (-4, 1e300, 0.0),
    ]
    point_rows = [
        (point_id, *point) for point_id, point in points.items()
    ] + invalid_points
    line_rows = [(line_id, line(*vertices)) for line_id, vertices in lines.items()] + [
        (99, None)
    ]
    return (
        spark.createDataFrame(point_rows, "point long, lon double, lat double"),
        spatial.line_edges(spark.createDataFrame(line_rows, "line long, geom string")),
        distances,
    )


def find_nearest_brute_force(distances, radius):
    farthest_first = sorted(
        distances, key=lambda pair: (pair[2], pair[1]), reverse=True
    )
    return list(
        {pair[0]: pair for pair in farthest_first if pair[2] <= radius}.values()
    )


@pytest.mark.parametrize("radius", [0.0002, 0.001, 0.007])
def test_join_returns_all_pairs_within_radius(scene, radius):
    points_df, edges_df, distances = scene
    pairs_df = spatial.join_edges_within(points_df, edges_df, radius, ["point"])
    actual = pairs_df.groupBy("point", "line").min(spatial.DISTANCE)
    assert_same_rows(actual, [pair for pair in distances if pair[2] <= radius])


@pytest.mark.parametrize(
    ("search", "radius"),
    [(spatial.nearest_line, 0.001), (spatial.nearest_distant_line, 0.05)],
)
def test_finds_nearest_line_when_all_keys_are_salted(
    scene, salt_everything, search, radius
):
    points_df, edges_df, distances = scene
    actual = search(points_df, edges_df, radius, ["point"], "line")
    expected = find_nearest_brute_force(distances, radius)
    assert_same_rows(actual.select("point", "line", spatial.DISTANCE), expected)


def test_keep_unmatched_retains_all_points(scene):
    points_df, edges_df, distances = scene
    actual = spatial.nearest_line(
        points_df, edges_df, 0.001, ["point"], "line", keep_unmatched=True
    )
    line_ids = [row.line for row in actual.collect()]
    assert len(line_ids) == points_df.count()
    assert len(line_ids) - line_ids.count(None) == len(
        find_nearest_brute_force(distances, 0.001)
    )


def test_shape_matches_line_only_if_all_vertices_are_within_tolerance(spark):
    shapes = [
        (1, line((0, 0), (0.01, 0))),
        (2, line((0, 0), (0.005, 0.001), (0.01, 0))),
    ]
    lines = [(7, line((0.02, 0.0001), (-0.01, 0.0001))), (8, line((0, 0), (0.009, 0)))]
    actual = spatial.match_shapes_to_lines(
        spark.createDataFrame(shapes, "shape long, geom string"),
        spark.createDataFrame(lines, "line long, geom string"),
        0.0002,
        "shape",
        "line",
    )
    assert_same_rows(actual, [(1, 7)])
