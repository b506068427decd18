"""Tests comparing graph and clustering operators with pure-Python reference implementations.

Small partition sizes (``share_size``) force many iterations.
"""

import heapq
import math
import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest

from kerbline.operators.clustering import cluster_by_distance, cluster_by_density
from kerbline.operators.graph import (
    chain_positions,
    connected_components,
    shortest_distances,
)
from tests.support import assert_same_rows


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def group_nodes_by_label(df):
    nodes_by_label = defaultdict(set)
    for node, label in df.collect():
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def find_pairs_within_radius(points, radius):
    return [
        (a, b)
        for a in points
        for b in points
        if math.dist(points[a], points[b]) <= radius
    ]


@pytest.mark.parametrize("share_size", [40, 10_000])
def test_connected_components_on_path_star_self_loop_and_random_edges(
    spark, share_size
):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(400), 400)))
    edges += [(1000, leaf) for leaf in range(1001, 1200)] + [(5000, 5000)]
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    rows = [(a, b, rng.randrange(5)) for a, b in edges]
    edges_df = spark.createDataFrame(rows, "a long, b long, area int")
    assert group_nodes_by_label(
        connected_components(edges_df, share_size)
    ) == find_connected_components(edges)


@pytest.mark.parametrize("share_size", [100, 10_000])
def test_shortest_distances_match_dijkstra(spark, share_size):
    rng = random.Random(2)
    rows = [
        (*rng.choices(range(200), k=2), rng.randrange(8) / 8, n // 100)
        for n in range(260)
    ]
    expected = {}
    queue = [(0.0, 0), (0.0, 1), (0.0, 999)]
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in expected and distance <= 1.5:
            expected[node] = distance
            for a, b, cost, _ in rows:
                if node in (a, b):
                    heapq.heappush(queue, (distance + cost, a + b - node))
    edges_df = spark.createDataFrame(rows, "a long, b long, cost double, area int")
    sources_df = spark.createDataFrame([(0,), (1,), (1,), (999,)], "node long")
    assert_same_rows(
        shortest_distances(edges_df, sources_df, 1.5, share_size),
        list(expected.items()),
    )


@pytest.mark.parametrize("share_size", [7, 10_000])
def test_chain_positions_on_paths_and_cycles(spark, share_size):
    rng = random.Random(3)
    step_ids = iter(rng.sample(range(-100, 100), 200))
    rows, expected = [], []
    for size, is_cycle in [
        (1, False),
        (2, False),
        (70, False),
        (1, True),
        (2, True),
        (33, True),
    ]:
        chain = [next(step_ids) for _ in range(size)]
        if is_cycle:
            chain.insert(0, chain.pop(chain.index(min(chain))))
        lengths = [float(rng.randrange(4)) for _ in chain]
        next_steps = [chain[-1] if is_cycle else None, *chain]
        rows += zip(chain, next_steps, lengths, [0] * size, strict=False)
        distances = accumulate(lengths, initial=0.0)
        expected += zip(chain, [chain[0]] * size, distances, strict=False)
    rng.shuffle(rows)
    steps_df = spark.createDataFrame(
        rows, "step long, next long, length double, area int"
    )
    assert_same_rows(chain_positions(steps_df, share_size), expected)


def test_distance_clusters_match_brute_force(spark):
    rng = random.Random(4)
    points = {
        n: (rng.uniform(-0.012, 0.012), rng.uniform(-0.012, 0.012)) for n in range(500)
    }
    # Add two dense groups whose closest points are just within the radius, and a third just beyond it.
    for group, west in enumerate([1.0, 1.00101899, 1.002038]):
        points |= {1000 + 100 * group + n: (west + n * 1e-6, 1.0) for n in range(20)}
    rows = [(n, *point) for n, point in points.items()]
    actual = cluster_by_distance(
        spark.createDataFrame(rows, "n long, lon double, lat double"), 0.001
    )
    assert group_nodes_by_label(
        actual.select("n", "chain")
    ) == find_connected_components(find_pairs_within_radius(points, 0.001))


def test_density_clusters_match_reference_dbscan(spark, salt_everything):
    rng = random.Random(5)
    points = {n: (rng.gauss(0, 0.005), rng.gauss(0, 0.005)) for n in range(400)}
    weights = {n: rng.choice([1, 1, 1, 2, 9]) for n in points}
    pairs = find_pairs_within_radius(points, 0.001)
    core_points = {
        n for n in points if sum(weights[b] for a, b in pairs if a == n) >= 14
    }
    clusters = find_connected_components(
        (a, b) for a, b in pairs if a in core_points and b in core_points
    )
    label_by_core = {core: min(cluster) for cluster in clusters for core in cluster}
    neighbor_labels = {
        n: [label_by_core[b] for a, b in pairs if a == n and b in core_points]
        for n in points
    }
    expected = [
        (n, min(labels), n in core_points)
        for n, labels in neighbor_labels.items()
        if labels
    ]
    assert len(clusters) > 3 and len(core_points) < len(expected) < len(points)

    rows = [(n, *point, weights[n]) for n, point in points.items()]
    points_df = spark.createDataFrame(
        rows, "n long, lon double, lat double, weight long"
    )
    actual = cluster_by_density(points_df, 0.001, 14, "n", "weight")
    assert_same_rows(actual.select("n", "cluster_id", "is_core"), expected)
