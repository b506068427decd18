"""Connected components, shortest paths and chain positions for high-diameter graphs.

Label propagation takes one shuffle per hop, which means thousands for a city's street network.
Instead, each task solves its chunk of edges locally, and Spark merges the results on nodes shared
between chunks. Every iteration is materialized to shared storage, so losing an executor recomputes
at most one iteration.

Edges have the node columns ``a`` and ``b``, and an ``area`` partition key shared by nearby edges.
The area only controls co-location: it affects the number of iterations, never the result.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from kerbline.operators.dedupe import first_per_key
from kerbline.operators.graph_steps import local_chains, local_distances, local_roots
from kerbline.operators.lineage import materialize, release, materialize_and_release
from kerbline.operators.skew import salted_join

# Number of edges that a task holds in memory at a time.
CHUNK_SIZE = 1_000_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return each ``node`` in the edges with its ``component``, identified by a member node.

    Each iteration contracts the components within a chunk to their roots, then connects roots that
    share a node. Roots are chosen by hash, as in randomised contraction (Boegeholz, Brand and
    Todor, 2020), so that the graph shrinks geometrically regardless of node numbering.
    """
    node_type = dict(edges.dtypes)["a"]
    contract = partial(local_roots, size=chunk_size)
    # A node has one row per chunk that contains it, regardless of its degree.
    first_root = F.min(struct(xxhash64("root"), "root")).over(
        Window.partitionBy("node")
    )
    edges = edges.select("a", "b", "area").distinct()
    iteration_labels = []
    while True:
        roots = (
            edges.hint("rebalance", "area")
            .selectExpr(
                "a", "b", "xxhash64(a) AS a_priority", "xxhash64(b) AS b_priority"
            )
            .mapInArrow(contract, f"node {node_type}, root {node_type}")
        )
        roots = materialize(
            roots.withColumn("component", first_root["root"]).distinct()
        )
        iteration_labels.append(roots.filter("root = component").drop("root"))
        edges = roots.filter("root <> component").selectExpr(
            "component AS a", "root AS b", "component AS area"
        )
        if edges.isEmpty():
            break

    labels = iteration_labels.pop()
    for previous_labels in reversed(iteration_labels):
        merged = labels.selectExpr("node AS component", "component AS merged_into")
        labels = salted_join(
            previous_labels, merged, ["component"], ["node"], "left"
        ).selectExpr("node", "coalesce(merged_into, component) AS component")
    return labels


def shortest_distances(
    edges: DataFrame, sources: DataFrame, limit: float, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each ``node`` and its ``distance`` to the nearest source ``node``, up to ``limit``.

    Edges are undirected and have a non-negative ``cost``. Another iteration is needed only when a
    shorter path reaches a node that also belongs to another chunk.
    """
    schema = f"node {dict(edges.dtypes)['a']}, distance double, share long"
    edges = materialize(
        edges.groupBy("a", "b", "area")
        .agg(F.min("cost").alias("cost"))
        .hint("rebalance", "area")
        .sortWithinPartitions("area")
        .selectExpr(
            "a", "b", "cost", f"monotonically_increasing_id() div {chunk_size} AS share"
        )
    )
    node_chunks = edges.selectExpr("explode(array(a, b)) AS node", "share").distinct()
    distances = sources.distinct().selectExpr(
        "node", "0D AS distance", "-1L AS found_in"
    )
    while True:
        seeds = materialize(
            distances.filter("found_in IS NOT NULL")
            .join(node_chunks, "node")
            .filter("share <> found_in")
            .select("node", "distance", "share")
        )
        if seeds.isEmpty():
            return distances.drop("found_in")
        updates = (
            edges.join(seeds.select("share").distinct(), "share", "left_semi")
            .groupBy("share")
            .cogroup(seeds.groupBy("share"))
            .applyInArrow(
                lambda chunk, chunk_seeds: local_distances(chunk, chunk_seeds, limit),
                schema,
            )
            .withColumnRenamed("share", "found_in")
        )
        # Already propagated distances have a null found_in, so they win ties against updates.
        candidates = updates.unionByName(
            distances.drop("found_in"), allowMissingColumns=True
        )
        distances = materialize_and_release(
            distances, first_per_key(candidates, ["node"], "distance, found_in")
        )
        release(seeds)


def chain_positions(steps: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return each ``step``, its chain's ``anchor``, and the ``distance`` between their ends.

    Each ``step`` is a numeric ID with a ``length``, an ``area`` and a nullable ``next`` pointer; no
    two steps share a successor. The anchor is the last step of an open chain or the lowest step of
    a cycle. Chains that span chunks are resolved by pointer jumping, in log2(n) iterations.
    """
    schema = """step long, length double, next long, seen double,
                anchor long, is_end boolean, to_anchor double"""
    state = materialize(
        steps.hint("rebalance", "area")
        .sortWithinPartitions("area")
        .select("step", "next", "length")
        .mapInArrow(partial(local_chains, size=chunk_size), schema)
        .withColumn("moved", col("next").isNotNull())
    )
    while not state.filter("moved").isEmpty():
        successors = state.selectExpr("step AS next", "struct(*) AS ahead")
        advanced = (
            state.join(successors, "next")
            .withColumn("moved", expr("ahead.is_end OR ahead.anchor < anchor"))
            .selectExpr(
                "step",
                "length",
                "ahead.next",
                "seen + ahead.seen AS seen",
                "if(moved, ahead.anchor, anchor) AS anchor",
                "ahead.is_end",
                "if(moved, seen + ahead.to_anchor, to_anchor) AS to_anchor",
                "moved",
            )
        )
        finished = state.filter("next IS NULL").withColumn("moved", lit(False))
        state = materialize_and_release(state, advanced.unionByName(finished))
    return state.selectExpr("step", "anchor", "to_anchor - length AS distance")
