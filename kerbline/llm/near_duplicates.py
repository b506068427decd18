"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Documents with identical weighted shingles collapse into one node. Nodes whose signatures match in
a band share a bucket, and edges within buckets are found in two passes:

1. Each node is verified against one pivot. This connects most of a near-duplicate cluster,
   regardless of its size, with one comparison per member.
2. Buckets that still contain multiple components are split into tiles of bounded size. Within a
   tile, signatures of nodes in different components are compared, and candidate pairs are verified
   unless they are already connected by then. No bucket is capped or skipped.

Boilerplate creates hot buckets of dissimilar texts. Before tiling, these buckets are pruned of
nodes that have too many unique shingles to reach the threshold with any other node.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from kerbline.llm.arrays import to_list_array, rebatch_by_size, rebatch_by_key
from kerbline.llm.corpus import select_texts, text_or_empty
from kerbline.llm.probminhash import (
    Bag,
    shingle_bags,
    signatures,
    probability_jaccard,
    similarity_upper_bounds,
)
from kerbline.operators.graph import connected_components
from kerbline.operators.lineage import materialize, materialize_bucketed, release
from kerbline.operators.skew import salted_join

_BLOCK_BYTES = 2 * 2**20
# Fixed load per node, added to its shingle count to bound the number of nodes in a tile.
_NODE_LOAD = 4096
# A bucket is hot if the nodes outside its largest component fill more blocks than this.
_HOT_BUCKET_BLOCKS = 8
# Verify pairs whose signature agreement is up to this many standard deviations below the threshold.
_DEVIATIONS = 5
_ROUNDING_TOLERANCE = 1e-9
# Maximum size, in 64-bit words, of the broadcast bitmap that prefilters texts to avoid a shuffle.
_BITMAP_WORDS = 2**20
_TILE_SCHEMA = "tile long, node long, component long, partners array<long>"


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, a pair at similarity 0.8 shares no bucket with probability 3e-6.
    ``tile_load`` is the number of shingles on each side of a tile; it does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5
    tile_load: int = 2**20

    @property
    def registers(self) -> int:
        """The number of registers in a signature."""
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching registers for a pair to be verified."""
        expected = self.registers * self.threshold
        return expected - _DEVIATIONS * math.sqrt(expected * (1 - self.threshold))


DEFAULT_SIMILARITY = SimilarityConfig()


def _row_key() -> Column:
    """Build a surrogate key from the id and text, since the id alone may be null or duplicated."""
    doc_id = coalesce(col("doc_id").cast("long").cast("string"), lit(""))
    return unhex(md5(concat_ws(":", doc_id, text_or_empty())))


def _with_candidate_flag(df: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    """Add ``is_suspect``, true for each candidate ``key``. No shuffle; allows false positives."""
    word = pmod(xxhash64("key"), lit(_BITMAP_WORDS))
    bit = expr("shiftleft(1L, hash(key) & 63)")
    bitmap = candidate_keys.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    is_candidate = zeroifnull("bits").bitwiseAND(bit) != 0
    joined = df.join(broadcast(bitmap), word == col("word"), "left")
    return joined.select(*df.columns, is_candidate.alias("is_suspect"))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, _BLOCK_BYTES):
        bags = shingle_bags(batch["text"], rule.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "content": [xxh3_128_digest(b"".join(bag)) for bag in bags],
                "load": [
                    min(len(bag.shingles) + _NODE_LOAD, rule.tile_load) for bag in bags
                ],
                "signature": [
                    row.tobytes() for row in signatures(bags, rule.registers)
                ],
            }
        )


def _bucket_members(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``band``, ``size``, ``node`` and ``load`` for non-singleton buckets."""
    width = 2 * rule.band_registers
    banded = nodes.withColumn(
        "band", expr(f"explode(sequence(0, {rule.bands - 1}))")
    ).selectExpr(
        f"xxhash64(band, substring(signature, band * {width} + 1, {width})) AS bucket",
        "band",
        "node",
        "load",
    )
    sizes = materialize(
        banded.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = materialize(banded.join(sizes.hint("merge"), "bucket"))
    release(sizes)
    return members


def _pivot_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Tile each node with the pivot it shares the most buckets with, if they share at least two.

    A bucket's pivot is its most central member: the one with the largest total bucket size.
    """
    centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    pivots = materialize(
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(struct("centrality", "node"))["node"].alias("pivot"))
    )
    assignments = materialize(
        members.join(pivots, "bucket")
        .filter("node <> pivot")
        .groupBy("node", "load", "pivot")
        .count()
        .filter("count > 1")
        .groupBy("node", "load")
        .agg(F.max(struct("count", "pivot"))["pivot"].alias("pivot"))
    )
    tile_counts = assignments.groupBy("pivot").agg(
        ceil(F.sum("load") / tile_load).alias("tiles")
    )
    pivot_rows = tile_counts.withColumn(
        "part", expr("explode(sequence(0L, tiles - 1))")
    )
    member_rows = salted_join(assignments, tile_counts, ["pivot"], ["node"]).selectExpr(
        "xxhash64(pivot, pmod(xxhash64(node), tiles)) AS tile",
        "node",
        "array(pivot) AS partners",
    )
    tiles = member_rows.union(
        pivot_rows.selectExpr("xxhash64(pivot, part)", "pivot", "array()")
    )
    return tiles.withColumn("component", col("node"))


def _plan_bucket_layouts(members: DataFrame, tile_load: int) -> DataFrame:
    """Compute the number of blocks to hash nodes into for each multi-component bucket.

    If a bucket exceeds one block, its ``largest`` component gets separate ``uniform`` blocks,
    numbered after the ``mixed`` blocks that hold the other components.
    """
    return materialize(
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "component")).alias("largest"),
            F.sum("load").alias("total"),
        )
        .filter("total > largest.load")
        .selectExpr(
            "bucket",
            "largest.component AS largest",
            f"int(ceil((total - largest.load) / {tile_load})) AS mixed",
            f"if(total > {tile_load}, int(ceil(largest.load / {tile_load})), 0) AS uniform",
        )
    )


def _compute_shingle_weights(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, _BLOCK_BYTES):
        bags = shingle_bags(batch["text"], rule.shingle_words)
        yield pa.record_batch(
            {
                "shingle": np.concatenate([bag.shingles for bag in bags]).view(
                    np.int64
                ),
                "node": np.repeat(
                    batch["node"].to_numpy(), [len(bag.shingles) for bag in bags]
                ),
                "share": np.concatenate(
                    [bag.weights / bag.weights.sum() for bag in bags]
                ),
            }
        )


def _find_isolated_nodes(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return nodes with too little shared shingle weight to reach the threshold with any other.

    A text's similarity to another is at most the fraction of its weight on their common shingles.
    """
    return (
        texts.mapInArrow(
            partial(_compute_shingle_weights, rule=rule),
            "shingle long, node long, share double",
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"), *(F.min(c).alias(c) for c in ("node", "share"))
        )
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.sum("share").alias("own"))
        .filter(1 - col("own") < rule.threshold - _ROUNDING_TOLERANCE)
    )


def _open_tiles(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Split each bucket so that every pair that could link components is compared in one tile only.

    A tile pairs two blocks, or one block with itself. Uniform blocks all belong to the same
    component, so they are never paired with each other.
    """
    layouts = _plan_bucket_layouts(members, rule.tile_load)
    hot_buckets = layouts.filter(f"mixed > {_HOT_BUCKET_BLOCKS}")
    if not hot_buckets.isEmpty():
        hot_members = materialize(members.join(hot_buckets, "bucket", "left_semi"))
        isolated = hot_members.join(
            _find_isolated_nodes(texts.join(hot_members, "node", "left_semi"), rule),
            "node",
        )
        members = materialize(members.join(isolated, ["bucket", "node"], "left_anti"))
        layouts = _plan_bucket_layouts(members, rule.tile_load)
    is_uniform = "component = largest AND uniform > 0"
    block = (
        f"if({is_uniform}, mixed + pmod(hash(node), uniform), pmod(hash(node), mixed))"
    )
    paired_block = f"explode(sequence(0, if({is_uniform}, mixed, mixed + uniform) - 1))"
    return (
        members.join(layouts, "bucket")
        .selectExpr("*", f"{block} AS block", f"{paired_block} AS facing")
        .selectExpr(
            "xxhash64(bucket, least(block, facing), greatest(block, facing)) AS tile",
            "tinyint(sign(block - facing)) AS side",
            "band",
            "node",
            "component",
        )
    )


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Keep nodes in pairs with enough matching registers, only in the pair's first matching band.

    Rows must be sorted by tile and side. Side -1 is compared with side 1, and each row on side 0
    is compared with the later rows of its tile.
    """
    for batch in rebatch_by_key(batches, "tile"):
        tile, side, band, node, component = (
            batch[name].to_numpy()
            for name in ("tile", "side", "band", "node", "component")
        )
        signature = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
        signature = signature.reshape(len(batch), rule.registers)
        tile_end = np.searchsorted(tile, tile, side="right")
        right_count = np.bincount(tile_end, side > 0).astype(np.int64)[tile_end]
        left = np.flatnonzero(side <= 0)
        right = np.where(side[left] == 0, left + 1, tile_end[left] - right_count[left])
        pairs = [np.zeros((2, 0), np.int64)]
        while (in_tile := right < tile_end[left]).any():
            left, right = left[in_tile], right[in_tile]
            pair = np.stack([left, right])[:, component[left] != component[right]]
            matches = signature[pair[0]] == signature[pair[1]]
            is_likely = np.count_nonzero(matches, axis=1) >= rule.least_agreement
            bands = (
                matches[is_likely]
                .reshape(-1, rule.bands, rule.band_registers)
                .all(axis=2)
            )
            pairs.append(
                pair[:, is_likely][:, bands.argmax(axis=1) == band[pair[0, is_likely]]]
            )
            right = right + 1
        left, right = np.concatenate(pairs, axis=1)
        partners = to_list_array(
            node[right[np.argsort(left)]], np.bincount(left, minlength=len(batch))
        )
        with_partners = batch.select(["tile", "node", "component"]).append_column(
            "partners", partners
        )
        yield with_partners.take(np.union1d(left, right))


def _build_spanning_forest(
    batch: pa.RecordBatch, bags: list[Bag], threshold: float
) -> Iterator[dict]:
    """Yield spanning forest edges over a tile's similar pairs. Rows must be sorted by node."""
    node = batch["node"].to_numpy()
    component = batch["component"].to_numpy().copy()
    for i, partners in enumerate(batch["partners"]):
        candidates = np.searchsorted(node, partners.values.to_numpy())
        candidates = candidates[component[candidates] != component[i]]
        if not candidates.size:
            continue
        bounds = similarity_upper_bounds(bags[i], [bags[j] for j in candidates])
        for j in candidates[bounds >= threshold]:
            if (
                component[j] != component[i]
                and probability_jaccard(bags[i], bags[j]) >= threshold
            ):
                yield {"a": component[i], "b": component[j]}
                component[component == component[i]] = component[j]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(rebatch_by_size(batches, _BLOCK_BYTES), "tile"):
        bags = [
            bag
            for chunk in rebatch_by_size([batch], _BLOCK_BYTES)
            for bag in shingle_bags(chunk["text"], rule.shingle_words)
        ]
        starts = np.unique(batch["tile"].to_numpy(), return_index=True)[1]
        edges = [
            edge
            for tile in map(slice, starts, [*starts[1:], len(batch)])
            for edge in _build_spanning_forest(
                batch[tile], bags[tile], rule.threshold - _ROUNDING_TOLERANCE
            )
        ]
        yield pa.RecordBatch.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )


def _verified_components(
    tiles: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Map each ``component`` linked by a verified pair to the component it is ``merged_into``."""
    edges = (
        materialize(tiles)
        .join(texts.select("node", "key"), "node")
        .join(texts.drop("node").hint("merge"), "key")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(partial(_verify_candidates, rule=rule), "a long, b long")
    )
    components = connected_components(edges.withColumn("area", col("b")))
    return materialize(
        components.selectExpr("node AS component", "component AS merged_into")
    )


def _apply_component_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    merged = coalesce("merged_into", "component")
    return (
        df.join(merges, "component", "left")
        .withColumn("component", merged)
        .drop("merged_into")
    )


def _assign_duplicate_classes(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, ``class_size`` and class representative, ``first``."""
    texts = select_texts(docs, key=_row_key())
    schema = "doc_id long, key binary, content binary, load long, signature binary"
    sketches = materialize(
        texts.mapInArrow(partial(_compute_signatures, rule=rule), schema)
    )
    nodes = materialize(
        sketches.groupBy("content")
        .agg(F.min(struct("key", "load", "signature")).alias("first"))
        .select("content", "first.*", monotonically_increasing_id().alias("node"))
    )
    members = _bucket_members(nodes, rule)
    candidate_nodes = materialize(
        nodes.join(members.hint("merge"), "node", "left_semi")
    )
    prefiltered = (
        _with_candidate_flag(texts, candidate_nodes)
        .filter("is_suspect")
        .dropDuplicates(["key"])
    )
    candidate_texts = materialize_bucketed(
        prefiltered.join(candidate_nodes.hint("merge"), "key").select(
            "key", "node", "text", "size"
        ),
        "key",
    )

    pivot_merges = _verified_components(
        _pivot_tiles(members, rule.tile_load), candidate_texts, rule
    )
    merged_members = materialize(
        _apply_component_merges(
            members.withColumn("component", col("node")), pivot_merges
        )
    )
    candidate_tiles = (
        _open_tiles(merged_members, candidate_texts, rule)
        .join(candidate_nodes.select("node", "signature").hint("merge"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(partial(_filter_candidates, rule=rule), _TILE_SCHEMA)
    )
    pairwise_merges = _verified_components(candidate_tiles, candidate_texts, rule)

    components = nodes.selectExpr("content", "node AS component")
    components = _apply_component_merges(
        _apply_component_merges(components, pivot_merges), pairwise_merges
    )
    assignments = materialize(
        sketches.join(components, "content").select("doc_id", "key", "component")
    )
    release(
        sketches,
        nodes,
        members,
        candidate_nodes,
        candidate_texts,
        pivot_merges,
        merged_members,
        pairwise_merges,
    )
    first = F.min(struct(isnull("doc_id").alias("is_null"), "doc_id", "key"))
    classes = assignments.groupBy("component").agg(
        first.alias("first"), count("*").alias("class_size")
    )
    return assignments.join(materialize(classes), "component")


def near_duplicate_classes(
    docs: DataFrame, rule: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for every row.

    A class is a connected component of pairs whose exact probability Jaccard similarity, over
    count-weighted word shingles, meets the threshold. Its id is its lowest ``doc_id``.

    Case and whitespace are normalised. A text shorter than a shingle matches only the same words,
    so null, empty and blank texts form one class. Rows with duplicate or null ids are each assigned
    by their own text. Other columns are ignored, and empty input produces an empty result.
    """
    return _assign_duplicate_classes(docs, rule).selectExpr(
        "doc_id", "first.doc_id AS class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate each class to the row with the lowest ``doc_id``, preserving all columns.

    If several rows have that id, only one is kept. A row with a null id is kept only if its class
    has no non-null id.
    """
    duplicates = materialize(
        _assign_duplicate_classes(docs, rule).filter("class_size > 1")
    )
    flagged = _with_candidate_flag(
        docs.select(struct("*").alias("doc"), _row_key().alias("key")), duplicates
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    deduplicated = (
        flagged.filter("is_suspect")
        .withColumn("tie", xxhash64(col("doc").cast("string")))
        .withColumn("place", row_number)
        .filter("place = 1")
        .join(
            duplicates.filter("key <> first.key").select("key").distinct(),
            "key",
            "left_anti",
        )
    )
    return (
        flagged.filter("NOT is_suspect")
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )
