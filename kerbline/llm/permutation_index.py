"""Nearest neighbours from a permutation index (Amato and Savino, 2008).

Vectors that lie close together see a set of pivots in nearly the same order. Each vector is
represented by its nearest pivots, and posted in their inverted files with the place it gives them.
A query reads the files of its own nearest pivots, ranks the vectors there by Spearman's footrule,
and measures the true distance to the best of them. The footrule can misplace a neighbour, above all
in or beside a dense clump, so an exact search goes on to every vector that its distance from its
nearest pivot does not rule out.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, lit, xxhash64

from kerbline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from kerbline.llm.vectors import (
    QUERY_BLOCK,
    SHARD_ROWS,
    as_matrix,
    top_k_per_query,
    deduplicate_queries,
    hash_partition_id,
    num_partitions_for,
    as_aligned_matrices,
    search_shards,
    filter_valid_vectors,
)
from kerbline.operators.lineage import materialize

NUM_PIVOTS = 2048
PREFIX_LENGTH = 128
RERANK_CANDIDATES = 512

_BATCH_ROWS = 1024
# Bounds are loosened by this share of their terms, lest rounding rule out a neighbour.
_ROUNDING_TOLERANCE = 1e-9
# A shard has a row for each of its vectors and one for each pivot's inverted file, in which a
# member is the number of a vector in the order of the shard.
_ENTRIES_SCHEMA = """shard int, number int, vec_id long, embedding array<double>,
              members array<int>, places array<smallint>"""


class PermutationIndex(NamedTuple):
    """The pivots, how many of them represent a vector, and the stored ``entries`` of the shards."""

    pivots: np.ndarray
    prefix: int
    shards: int
    entries: DataFrame


def _filter_searchable_vectors(vectors: DataFrame) -> DataFrame:
    real = filter_valid_vectors(vectors).withColumn(
        "embedding", col("embedding").cast("array<double>")
    )
    return real.filter("exists(embedding, x -> x <> 0)")


def _select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Each next pivot is the one farthest from all earlier ones, so a dense clump gets few."""
    squares = (sample**2).sum(axis=1)
    gaps = np.full(len(sample), np.inf)
    chosen = []
    for _ in range(min(count, len(sample))):
        chosen.append(newest := gaps.argmax())
        gaps = np.minimum(
            gaps, squares + squares[newest] - 2 * (sample @ sample[newest])
        )
    return sample[chosen]


def _nearest_pivots(points: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """For each point, the numbers of its nearest pivots, nearest first."""
    width = min(points.shape[1], pivots.shape[1])
    squares, nearest = (pivots**2).sum(axis=1), []
    for first in range(0, len(points), _BATCH_ROWS):
        distances = (
            squares - 2 * points[first : first + _BATCH_ROWS, :width] @ pivots.T[:width]
        )
        chosen = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        order = np.argsort(np.take_along_axis(distances, chosen, axis=1), axis=1)
        nearest.append(np.take_along_axis(chosen, order, axis=1))
    return np.concatenate(nearest)


def _index_shard(rows: pa.Table, pivots: np.ndarray, prefix: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    nearest = _nearest_pivots(as_matrix(rows["embedding"]), pivots, prefix).ravel()
    member, place = np.divmod(np.argsort(nearest, kind="stable"), prefix)
    sizes = np.bincount(nearest, minlength=len(pivots))
    files = {
        "shard": pa.repeat(rows["shard"][0], len(pivots)),
        "number": np.arange(len(pivots), dtype=np.int32),
        "members": to_list_array(member.astype(np.int32), sizes),
        "places": to_list_array(place.astype(np.int16), sizes),
    }
    numbered = rows.append_column(
        "number", pa.array(np.arange(len(rows), dtype=np.int32))
    )
    return pa.concat_tables([numbered, pa.table(files)], promote_options="default")


def build_index(
    vectors: DataFrame,
    pivots: int = NUM_PIVOTS,
    prefix: int = PREFIX_LENGTH,
    shard_rows: int = SHARD_ROWS,
) -> PermutationIndex:
    """Index every row of ``vec_id`` and ``embedding`` under its ``prefix`` nearest pivots.

    The ``pivots`` are chosen among twice as many rows, drawn by a hash of their ids; only these
    are collected. Rows with a null id, a null or zero vector or a null or non-finite
    component take no part. Shorter vectors are filled up with zeros; other columns are ignored.
    """
    vectors = _filter_searchable_vectors(vectors)
    drawn = vectors.orderBy(xxhash64("vec_id"), "embedding").limit(2 * pivots).toArrow()
    chosen = _select_farthest_pivots(
        np.unique(as_matrix(drawn["embedding"]), axis=0), pivots
    )
    prefix, shards = min(prefix, len(chosen)), num_partitions_for(vectors, shard_rows)
    entries = (
        vectors.withColumn("shard", hash_partition_id("vec_id", shards))
        .groupBy("shard")
        .applyInArrow(lambda rows: _index_shard(rows, chosen, prefix), _ENTRIES_SCHEMA)
    )
    return PermutationIndex(chosen, prefix, shards, materialize(entries, "zstd"))


def _search_shard(
    entries: pa.Table,
    block: pa.Table,
    pivots: np.ndarray,
    prefix: int,
    k: int,
    rerank: int | None,
    exact: bool,
) -> pa.Table:
    """A pivot missing from a list counts as placed right after it, at ``prefix``.

    Two lists without a common pivot are then at footrule distance prefix * (prefix + 1), and each
    common pivot, at places a and b, takes 2 * (prefix - max(a, b)) off that.
    """
    rows = entries.filter(entries["vec_id"].is_valid()).sort_by("number")
    files = entries.filter(entries["vec_id"].is_null()).sort_by("number")
    members, places = (
        pc.list_flatten(files[name]).to_numpy() for name in ("members", "places")
    )
    sizes = pc.list_value_length(files["members"]).to_numpy()
    starts = lengths_to_offsets(sizes)
    ids = rows["vec_id"].to_numpy()
    points, queries = as_aligned_matrices(rows, block)
    # The triangle inequality holds for any third point, so pivots may be cut to the shard's width.
    anchors = np.pad(pivots, ((0, 0), (0, points.shape[1])))[:, : points.shape[1]]
    anchor_of = parent_indices(sizes)[places == 0][np.argsort(members[places == 0])]
    radii = np.linalg.norm(points - anchors[anchor_of], axis=1)

    def by_footrule(nearest: np.ndarray, others: np.ndarray) -> np.ndarray:
        read = concat_ranges(starts[nearest], sizes[nearest])
        later = np.maximum(
            places[read], np.arange(prefix, dtype=np.int16).repeat(sizes[nearest])
        )
        footrule = prefix * (prefix + 1) - 2 * np.bincount(
            members[read], prefix - later, len(ids)
        )
        last = np.partition(footrule[others], rerank - 1)[rerank - 1]
        # Among lists as alike as those of near copies, the footrule says little about distance.
        return others[footrule[others] <= max(last, prefix * (prefix + 1) / 4)]

    def out_of_reach(query: np.ndarray, reach: float) -> np.ndarray:
        away = np.linalg.norm(anchors - query, axis=1)[anchor_of]
        return np.abs(away - radii) - _ROUNDING_TOLERANCE * (away + radii) > reach

    def closest(
        query: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        parts = np.array_split(candidates, len(candidates) // _BATCH_ROWS + 1)
        distances = np.concatenate(
            [np.linalg.norm(points[part] - query, axis=1) for part in parts]
        )
        best = np.lexsort((candidates, distances))[:k]
        return candidates[best], distances[best]

    found = []
    asked = (
        block["query_id"].to_numpy(),
        queries,
        _nearest_pivots(queries, pivots, prefix),
    )
    for query_id, query, nearest in zip(*asked, strict=True):
        is_open = ids != query_id
        candidates = np.flatnonzero(is_open)
        if rerank is not None and rerank < len(candidates):
            candidates = by_footrule(nearest, candidates)
        best, distances = closest(query, candidates)
        is_open[candidates] = False
        if exact and is_open.any():
            rest = np.flatnonzero(
                is_open & ~out_of_reach(query, distances.max(initial=0))
            )
            best, distances = closest(query, np.concatenate([best, rest]))
        found.append((np.full(len(best), query_id), ids[best], distances))
    columns = [np.concatenate(column) for column in zip(*found, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    rerank: int | None = RERANK_CANDIDATES,
    query_block: int = QUERY_BLOCK,
    exact: bool = False,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k nearest found for each query.

    The score is the Euclidean distance in double precision, measured to the ``rerank`` vectors of
    each shard that the footrule puts first, to all that tie with them, and to all within a quarter
    of the largest footrule; None measures every vector, which is brute force. With ``exact``, the
    others are measured too unless the triangle inequality puts them beyond the kth found, so no
    neighbour is lost. That rules out few where vectors spread evenly over many dimensions.

    A query never finds its own id, ties go to the smaller id, and a query with fewer than k
    candidates gets them all. Queries are usable as in ``build_index``. Repeated rows are separate
    candidates but one query, and an empty table gives an empty result.
    """
    queries = materialize(deduplicate_queries(_filter_searchable_vectors(queries)))
    rerank = None if rerank is None else max(rerank, k)
    search = partial(
        _search_shard,
        pivots=index.pivots,
        prefix=index.prefix,
        k=k,
        rerank=rerank,
        exact=exact,
    )
    blocks = num_partitions_for(queries, query_block)
    found = search_shards(
        index.entries, range(index.shards), queries, blocks, search, "double"
    )
    return top_k_per_query(found, k, asc("score"))


def measure_recall(
    index: PermutationIndex, queries: DataFrame, k: int, rerank: int = RERANK_CANDIDATES
) -> float:
    """The share of the true k nearest that a search without ``exact`` finds; 1 if none exist."""
    found = (
        nearest_neighbours(index, queries, k, rerank)
        .select("query_id", "vec_id")
        .distinct()
    )
    marked = found.withColumn("is_found", lit(1))
    truth = nearest_neighbours(index, queries, k, None).join(
        marked, found.columns, "left"
    )
    return truth.selectExpr(
        "coalesce(try_divide(count(is_found), count(*)), 1D)"
    ).first()[0]
