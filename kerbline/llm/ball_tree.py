"""Branch-and-bound maximum inner product search over a ball tree (Ram and Gray, 2012)."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128

_INT64 = np.iinfo(np.int64)
# Relative padding added to each radius so that rounding error never prunes a tie.
_ROUNDING_TOLERANCE = 1e-9


class Ball(NamedTuple):
    """A tree node bounding the points indexed by ``members``; a leaf has no children."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: tuple


def build_tree(points: np.ndarray, leaf_size: int = LEAF_SIZE) -> Ball:
    """Build a ball tree by recursive median splits along the axis between two distant points."""

    def build_node(members: np.ndarray) -> Ball:
        node_points = points[members].astype(np.float64)
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        radius = distances.max() + _ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(members) <= leaf_size:
            return Ball(centre, radius, members, ())
        pivot_a = node_points[distances.argmax()]
        pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            members[np.argsort(node_points @ (pivot_a - pivot_b))], 2
        )
        return Ball(centre, radius, members, tuple(map(build_node, halves)))

    return build_node(np.arange(len(points)))


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products; integer results are exact and clamped to the int64 range."""
    left = queries.astype(np.float64)
    right = points.astype(np.float64)
    magnitude_bound = np.abs(left).sum(axis=1).max() * np.abs(right).max()
    if queries.dtype.kind == "f" or magnitude_bound < 2.0**53:
        return (left @ right.T).astype(queries.dtype)
    exact = queries.astype(object) @ points.astype(object).T
    return exact.clip(_INT64.min, _INT64.max).astype(np.int64)


def outranks_threshold(
    scores: np.ndarray, ids: np.ndarray, threshold: np.ndarray, threshold_id: np.ndarray
) -> np.ndarray:
    """Return a mask of results that outrank their row's threshold, breaking ties by smaller id."""
    return (scores > threshold[:, None]) | (
        (scores == threshold[:, None]) & (ids < threshold_id[:, None])
    )


class TopKResults:
    """Running top-k ``scores`` and ``ids`` per query, initialized to k copies of its threshold."""

    def __init__(self, threshold: np.ndarray, threshold_id: np.ndarray, k: int):
        self.scores = np.tile(threshold[:, None], k)
        self.ids = np.tile(threshold_id[:, None], k)

    def offer(
        self,
        active_idx: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        mask: np.ndarray,
    ):
        """Merge results selected by ``mask`` into the top k; rows correspond to ``active_idx``."""
        k = self.ids.shape[1]
        kth = self.scores[active_idx, -1], self.ids[active_idx, -1]
        row, column = np.nonzero(mask & outranks_threshold(scores, ids, *kth))
        updated_idx = np.unique(active_idx[row])
        query_idx = np.concatenate([np.repeat(updated_idx, k), active_idx[row]])
        scores = np.concatenate([self.scores[updated_idx].ravel(), scores[row, column]])
        ids = np.concatenate([self.ids[updated_idx].ravel(), ids[column]])
        ascending_order = np.lexsort((~ids, scores, query_idx))
        ends = np.searchsorted(query_idx[ascending_order], updated_idx, side="right")
        top_k_idx = ascending_order[ends[:, None] - 1 - np.arange(k)]
        self.scores[updated_idx], self.ids[updated_idx] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )


def search_tree(
    tree: Ball,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    top_k: TopKResults,
) -> int:
    """Search the tree, update ``top_k`` in place and return the number of query-point pairs scored.

    A node's scores are bounded above by q . centre + |q| * radius. Nodes are visited best-first by
    that bound averaged over the active queries, and are pruned for any query whose kth score
    exceeds its bound.
    """
    float_queries = queries.astype(np.float64)
    norms = np.linalg.norm(float_queries, axis=1)
    tiebreaker = count()
    min_score = -np.inf if queries.dtype.kind == "f" else float(_INT64.min)
    heap = [
        (
            0.0,
            next(tiebreaker),
            tree,
            np.arange(len(queries)),
            np.full(len(queries), np.inf),
        )
    ]
    num_products = 0
    while heap:
        _, _, node, active_idx, bounds = heapq.heappop(heap)
        active_idx = active_idx[
            np.maximum(bounds, min_score) >= top_k.scores[active_idx, -1]
        ]
        if not active_idx.size:
            continue
        for child in node.children:
            bounds = (
                float_queries[active_idx] @ child.centre
                + norms[active_idx] * child.radius
            )
            heapq.heappush(
                heap, (-bounds.mean(), next(tiebreaker), child, active_idx, bounds)
            )
        if not node.children:
            scores = _inner_products(queries[active_idx], points[node.members])
            leaf_ids = ids[node.members]
            top_k.offer(
                active_idx, scores, leaf_ids, leaf_ids != query_ids[active_idx, None]
            )
            num_products += scores.size
    return num_products
