"""Task-local algorithms on bounded chunks of a graph; ``graph`` merges their results."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _concat_columns(*columns: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays([chunk for column in columns for chunk in column.chunks])


def _encode_nodes(*columns: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the columns, returning the distinct nodes and each value's index."""
    encoded = _concat_columns(*columns).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, size):
            buffer.append(batch.slice(offset, size))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def local_roots(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, map every node to the lowest-priority node in its component."""
    for edges in _iter_chunks(batches, size):
        nodes, endpoints = _encode_nodes(edges["a"], edges["b"])
        priority = np.empty(len(nodes), np.int64)
        priority[endpoints] = _concat_columns(
            edges["a_priority"], edges["b_priority"]
        ).to_numpy()
        priority_order = np.argsort(priority)
        nodes = nodes.take(priority_order)
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})


def local_distances(edges: pa.Table, seeds: pa.Table, limit: float) -> pa.Table:
    """Return the shortest distance from the seeds to each node in one chunk, up to ``limit``."""
    if not seeds.num_rows:
        return seeds
    nodes, node_indices = _encode_nodes(edges["a"], edges["b"], seeds["node"])
    a, b, frontier = np.split(node_indices, [edges.num_rows, 2 * edges.num_rows])
    src_order = np.argsort(np.concatenate([a, b]))
    src = np.concatenate([a, b])[src_order]
    dst = np.concatenate([b, a])[src_order]
    cost = np.tile(edges["cost"].to_numpy(), 2)[src_order]
    arc_offsets = np.searchsorted(src, np.arange(len(nodes) + 1))
    dist = np.full(len(nodes), np.inf)
    dist[frontier] = seeds["distance"].to_numpy()
    while frontier.size:
        degree = arc_offsets[frontier + 1] - arc_offsets[frontier]
        arcs = np.repeat(arc_offsets[frontier + 1] - degree.cumsum(), degree)
        arcs += np.arange(arcs.size)
        candidate_dist = dist[src[arcs]] + cost[arcs]
        is_shorter = (candidate_dist < dist[dst[arcs]]) & (candidate_dist <= limit)
        np.minimum.at(dist, dst[arcs][is_shorter], candidate_dist[is_shorter])
        frontier = np.unique(dst[arcs][is_shorter])
    reached = np.flatnonzero(np.isfinite(dist))
    chunk_ids = pa.repeat(seeds["share"][0], reached.size)
    return pa.table(
        {"node": nodes.take(reached), "distance": dist[reached], "share": chunk_ids}
    )


def local_chains(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of steps, follow every chain until it ends, cycles or leaves the chunk.

    Each output row has the advanced ``next`` pointer, the length traversed (``seen``), and the
    ``anchor`` so far: the chain's end if it was reached, otherwise the lowest step visited.
    """
    for steps in _iter_chunks(batches, size):
        next_idx = (
            pc.index_in(steps["next"], steps["step"]).fill_null(-1).to_numpy().copy()
        )
        anchor = steps["step"].to_numpy().copy()
        traversed = steps["length"].to_numpy().copy()
        is_end = steps["next"].is_null().to_numpy()
        to_anchor = traversed.copy()
        last_idx = np.arange(steps.num_rows)
        for _ in range(steps.num_rows.bit_length()):
            src = np.flatnonzero(next_idx >= 0)
            dst = next_idx[src]
            has_new_anchor = is_end[dst] | (anchor[dst] < anchor[src])
            to_anchor[src] = np.where(
                has_new_anchor, traversed[src] + to_anchor[dst], to_anchor[src]
            )
            anchor[src] = np.where(has_new_anchor, anchor[dst], anchor[src])
            traversed[src] += traversed[dst]
            is_end[src], last_idx[src], next_idx[src] = (
                is_end[dst],
                last_idx[dst],
                next_idx[dst],
            )
        output_columns = {
            "step": steps["step"],
            "length": steps["length"],
            "next": steps["next"].take(last_idx),
            "seen": traversed,
            "anchor": anchor,
            "is_end": is_end,
            "to_anchor": to_anchor,
        }
        yield from pa.table(output_columns).to_batches()
