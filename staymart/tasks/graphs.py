"""Merging the nodes that one task's edges connect."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

EDGES_PER_BATCH = 1_000_000


def local_roots(
    batches: Iterable[pa.RecordBatch], edges_at_once: int = EDGES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Map each end of the edges to the connected node with the lowest order, a bounded number of edges at a time."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= edges_at_once:
            yield _find_component_roots(pa.Table.from_batches(held))
            held = []
    if held:
        yield _find_component_roots(pa.Table.from_batches(held))


def label_components(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes numbered from 0, the lowest one that the edges connect it to."""
    root = np.arange(nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    ends = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    order = np.empty(len(ends.dictionary), dtype=np.int64)
    order[ends.indices.to_numpy()] = np.concatenate(
        [edges["node_order"], edges["other_order"]]
    )
    by_order = np.argsort(order)
    left, right = np.argsort(by_order)[ends.indices.to_numpy()].reshape(2, -1)
    nodes = ends.dictionary.take(by_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(label_components(left, right, len(order)))}
    )
