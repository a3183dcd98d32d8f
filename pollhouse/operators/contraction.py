"""Partition-local graph contraction for :mod:`pollhouse.operators.components`."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Approximate size limit of a task's edge buffer. Chunking is safe because any edge subset can be contracted on its own.
CHUNK_BYTES = 128 * 2**20

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` to its ``root``: the node with the lowest priority value in its local connected component.

    Input batches have the columns ``src``, ``dst``, ``src_priority`` and ``dst_priority``.
    """
    for edges in _rebatch(batches):
        endpoints = pa.concat_arrays(
            [*edges["src"].chunks, *edges["dst"].chunks]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), dtype=np.int64)
        priorities[codes] = np.concatenate(
            [edges["src_priority"].to_numpy(), edges["dst_priority"].to_numpy()]
        )
        priority_order = np.argsort(priorities)
        nodes = endpoints.dictionary.take(priority_order)
        src, dst = np.split(np.argsort(priority_order)[codes], 2)
        yield pa.record_batch(
            {"node": nodes, "root": nodes.take(_label_components(src, dst, len(nodes)))}
        )


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
