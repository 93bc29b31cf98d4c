"""Per-task routines for the embedding similarity search, operating on Arrow batches of unit vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from txnscore.llm.buckets import Records, joined, run_starts

_HYPERPLANES = 48
_AUDIT_ROWS = 1024


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Neighbour lists start at size ``neighbours`` and double up to ``longest``.

    A task compares at most ``block`` vectors pairwise at a time. A sample of ``audited`` nodes is
    broadcast for a brute-force recall check, which must reach ``recall`` within ``attempts`` tries.
    """

    neighbours: int = 8
    longest: int = 32
    projections: int = 6
    block: int = 512
    audited: int = 2048
    recall: float = 0.98
    attempts: int = 8
    seed: int = 0


def sign_codes(
    batches: Iterator[pa.RecordBatch], seed: tuple[int, int], projections: int
) -> Iterator[pa.RecordBatch]:
    """Add a ``codes`` column with one random-hyperplane LSH signature per projection."""
    for batch in batches:
        for _, rows in _group_by_space(pa.table(batch)):
            vectors = _to_matrix(rows)
            shape = (projections, vectors.shape[1], _HYPERPLANES)
            signs = vectors @ np.random.default_rng(seed).standard_normal(shape) > 0
            codes = signs @ (1 << np.arange(_HYPERPLANES))
            yield from rows.append_column("codes", pa.array(list(codes.T))).to_batches()


def local_joins(
    batches: Iterator[pa.RecordBatch], threshold: float, descent: NNDescentConfig
) -> Iterator[pa.RecordBatch]:
    """Compare nodes that share a ``host``, block by block. Input must be sorted by ``host``."""
    pending = []
    for batch in chain(batches, [None]):
        if not (chunks := pending + ([] if batch is None else [batch])):
            return
        rows = pa.concat_batches(chunks)
        host_offsets = np.append(run_starts(rows["host"].to_numpy()), len(rows))
        bounds = [
            i for a, b in pairwise(host_offsets) for i in range(a, b, descent.block)
        ]
        bounds += [len(rows)] if batch is None else []
        pending = [rows[bounds[-1] :]]

        nodes, floors = rows["node"].to_numpy(), rows["floor"].to_numpy()
        values, offsets = (
            rows["vector"].values.to_numpy(),
            rows["vector"].offsets.to_numpy(),
        )
        edges = [
            _candidate_edges(
                nodes[start:end],
                values[offsets[start] : offsets[end]].reshape(end - start, -1),
                floors[start:end],
                threshold,
                descent,
            )
            for start, end in pairwise(bounds)
        ]
        if edges:
            yield pa.record_batch(joined(edges))


def tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Count the links from the nodes on side 0 of a tile to those on side 1.

    Each linked node on either side also gets a ``head``, the representative of its connected
    component in the tile. One row per node thus preserves connectivity without emitting every link.
    """
    is_left = tile["side"].to_numpy() == 0
    left = tile.filter(is_left)
    right = tile.filter(~is_left)
    adjacency = _link_matrix(left, right, threshold)
    nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
    counts = np.pad(adjacency @ right["copies"].to_numpy(), (0, len(right)))
    roots = _bipartite_components(adjacency)
    linked = roots >= 0
    return pa.table(
        {"node": nodes[linked], "links": counts[linked], "head": nodes[roots[linked]]}
    )


def sample_links(
    batches: Iterator[pa.RecordBatch], queries: Broadcast[pa.Table], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compute the exact link count (``due``) from each query node to this partition's nodes."""
    query_groups = dict(_group_by_space(queries.value))
    counts = {
        space: np.zeros(len(group), np.int64) for space, group in query_groups.items()
    }
    for batch in batches:
        for space, candidates in _group_by_space(pa.table(batch)):
            for block in (
                candidates.to_batches(_AUDIT_ROWS) if space in query_groups else ()
            ):
                counts[space] += _link_counts(
                    query_groups[space], pa.table(block), threshold
                )
    for space, group in query_groups.items():
        yield pa.record_batch({"node": group["node"].to_numpy(), "due": counts[space]})


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _group_by_space(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    sorted_rows = rows.sort_by("space")
    spaces = sorted_rows["space"].to_numpy()
    starts = run_starts(spaces)
    for start, end in zip(starts, [*starts[1:], len(spaces)]):
        yield spaces[start], sorted_rows[start:end]


def _link_counts(left: pa.Table, right: pa.Table, threshold: float) -> np.ndarray:
    """For each left node, sum the ``copies`` of the right nodes linked to it."""
    return _link_matrix(left, right, threshold) @ right["copies"].to_numpy()


def _link_matrix(left: pa.Table, right: pa.Table, threshold: float) -> np.ndarray:
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)), bool)
    adjacency = _to_matrix(left) @ _to_matrix(right).T >= threshold
    return adjacency & (left["node"].to_numpy()[:, None] != right["node"].to_numpy())


def _bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row, then each column, with its component's lowest row index, or -1 if isolated."""
    row_labels, column_labels = (np.full(size, -1) for size in adjacency.shape)
    for root in adjacency.any(axis=1).nonzero()[0]:
        rows = [root] if row_labels[root] < 0 else []
        while len(rows):
            row_labels[rows] = root
            columns = adjacency[rows].any(axis=0) & (column_labels < 0)
            column_labels[columns] = root
            rows = (adjacency[:, columns].any(axis=1) & (row_labels < 0)).nonzero()[0]
    return np.concatenate([row_labels, column_labels])


def _candidate_edges(
    nodes: np.ndarray,
    vectors: np.ndarray,
    floors: np.ndarray,
    threshold: float,
    descent: NNDescentConfig,
) -> Records:
    """Return the edges within a block that qualify for a node's neighbour list."""
    id_order = nodes.argsort()
    cosines = vectors @ vectors[id_order].T
    cosines[id_order, np.arange(len(nodes))] = -np.inf
    top_k = np.argsort(-np.minimum(cosines, threshold), kind="stable")[
        :, : descent.longest
    ]
    cosines = np.take_along_axis(cosines, top_k, axis=1)
    is_nearest = np.arange(top_k.shape[1]) < descent.neighbours
    row, rank = (
        (cosines >= threshold) | is_nearest & (cosines > floors[:, None])
    ).nonzero()
    neighbours = nodes[id_order][top_k[row, rank]]
    return {"node": nodes[row], "other": neighbours, "cosine": cosines[row, rank]}
