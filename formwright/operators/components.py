"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formwright.operators.joins import join_on
from formwright.operators.relational import aggregate, extend, select
from formwright.sources.scratch import materialize, materialize_with_metrics

# Number of edges that a task contracts per batch: 8 MB including ranks.
BATCH_EDGES = 2**18


def connected_components(edges: DataFrame, batch_edges: int = BATCH_EDGES) -> DataFrame:
    """Return ``node, component`` for every node in ``edges`` (integer ``src`` and ``dst`` columns).

    Each iteration contracts the nodes that are connected within a batch of edges, then continues
    on the contracted graph. A node is assigned to the lowest-ranked node that it reaches in any
    batch. Ranks are hashes reseeded on every iteration, so even a long chain shrinks by a constant
    factor each time (Lacki et al., "Connected components at scale via local contractions", 2018).

    Sparse batches contract poorly, so the remaining edges are repartitioned to about
    ``batch_edges`` per partition. Once they fit in a single batch, one final iteration is enough.
    """
    levels = []
    while True:
        stars = materialize(_local_stars(edges, len(levels), batch_edges))
        parents, n_remaining_edges = _choose_parents(stars)
        levels.append(parents)
        if not n_remaining_edges:
            break
        endpoints = join_on(stars, parents.toDF("node", "src"), ["node"])
        endpoints = join_on(endpoints, parents.toDF("root", "dst"), ["root"])
        edges = select(endpoints, ["src", "dst"]).filter("src <> dst").distinct()
        edges = edges.repartition(math.ceil(n_remaining_edges / batch_edges))
        if n_remaining_edges <= batch_edges:
            stars = _local_stars(edges, len(levels), batch_edges)
            levels.append(materialize(select(stars, ["node"], component="root")))
            break

    components = levels.pop()
    for parents in reversed(levels):
        joined = join_on(
            parents, components.toDF("component", "_top"), ["component"], "left"
        )
        components = select(joined, ["node"], component="coalesce(_top, component)")
    return components


def _choose_parents(stars: DataFrame) -> tuple[DataFrame, int]:
    """Return each node's lowest-ranked root as ``component`` and an upper bound on remaining edges.

    Only a node with multiple roots contributes edges to the contracted graph: at most one per star
    that contains it, plus one shared by all nodes that have it as their root.
    """
    parents = aggregate(
        stars,
        ["node"],
        component="min_by(root, struct(rank, root))",
        _edges="IF(min(root) < max(root), count(*) + 1, 0)",
    )
    parents, metrics = materialize_with_metrics(parents, edges="sum(_edges)")
    return parents.drop("_edges"), metrics.get("edges") or 0


def _local_stars(edges: DataFrame, seed: int, batch_edges: int) -> DataFrame:
    """Return ``node, root, rank``, where ``root`` is the lowest-ranked reachable node per batch."""

    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += len(batch)
            if n_edges >= batch_edges:
                yield pa.Table.from_batches(buffer)
                buffer, n_edges = [], 0
        if n_edges:
            yield pa.Table.from_batches(buffer)

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            src, dst, src_rank, dst_rank = (
                column.to_numpy() for column in batch.columns
            )
            nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
            ranks = np.empty_like(nodes)
            ranks[endpoints] = np.append(src_rank, dst_rank)
            order = np.argsort(ranks, kind="stable")
            nodes = nodes[order]
            ranks = ranks[order]
            endpoints = np.argsort(order)[endpoints].reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "rank": ranks[root]}
            )

    ranked_edges = extend(
        select(edges, src="CAST(src AS BIGINT)", dst="CAST(dst AS BIGINT)"),
        src_rank=f"xxhash64(src, {seed})",
        dst_rank=f"xxhash64(dst, {seed})",
    )
    return ranked_edges.mapInArrow(find_roots, "node bigint, root bigint, rank bigint")
