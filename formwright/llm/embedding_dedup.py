"""Group near-duplicate embeddings with a pivot-permutation index (Tellez, Chavez and Navarro,
"Succinct nearest neighbor search", 2013).

A vector's *signature* lists its nearest pivots in order. The vector is added to the posting lists
of the first few. Two vectors in the same posting list are a candidate pair if their signatures
share enough pivots, and candidates are verified by exact cosine similarity.

Each posting list is compared in tiles of bounded size, each within a single task. A tile emits one
row per linked vector: its link count and the root of its local component. Pairs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from formwright.llm import arrays
from formwright.llm.frames import (
    NewColumns,
    annotate,
    split_batches,
    stage,
    stage_with_metrics,
)
from formwright.operators.components import connected_components
from formwright.sources.scratch import short_lived_tables

# Max elements in a pivot or query matrix, as each is collected to the driver and sent to all tasks.
MAX_COMPONENTS = 2**22

VALID_VECTOR_FILTER = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


@dataclass(frozen=True)
class PivotIndex:
    """Pivot index parameters. Raising ``lists`` or lowering ``shared`` improves recall.

    The angle between pivots is at least ``spacing`` times the maximum angle between linked vectors.
    Otherwise a large cluster of near-duplicates would contain many pivots, and noise would scatter
    it across their posting lists.
    """

    signature: int = 16
    lists: int = 6
    shared: int = 3
    pivots_per_root: float = 4
    max_pivots: int = 2**15
    spacing: float = 2
    tile: int = 512


def link_embeddings(
    vectors: DataFrame, threshold: float = 0.93, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Group near-duplicate vectors and return ``vec_id, n_links, component_id, kept`` per row.

    Vectors with the same ``label`` and dimension are linked if the index selects them as candidates
    and their double-precision cosine similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and the row with that id is marked ``kept``. Every row
    is indexed. Pivots come from a sample of ``pivots_per_root`` times the square root of the vector
    count, capped at ``max_pivots``.

    Rows with a null label are never linked, nor are vectors that are null, empty, zero or contain a
    null or non-finite element. Identical vectors, including duplicate rows, link to each other. A
    row with a null id is kept only if all ids in its group are null. Other columns are ignored.
    """
    content_hash = struct(
        xxhash64("label", "embedding"), xxhash64(lit(1), "embedding", "label")
    )
    rows = vectors.select("vec_id", "label", "embedding")
    rows = rows.withColumn("content", when(expr(VALID_VECTOR_FILTER), content_hash))
    valid = rows.filter("content IS NOT NULL")
    invalid = rows.filter("content IS NULL")
    with short_lived_tables(vectors.sparkSession):
        distinct = valid.groupBy("content", "label", "embedding").agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        nodes, metrics = stage_with_metrics(
            distinct.withColumn("node", monotonically_increasing_id()),
            count="count(*)",
            length="max(size(embedding))",
        )
        sample = _sample_vectors(nodes, metrics["count"], metrics["length"], index)
        pivots = _select_spaced_pivots(
            sample, min(index.spacing * math.acos(threshold), math.pi)
        )
        tile_links = stage(
            _compare_candidates(
                stage(_with_signatures(nodes, pivots, index)), threshold, index
            )
        )

        link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
        edges = (
            tile_links.filter("node <> root")
            .selectExpr("node AS src", "root AS dst")
            .distinct()
        )
        nodes = nodes.join(link_counts, "node", "left").join(
            connected_components(edges), "node", "left"
        )
        nodes = nodes.selectExpr(
            "content",
            "first_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
        nodes = stage(nodes)
        component_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        assignments = stage(nodes.join(stage(component_ids), "component"), lasting=True)
    linked = valid.join(assignments, "content").select(
        "vec_id", "n_links", "component_id"
    )
    result = linked.union(invalid.select("vec_id", lit(0), "vec_id"))
    return result.withColumn("kept", expr("vec_id <=> component_id"))


def measure_recall(
    vectors: DataFrame,
    linked: DataFrame,
    threshold: float = 0.93,
    sample_every: int = 50,
) -> float:
    """Return the fraction of true links that ``link_embeddings`` found for a sample of queries.

    Rows whose id is divisible by ``sample_every`` are the queries. They are compared with all rows
    by brute force, in blocks. Ids must be unique. Recall is 1 if there are no true links.
    """
    group = xxhash64("label", F.size("embedding")).alias("group")
    valid = vectors.filter(VALID_VECTOR_FILTER).select("vec_id", group, "embedding")
    queries = valid.filter(col("vec_id") % sample_every == 0)
    n_queries, dim = queries.agg(count("*"), F.max(F.size("embedding"))).first()
    n_blocks = math.ceil(n_queries * (dim or 0) / MAX_COMPONENTS)
    n_true = -n_queries
    for block_id in range(n_blocks):
        block = queries.filter(
            pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id
        ).toArrow()
        query_groups, query_vectors = block["group"].to_numpy(), _normalize_vectors(
            block["embedding"], dim
        )

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(
                batches, "embedding", _batch_size(query_vectors)
            ):
                is_similar = (
                    _normalize_vectors(batch["embedding"], dim) @ query_vectors.T
                    >= threshold
                )
                same_group = batch["group"].to_numpy()[:, None] == query_groups
                yield pa.record_batch({"links": [(is_similar & same_group).sum()]})

        n_true += (
            valid.mapInArrow(count_links, "links long").agg(F.sum("links")).first()[0]
        )
    n_found = (
        linked.filter(col("vec_id") % sample_every == 0)
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return n_found / n_true if n_true else 1.0


def _normalize_vectors(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize the vectors and zero-pad or truncate them to ``dim`` dimensions."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), sizes.max(initial=max(dim, 1))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


def _batch_size(vectors: np.ndarray) -> int:
    """Return a batch size that limits the matrix product with ``vectors`` to a few megabytes."""
    return 2**28 // max(len(vectors), 2**8)


def _sample_vectors(
    nodes: DataFrame, n_nodes: int, dim: int, index: PivotIndex
) -> np.ndarray:
    target_size = max(
        index.signature, round(index.pivots_per_root * math.sqrt(n_nodes))
    )
    sample_size = min(
        target_size, index.max_pivots, max(1, MAX_COMPONENTS // max(dim, 1))
    )
    sample = nodes.orderBy("content").select("embedding").limit(sample_size).toArrow()
    return _normalize_vectors(sample["embedding"], dim)


def _select_spaced_pivots(sample: np.ndarray, min_angle: float) -> np.ndarray:
    """Greedily select vectors that are at least ``min_angle`` apart."""
    selected = np.ones(len(sample), bool)
    for row, vector in enumerate(sample):
        if selected[row]:
            selected[row + 1 :] &= sample[row + 1 :] @ vector <= math.cos(min_angle)
    return sample[selected]


def _with_signatures(
    nodes: DataFrame, pivots: np.ndarray, index: PivotIndex
) -> DataFrame:
    size = min(index.signature, len(pivots))

    def compute_signatures(column: pa.Array) -> NewColumns:
        distances = -(_normalize_vectors(column, pivots.shape[1]) @ pivots.T)
        nearest = np.argpartition(distances, size - 1)[:, :size]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
        signatures = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
        return [
            arrays.to_list_array(signatures.ravel(), np.arange(len(column) + 1) * size)
        ]

    projected = nodes.selectExpr(
        "node", "label", "size(embedding) AS length", "copies", "embedding"
    )
    return annotate(
        projected,
        "embedding",
        compute_signatures,
        "signature array<int>",
        _batch_size(pivots),
    )


def _compare_candidates(
    nodes: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return ``node, links, root`` per tile, where a tile is a pair of slices of a posting list."""
    list_key = ["label", "length", "pivot"]
    pivot = explode(F.slice("signature", 1, index.lists)).alias("pivot")
    postings = nodes.select("node", "label", "length", pivot)
    slice_counts = postings.groupBy(list_key).agg(
        ceil(count("*") / index.tile).alias("slices")
    )
    tiles = (
        postings.join(stage(slice_counts), list_key)
        .selectExpr(
            "*",
            "pmod(xxhash64(node), slices) AS own",
            "explode(sequence(0, slices - 1)) AS met",
        )
        .selectExpr(
            "node",
            *list_key,
            "own",
            "least(own, met) AS low",
            "greatest(own, met) AS high",
        )
        .join(nodes.select("node", "copies", "signature", "embedding"), "node")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, threshold, index)

    grouped = tiles.groupBy(*list_key, "low", "high")
    return grouped.applyInArrow(compare_tile, "node long, links long, root long")


def _compute_tile_links(
    tile: pa.Table, threshold: float, index: PivotIndex
) -> pa.Table:
    pivot, low, high, dim = (
        tile[name][0].as_py() for name in ("pivot", "low", "high", "length")
    )
    nodes, copies, slice_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "own")
    )
    left = np.flatnonzero(slice_ids == low)
    right = np.flatnonzero(slice_ids == high)
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    pivots, pivot_indices = np.unique(signatures, return_inverse=True)

    def count_shared_pivots(prefix_length: int, pivot_limit: int) -> np.ndarray:
        has_pivot = np.zeros((len(nodes), len(pivots)), np.float32)
        np.put_along_axis(
            has_pivot,
            pivot_indices.reshape(signatures.shape)[:, :prefix_length],
            1,
            axis=1,
        )
        return has_pivot[left, :pivot_limit] @ has_pivot[right, :pivot_limit].T

    # A pair that appears in several posting lists is counted only in the one with the lowest pivot.
    is_candidate = count_shared_pivots(index.lists, pivots.searchsorted(pivot)) == 0
    min_shared = min(index.shared, signatures.shape[1])
    is_candidate &= count_shared_pivots(index.signature, len(pivots)) >= min_shared
    i, j = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    normalized = _normalize_vectors(tile["embedding"], dim)
    is_similar = (normalized[left] @ normalized[right].T)[i, j] >= threshold
    edges = np.stack([left[i[is_similar]], right[j[is_similar]]])

    link_counts = np.bincount(
        edges.ravel(), copies[edges[::-1].ravel()], len(nodes)
    ).astype(np.int64)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[root]}).filter(
        link_counts > 0
    )
