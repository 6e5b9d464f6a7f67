"""Link similar texts in candidate groups that filters cannot prune, without materializing all pairs.

Thousands of variants of an original missing from the corpus can share most of their shingles while
few pairs meet the threshold. Each such group is partitioned into a grid of tiles. A task computes a
tile's intersection sizes by matrix multiplication and emits fewer edges than the tile has texts.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from formwright.llm import hyperminhash
from formwright.llm.frames import shuffle_partitions, stage
from formwright.llm.text import Texts

# Target shingles per tile side. Each text adds a fixed overhead to limit short texts per tile too.
TILE_SIDE_SHINGLES = 2**18
TEXT_SHINGLES = 256

SHINGLES_PER_PRODUCT = 4096

# Hashes and offsets, as returned by ``shingle_sets``.
Sets = tuple[np.ndarray, np.ndarray]


def link_candidate_groups(
    members: DataFrame,
    threshold: Fraction,
    width: int,
    side_shingles: int = TILE_SIDE_SHINGLES,
) -> DataFrame:
    """Return ``src, dst`` edges that preserve the connectivity of each group's similarity graph.

    ``members`` has ``crowd`` (the group id) and ``node, component, n_shingles, text``. Nodes in one
    component are already connected, so a group's largest component goes on only one grid axis.
    """
    component_sizes = members.groupBy("crowd", "component").agg(
        F.sum(col("n_shingles") + TEXT_SHINGLES).alias("load")
    )
    grids = component_sizes.groupBy("crowd").agg(
        expr("max_by(component, struct(load, component)) AS main"),
        expr(f"ceil((sum(load) - max(load)) / {side_shingles}) AS across"),
        expr(f"ceil(sum(load) / {side_shingles}) AS down"),
    )
    grid_members = stage(members.join(stage(grids.filter("across > 0")), "crowd"))
    n_partitions = shuffle_partitions(members.sparkSession)

    def partition_by_tile(df: DataFrame, x_expr: str, y_expr: str) -> DataFrame:
        tiles = df.selectExpr(
            "crowd", f"{x_expr} AS x", f"{y_expr} AS y", "node", "component", "text"
        )
        return tiles.repartition(n_partitions, "crowd", "x", "y")

    def find_tile_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = columns = np.zeros(0, np.int64)
        if len(left) and len(right):
            adjacency = _similarity_mask(
                _sets(left, width), _sets(right, width), threshold
            )
            components = right["component"].to_numpy()
            adjacency &= left["component"].to_numpy()[:, None] != components
            rows, columns = _spanning_forest(adjacency, components)
        return pa.table(
            {"src": left["node"].take(rows), "dst": right["node"].take(columns)}
        )

    hash_bucket = "pmod(xxhash64(node), {})"
    all_buckets = "explode(sequence(0L, {} - 1))"
    non_main_members = grid_members.filter("component <> main")
    left = partition_by_tile(
        non_main_members, hash_bucket.format("across"), all_buckets.format("down")
    )
    right = partition_by_tile(
        grid_members, all_buckets.format("across"), hash_bucket.format("down")
    )
    tiles = left.groupBy("crowd", "x", "y").cogroup(right.groupBy("crowd", "x", "y"))
    return tiles.applyInArrow(find_tile_edges, "src long, dst long")


def _sets(table: pa.Table, width: int) -> Sets:
    return hyperminhash.shingle_sets(Texts.of(table["text"].combine_chunks()), width)


def _similarity_mask(left: Sets, right: Sets, threshold: Fraction) -> np.ndarray:
    """Return whether each pair of left (row) and right (column) sets meets the Jaccard threshold."""
    common_shingles = np.intersect1d(left[0], right[0])
    size_sums = np.diff(left[1])[:, None] + np.diff(right[1])
    overlaps = np.zeros(size_sums.shape, np.int64)
    for start in range(0, len(common_shingles), SHINGLES_PER_PRODUCT):
        shingles = common_shingles[start : start + SHINGLES_PER_PRODUCT]
        overlaps += (
            _incidence_matrix(left, shingles) @ _incidence_matrix(right, shingles).T
        ).astype(np.int64)
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


def _incidence_matrix(sets: Sets, shingles: np.ndarray) -> np.ndarray:
    """Build a binary set-by-shingle membership matrix. ``shingles`` must be sorted ascending."""
    hashes, offsets = sets
    candidates = np.flatnonzero((hashes >= shingles[0]) & (hashes <= shingles[-1]))
    columns = shingles.searchsorted(hashes[candidates])
    is_match = shingles[columns] == hashes[candidates]
    matrix = np.zeros((len(offsets) - 1, len(shingles)), np.float32)
    matrix[
        offsets.searchsorted(candidates[is_match], "right") - 1, columns[is_match]
    ] = 1
    return matrix


def _spanning_forest(adjacency: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Return a spanning forest as row and column indices, given the columns' initial ``components``."""
    components, edges = components.copy(), []
    for row in np.flatnonzero(adjacency.any(axis=1)):
        columns = np.flatnonzero(adjacency[row])
        neighbor_components, first_indices = np.unique(
            components[columns], return_index=True
        )
        edges += [(row, column) for column in columns[first_indices]]
        components[np.isin(components, neighbor_components)] = neighbor_components[0]
    return np.array(edges, np.int64).reshape(-1, 2).T
