"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import numpy as np
import pytest

from formwright.llm.embedding_dedup import PivotIndex, link_embeddings, measure_recall
from tests.llm.corpus import collect_sorted, min_component_labels

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    """Generate a random unit vector at the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def expected_adjacency(vectors, labels):
    is_match = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    return is_match & ~np.eye(len(is_match), dtype=bool)


def make_vectors_df(table, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return table(VECTORS_SCHEMA, rows).repartition(3)


def test_recall_is_high_near_similarity_threshold(table):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1_500, 64)))
    vectors = np.vstack(
        [base, make_vectors_at_cosine(base, rng.uniform(0.92, 0.94, 1_500), rng) * 7]
    )
    labels = np.arange(3_000) % 2
    df = make_vectors_df(table, vectors, labels)
    expected = expected_adjacency(vectors, labels).sum(axis=1)
    linked_df = link_embeddings(df)
    actual = np.array([row.n_links for row in collect_sorted(linked_df, "vec_id")])
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()
    assert measure_recall(df, linked_df) == pytest.approx(
        actual[::50].sum() / expected[::50].sum()
    )


def test_large_cluster_link_counts_are_exact_across_tiles(table):
    rng = np.random.default_rng(2)
    centroids = np.repeat(l2_normalize(rng.normal(size=(2, 16))), 60, axis=0)
    cluster = make_vectors_at_cosine(centroids, rng.uniform(0.9, 1, 120), rng)
    vectors = np.vstack([cluster, cluster[:10], cluster[:5], rng.normal(size=(30, 16))])
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = expected_adjacency(vectors, labels)
    components = min_component_labels(len(adjacency), np.argwhere(adjacency).tolist())
    # Each vector is assigned to 9 of at most 16 pivot lists, so any two share several lists.
    index = PivotIndex(lists=9, pivots_per_root=0, tile=25)
    assert collect_sorted(
        link_embeddings(make_vectors_df(table, vectors, labels), index=index), "vec_id"
    ) == [
        (vec_id, adjacency[vec_id].sum(), component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(components)
    ]


def test_finds_all_links_when_one_third_of_rows_are_near_duplicates(table):
    rng = np.random.default_rng(3)
    near_duplicates = rng.normal(size=64) + 0.05 * rng.normal(size=(700, 64))
    vectors = np.vstack([near_duplicates, rng.normal(size=(1_400, 64))])
    linked_df = link_embeddings(make_vectors_df(table, vectors, np.zeros(2_100, int)))
    assert [row.n_links for row in collect_sorted(linked_df, "vec_id")] == [
        699
    ] * 700 + [0] * 1_400


def test_invalid_vectors_have_no_links(table):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 1.0], None)] * 2
    rows += [([1.0, 1.0, 0.0], 1), ([1e300, 1e300], 1), ([1e-300, 1.1e-300], 1)]
    rows = [(vec_id, *row, "x") for vec_id, row in enumerate(rows)]
    df = table(
        f"{VECTORS_SCHEMA}, node string", [*rows, rows[-1], (None, [2.0, 2.0], 1, None)]
    )
    assert collect_sorted(link_embeddings(df), "vec_id") == [
        *((vec_id, 0, vec_id, True) for vec_id in range(17)),
        (17, 3, 17, True),
        (18, 3, 17, False),
        (18, 3, 17, False),
        (None, 3, 17, False),
    ]


def test_empty_input_returns_no_rows(table):
    assert link_embeddings(table(VECTORS_SCHEMA, [])).collect() == []
