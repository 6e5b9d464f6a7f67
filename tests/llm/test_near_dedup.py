"""Test HyperMinHash sketches, and check near-duplicate groups against brute-force comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formwright.llm import hyperminhash, near_dedup
from formwright.llm.near_dedup import near_duplicate_groups
from formwright.llm.set_tiles import link_candidate_groups
from formwright.llm.text import Texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_sorted,
    make_documents,
    generate_prose,
    min_component_labels,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_similar_pairs(sets):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]


def make_borderline_duplicates(n_texts, n_words=160, n_edits=4):
    """Generate similar texts that reach the Jaccard threshold only when their edits overlap."""
    original = generate_prose("lost", n_words)
    return [replace_random_words(original, seed, n_edits) for seed in range(n_texts)]


def make_near_duplicate_texts():
    original = generate_prose("original", 150)
    template = generate_prose("template", 100)
    long_text = generate_prose("long", 9_000)
    chain_words = generate_prose("chain", 400).split()
    threshold_words = generate_prose("exact", 104).split()
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two THREE",
        "one\ttwo three\n",
        "one two three four",
        original,
        original.upper(),
        *(replace_random_words(original, seed, 1 + seed % 6) for seed in range(60)),
        *(f"{generate_prose(n_words, n_words)} {template}" for n_words in range(8, 70)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 12)),
        *(" ".join(threshold_words[:n_words]) for n_words in (104, 79, 60)),
        long_text,
        replace_random_words(long_text, 1, 100),
    ]


@pytest.mark.parametrize("band_rows", [5, 1], ids=["usual bands", "crowded buckets"])
def test_groups_match_brute_force(table, band_rows):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text) for text in texts]
    components = min_component_labels(
        len(shingle_sets), find_similar_pairs(shingle_sets)
    )
    assert collect_sorted(
        near_duplicate_groups(make_documents(table, texts), band_rows=band_rows)
    ) == [
        (i, len(shingle_sets[i]), components[i], components[i] == i)
        for i in range(len(shingle_sets))
    ]


def test_skewed_bucket_is_grouped_exactly_without_materializing_all_pairs(
    table, monkeypatch
):
    original_confirm = near_dedup._confirm
    pair_counts = []

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    texts = make_borderline_duplicates(400) + make_borderline_duplicates(20, 100, 2)
    components = min_component_labels(
        len(texts), find_similar_pairs(list(map(shingles, texts)))
    )
    assert 10 < len(set(components)) < len(texts) - 10
    groups = collect_sorted(near_duplicate_groups(make_documents(table, texts)))
    assert [row.component_id for row in groups] == components
    assert len(pair_counts) == 2 and pair_counts[-1] < 10 * len(texts)


@pytest.mark.parametrize(
    "side_shingles", [4_000, 2**18], ids=["many tiles", "one tile"]
)
def test_tiled_comparison_matches_brute_force_components(table, side_shingles):
    texts = make_borderline_duplicates(90, 130, 3) + make_borderline_duplicates(
        3, 6_000, 20
    )
    shingle_sets = list(map(shingles, texts))
    known_edges = [(0, node) for node in range(1, 10)]
    rows = zip(
        range(len(texts)),
        min_component_labels(len(texts), known_edges),
        map(len, shingle_sets),
        texts,
    )
    members_df = table(
        "crowd long, node long, component long, n_shingles long, text string",
        [(1, *row) for row in rows],
    )
    edges = list(
        map(
            tuple,
            link_candidate_groups(
                members_df, Fraction(3, 4), 5, side_shingles
            ).collect(),
        )
    )
    expected = find_similar_pairs(shingle_sets)
    assert edges and {tuple(sorted(edge)) for edge in edges} <= set(expected)
    assert min_component_labels(93, known_edges + edges) == min_component_labels(
        93, known_edges + expected
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = int("00000011" + "0001" + "1000000011" + "0" * 42, 2)
    registers = hyperminhash.sketch(
        np.array([min_hash, min_hash + 2**54], np.uint64), np.array([0, 2])
    )
    assert np.flatnonzero(registers).tolist() == [3]
    assert divmod(int(registers[0, 3]), 2**10) == (3 + 1, 0b1000000011)


def sketch_overlapping_sets(n_pairs, size, n_shared):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(n_pairs, 2 * size), dtype=np.uint64
    )
    hash_sets = hashes[:, :size], hashes[:, size - n_shared : 2 * size - n_shared]
    return [
        hyperminhash.sketch(np.sort(s).ravel(), np.arange(n_pairs + 1) * size)
        for s in hash_sets
    ]


@pytest.mark.parametrize(("size", "shared"), [(7, 6), (300, 100), (3_500, 3_000)])
def test_estimates_and_band_collisions_track_jaccard_across_set_sizes(size, shared):
    left, right = sketch_overlapping_sets(200, size, shared)
    jaccard = shared / (2 * size - shared)
    sizes = np.full(200, size)
    estimates, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    band_matches = hyperminhash.band_keys(left, 2) == hyperminhash.band_keys(right, 2)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert band_matches.mean() == pytest.approx(jaccard**2, abs=0.02)


def test_estimate_corrects_for_random_collisions_in_disjoint_sets():
    left, right = sketch_overlapping_sets(4_000, 800, 0)
    estimates, _ = hyperminhash.estimate_jaccard(left, right, *np.full((2, 4_000), 800))
    assert abs(estimates.mean()) < ((left == right) & (left > 0)).mean() / 4


def test_words_with_long_common_prefix_hash_differently():
    words = [
        b"x" * size + suffix
        for size in (0, 7, 8, 15, 16, 5_000)
        for suffix in (b"a", b"b", b"a\0")
    ]
    hashes = Texts.of(pa.array([b" ".join(words), b"\n".join(words)])).words().hashes()
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)].tolist() == hashes[len(words) :].tolist()
