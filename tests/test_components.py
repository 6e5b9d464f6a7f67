"""Test that connected components do not depend on how the edges are batched."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from formwright.operators import components
from formwright.operators.components import BATCH_EDGES, connected_components


def make_edges_df(spark, edges):
    edges = random.Random(1).sample(edges, len(edges))
    return spark.createDataFrame(edges, "src long, dst long").repartition(8)


def collect_components(components_df):
    groups = defaultdict(list)
    for node, component in components_df.collect():
        groups[component].append(node)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("batch_edges", [64, BATCH_EDGES])
def test_finds_chains_stars_and_self_loops_at_any_batch_size(spark, batch_edges):
    chain, star = range(-100, 200), range(1000, 1200)
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        (500, 500),
        (600, 601),
    ]
    components_df = connected_components(
        make_edges_df(spark, edges + edges[::7]), batch_edges
    )
    assert collect_components(components_df) == [
        list(chain),
        [500],
        [600, 601],
        list(star),
    ]


def test_edges_that_fit_in_one_batch_need_one_extra_pass(spark, monkeypatch):
    local_stars, seeds = components._local_stars, []

    def spy_local_stars(edges, seed, batch_edges):
        seeds.append(seed)
        return local_stars(edges, seed, batch_edges)

    monkeypatch.setattr(components, "_local_stars", spy_local_stars)
    # The edges remaining after the first pass over this chain span several Arrow batches.
    chain = range(60_000)
    assert collect_components(
        connected_components(make_edges_df(spark, list(pairwise(chain))))
    ) == [list(chain)]
    assert seeds == [0, 1]


def test_empty_graph_has_no_components(spark):
    assert collect_components(connected_components(make_edges_df(spark, []))) == []
