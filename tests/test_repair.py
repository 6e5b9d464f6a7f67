"""Tests for conflict detection and repair against pure-Python reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from formwright.jobs import quality
from formwright.jobs.datasets import ENROLMENTS
from formwright.operators import repair
from formwright.operators.components import connected_components
from formwright.operators.conflicts import conflict_clusters
from tests.support import (
    collect_multiset,
    determines,
    group_rows,
    assert_rows_equal,
    project_row,
    random_rows,
    values,
)

SCHEMA = "a int, b int, c int, d int"
CYCLIC_RULES = [("a", "b"), ("b", "cd"), ("cd", "a")]
ROLL_KEY = "ad"
ROLL_RULES = [("a", "bc"), ("d", "gh"), ("e", "f"), ("de", "i")]


def declared(rules):
    return [(list(lhs), list(rhs)) for lhs, rhs in rules]


def expected_repaired_rows(rows, rules, resolve):
    """Run one repair pass, calling ``resolve`` with each dependent value and its group's non-null counts."""
    result = []
    for row in rows:
        record = dict(zip("abcd", row))
        for lhs, rhs in rules:
            peers = (
                []
                if None in project_row(row, lhs)
                else group_rows(rows, lhs)[project_row(row, lhs)]
            )
            for name in rhs:
                non_null = [
                    value
                    for peer in peers
                    for value in project_row(peer, name)
                    if value is not None
                ]
                record[name] = resolve(record[name], Counter(non_null))
        result.append(tuple(record.values()))
    return set(result)


def expected_clusters(rows, entity_key, rules):
    clusters = []
    for lhs, rhs in rules:
        for value, group in group_rows(rows, lhs).items():
            if None not in value and len(values(group, rhs)) > 1:
                members = values(group, entity_key)
                overlapping = [cluster for cluster in clusters if cluster & members]
                clusters = [other for other in clusters if other not in overlapping]
                clusters.append(members.union(*overlapping))
    return [
        (*member, *min(cluster), len(cluster))
        for cluster in clusters
        for member in cluster
    ]


def assert_consistent_and_maximal(marked_df, rows, key, rules):
    def has_conflict(left, right):
        same_key = project_row(left, key) == project_row(right, key)
        return same_key or not all(determines([left, right], *rule) for rule in rules)

    marked_rows = list(collect_multiset(marked_df).elements())
    assert Counter(row[:-1] for row in marked_rows) == Counter(set(rows))
    retained = [row[:-1] for row in marked_rows if row[-1]]
    assert not any(has_conflict(*pair) for pair in combinations(retained, 2))
    assert all(
        any(has_conflict(row, other) for other in retained)
        for row in set(rows) - set(retained)
    )


def test_majority_repair(table):
    rows = random_rows(1, 40, 4, 3, 3, 2)
    rules = [("a", "b"), ("ab", "cd")]

    def pick_most_frequent(current, counts):
        return min(counts, key=lambda value: (-counts[value], value), default=current)

    repaired_df = repair.repair_by_vote(table(SCHEMA, rows), declared(rules))
    assert_rows_equal(
        repaired_df, expected_repaired_rows(set(rows), rules, pick_most_frequent)
    )


@pytest.mark.parametrize("seed", range(2))
def test_fills_nulls_across_cyclic_fds_until_convergence(table, seed):
    rng = random.Random(seed)
    complete_rows = [(n, n, n, n % 2) for n in range(12)] * 3 + [(0, 5, 1, 1)]
    rows = [
        tuple(value if rng.random() < 0.55 else None for value in row)
        for row in complete_rows
    ]

    def fill_if_unambiguous(current, counts):
        return next(iter(counts)) if current is None and len(counts) == 1 else current

    expected, passes = set(rows), 0
    while (
        filled := expected_repaired_rows(expected, CYCLIC_RULES, fill_if_unambiguous)
    ) != expected:
        expected, passes = filled, passes + 1
    assert passes > 1
    assert_rows_equal(
        repair.fill_forced_nulls(table(SCHEMA, rows), declared(CYCLIC_RULES)), expected
    )


@pytest.mark.parametrize(
    "rows", [[], random_rows(2, 120, 25, 25, 4, 4)], ids=["none", "dense"]
)
def test_retained_subset_is_consistent_and_maximal(table, rows):
    marked_df = repair.mark_consistent_subset(
        table(SCHEMA, rows), ["a", "d"], declared(CYCLIC_RULES)
    )
    assert_consistent_and_maximal(marked_df, rows, "ad", CYCLIC_RULES)


def test_consistent_subset_prefers_majority(table):
    rows = [(n, 1, 1, 0) for n in range(5)] + [(9, 1, 2, 0)]
    marked_df = repair.mark_consistent_subset(table(SCHEMA, rows), "a", [("b", "c")])
    assert_rows_equal(marked_df.filter("NOT kept"), [(9, 1, 2, 0, False)])


@pytest.mark.parametrize("n_rows", [0, 70])
def test_conflict_clusters(table, n_rows):
    rows = [row for row in random_rows(3, n_rows, 60, 60, 9, 9) if row[0] is not None]
    clusters_df = conflict_clusters(table(SCHEMA, rows), "a", declared(CYCLIC_RULES))
    assert_rows_equal(clusters_df, expected_clusters(rows, "a", CYCLIC_RULES))


def test_enrolment_jobs_match_python_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = list(collect_multiset(ENROLMENTS.read(spark, data_dir)))
    subset_df = quality.keep_consistent_subset(spark, data_dir)
    assert_consistent_and_maximal(subset_df, rows, ROLL_KEY, ROLL_RULES)
    keyed_rows = [row for row in rows if None not in project_row(row, ROLL_KEY)]
    expected = expected_clusters(keyed_rows, ROLL_KEY, ROLL_RULES)
    assert_rows_equal(quality.cluster_conflicts(spark, data_dir), expected)


def test_connected_components_merges_long_chains_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    edges_df = (
        session.range(1500)
        .filter("id % 500 <> 499")
        .selectExpr("id AS src", "id + 1 AS dst")
    )
    actual = collect_multiset(connected_components(edges_df.repartition(4)))
    assert sorted(node for node, _ in actual.elements()) == list(range(1500))
    assert len({(node // 500, component) for node, component in actual}) == 3
    assert len({component for _, component in actual}) == 3
