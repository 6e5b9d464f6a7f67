"""Test dependency and key discovery against brute force, and estimates against exact counts."""

from collections import Counter
from itertools import permutations

import pytest

from formwright.jobs import sizing
from formwright.jobs.datasets import CAFE_ORDERS, ENROLMENTS, build_3nf_tables
from formwright.operators import discovery, estimates
from formwright.operators.profiling import build_manifest
from tests.support import (
    collect_multiset,
    determines,
    group_rows,
    assert_rows_equal,
    project_row,
    random_rows,
    subsets,
)

SCHEMA = "a int, b int, c int, d int, e int"
TABLES = {
    "random": random_rows(1, 14, 3, 3, 3, 6, 1),
    "with a constant and a copy": [
        (*row, row[0], None) for row in random_rows(2, 20, 4, 4, 4)
    ],
    "one row": [(1, None, 1, 1, 1)] * 2,
}


def minimal_sets(column_sets):
    return [
        cols
        for cols in column_sets
        if not any(set(other) < set(cols) for other in column_sets)
    ]


@pytest.mark.parametrize("rows", TABLES.values(), ids=TABLES)
def test_minimal_dependencies(table, rows):
    expected = [
        (",".join(lhs), rhs, len(lhs))
        for rhs in "abcde"
        for lhs in minimal_sets(
            [cols for cols in subsets("abcde") if determines(rows, cols, rhs)]
        )
        if rhs not in lhs
    ]
    assert_rows_equal(discovery.find_minimal_fds(table(SCHEMA, rows)), expected)


@pytest.mark.parametrize("rows", TABLES.values(), ids=TABLES)
def test_candidate_keys(table, rows):
    keys = minimal_sets(
        [cols for cols in subsets("abcde")[1:] if determines(rows, cols, "abcde")]
    )
    expected = [
        (",".join(key), len(key), any(None in project_row(row, key) for row in rows))
        for key in keys
    ]
    assert_rows_equal(discovery.find_candidate_keys(table(SCHEMA, rows)), expected)


def test_column_pair_scores_count_rows_to_remove(table):
    rows, expected = TABLES["random"], []
    for lhs, rhs in permutations("abcde", 2):
        groups = group_rows(set(rows), lhs).values()
        n_retained = sum(
            max(Counter(project_row(row, rhs) for row in group).values())
            for group in groups
        )
        expected.append((lhs, rhs, len(groups), len(set(rows)) - n_retained))
    scores_df = discovery.score_column_pairs(table(SCHEMA, rows))
    assert_rows_equal(scores_df.drop("n_rows", "confidence"), expected)


def test_estimates_distinguish_null_positions(table):
    df = table(
        "a string, b string", [(None, "x"), ("x", None), (None, None), ("", None)]
    )
    assert_rows_equal(
        estimates.estimate_projection_sizes(df, {"both": ("a", "b")}), [("both", 4, 4)]
    )


def test_estimates_handle_empty_table(table):
    df = table("a int, b int", [])
    assert_rows_equal(
        estimates.estimate_projection_sizes(df, {"t": ("a",)}), [("t", 0, 0)]
    )
    assert_rows_equal(
        estimates.estimate_pair_strengths(df),
        [("a", "b", 0, 0, 1.0), ("b", "a", 0, 0, 1.0)],
    )
    assert_rows_equal(estimates.estimate_heavy_hitters(df, ["a", "b"]), [])
    assert_rows_equal(estimates.width_percentiles(df), [])


def test_estimated_table_sizes_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    manifest_df = build_manifest(
        build_3nf_tables(spark, data_dir, CAFE_ORDERS).base_pieces
    )
    estimated_df = sizing.estimate_table_sizes(spark, data_dir).select(
        "table_name", "estimated_rows"
    )
    exact = dict(manifest_df.select("table_name", "n_rows").collect())
    assert dict(estimated_df.collect()) == pytest.approx(exact, rel=0.05)


def test_estimated_pair_counts_and_heavy_hitters_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    orders = CAFE_ORDERS.read(spark, data_dir).toArrow().to_pydict()
    pairs = sizing.estimate_dependency_strength(spark, data_dir).collect()
    assert len(pairs) == 380
    for row in pairs:
        exact = len(set(orders[row.lhs])), len(
            set(zip(orders[row.lhs], orders[row.rhs]))
        )
        assert (row.lhs_values, row.pair_values) == pytest.approx(exact, rel=0.05)
        assert row.strength == min(1, row.lhs_values / row.pair_values)

    n_rows = len(orders["order_id"])
    id_cols = ("customer_id", "drink_id", "food_id")
    counts = Counter(
        (name, value) for name in id_cols for value in orders[name] if value is not None
    )
    heavy_hitters = {
        row[:2]: row[2]
        for row in collect_multiset(sizing.estimate_heavy_determinants(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * n_rows
    } <= heavy_hitters.keys()
    for key, estimate in heavy_hitters.items():
        assert counts[key] >= 0.005 * n_rows >= abs(estimate - counts[key])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 100 = 0, -1, IF(id % 250 = 1, -2, id)) AS a"
    )
    [heavy_hitter] = estimates.estimate_heavy_hitters(df, "a").collect()
    assert (heavy_hitter.value, heavy_hitter.estimated_rows) == (
        -1,
        pytest.approx(3000, abs=300),
    )


def test_samples_whole_groups_regardless_of_row_order(spark, data_root):
    enrolments_df = ENROLMENTS.read(spark, str(data_root / "sf0.01"))
    sample = collect_multiset(
        sizing.sample_determinant_groups(spark, str(data_root / "sf0.01"))
    )
    student_ids, sampled_ids = (
        {row[0] for row in rows} for rows in (collect_multiset(enrolments_df), sample)
    )
    assert sample == Counter(
        row for row in collect_multiset(enrolments_df) if row[0] in sampled_ids
    )
    assert len(sampled_ids) == pytest.approx(
        len(student_ids) / 10, abs=1.5 * len(student_ids) ** 0.5
    )
    shuffled_df = enrolments_df.union(enrolments_df).repartition(5)
    assert (
        collect_multiset(estimates.sample_groups(shuffled_df, "student_id", 0.1))
        == sample
    )
