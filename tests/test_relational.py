"""Tests for projections, relation diffs and natural joins."""

from itertools import permutations

import pytest

from formwright.operators.joins import join_size, natural_join
from formwright.operators.relational import (
    deduplicate,
    diff_relations,
    drop_null_rows,
    project,
    project_away,
)
from tests.support import assert_rows_equal, joined, random_rows

ROWS = [(1, "x", None), (1, "x", None), (1, "y", 2), (None, "y", 2)]

JOIN_SHAPES = {
    "chain in a bad order": ["ab", "cd", "bc"],
    "star": ["ab", "ac", "ad", "a"],
    "triangle": ["ab", "bc", "ac"],
    "triangle with a common and a private column": ["abd", "bcde", "acd"],
    "triangle with an ear": ["ab", "cd", "bc", "ac"],
    "square": ["ab", "cd", "bc", "ad"],
}


def test_projections_are_distinct(table):
    df = table("a int, b string, c int", ROWS)
    assert_rows_equal(project(df, ["c", "b"]), [(None, "x"), (2, "y")])
    assert_rows_equal(project_away(df, ["a", "b"]), [(None,), (2,)])
    assert project_away(df, ["a", "b"], keep=["a"]).columns == ["a", "c"]


def test_deduplicate_optionally_counts_occurrences(table):
    df = table("a int, b string, c int", ROWS)
    assert_rows_equal(deduplicate(df), ROWS[1:])
    assert_rows_equal(
        deduplicate(df, "n"), [(*ROWS[1], 2), (*ROWS[2], 1), (*ROWS[3], 1)]
    )


def test_drop_null_rows_keeps_nan_and_empty_strings(table):
    df = table("a double, b string", [(float("nan"), ""), (None, "x"), (1.0, None)])
    assert [row.b for row in drop_null_rows(df).collect()] == [""]


def test_diff_ignores_order_and_duplicates(table):
    left_df = table("a int, b string", [(1, None), (1, None), (2, "x")])
    right_df = table("b string, a int", [("x ", 2), (None, 1)])
    assert_rows_equal(
        diff_relations(left_df, right_df), [("left", 2, "x"), ("right", 2, "x ")]
    )
    with pytest.raises(ValueError, match="differ in their columns"):
        diff_relations(left_df, right_df.drop("b"))


@pytest.mark.parametrize("shape", JOIN_SHAPES.values(), ids=JOIN_SHAPES)
def test_natural_join_and_join_size_match_nested_loop_reference(table, shape):
    relations = [
        (names, random_rows(seed, 10, *[2] * len(names)))
        for seed, names in enumerate(shape)
    ]
    dfs = [
        table(", ".join(f"{name} int" for name in columns), rows)
        for columns, rows in relations
    ]
    expected = joined(relations)
    assert expected
    result_df = natural_join(dfs)
    assert_rows_equal(result_df.select(sorted(result_df.columns)), expected)
    assert_rows_equal(join_size(dfs), [(len(expected),)])


def test_disconnected_join_inputs_are_rejected_in_any_order(table):
    dfs = [table(schema, []) for schema in ("a int, b int", "b int, c int", "d int")]
    for join_order in permutations(dfs):
        for operator in (natural_join, join_size):
            with pytest.raises(ValueError, match="no shared column"):
                operator(join_order)


def test_join_size_counts_a_trillion_rows_without_materializing_join(spark):
    dfs = [
        spark.range(10_000).selectExpr("1 AS hot", f"id AS {name}") for name in "abc"
    ]
    assert_rows_equal(join_size(dfs), [(10**12,)])


def test_triangle_join_runs_in_linear_time_with_all_keys_skewed(spark):
    star_df = spark.range(1, 100_001).selectExpr("stack(2, 0L, id, id, 0L)")
    assert (
        natural_join([star_df.toDF(*names) for names in ("ab", "bc", "ac")]).count()
        == 0
    )


def test_triangle_join_size_runs_in_linear_time_with_all_keys_skewed(spark):
    star_df = spark.range(100_001).selectExpr("stack(2, 0L, id, id, 0L)").distinct()
    assert_rows_equal(
        join_size([star_df.toDF(*names) for names in ("ab", "bc", "ac")]), [(300_001,)]
    )


def test_dense_triangle_join_size_handles_multi_word_bitmaps(spark):
    grid_df = spark.range(300**2).selectExpr("id DIV 300", "nullif(id % 300, 299)")
    dfs = [grid_df.toDF(*names) for names in ("ab", "bc", "ac")]
    # The first DataFrame has a null for b where the second has 299, so one value of b is unmatched.
    assert_rows_equal(join_size(dfs), [(300 * 299 * 300,)])


@pytest.mark.parametrize("shape", [("abx", "bcy", "acz"), ("abd", "bcd", "acd", "cx")])
def test_triangle_join_size_is_exact_with_non_uniform_row_weights(table, shape):
    relations = [
        (names, random_rows(seed, 20, *[2] * len(names)))
        for seed, names in enumerate(shape)
    ]
    dfs = [
        table(", ".join(f"{name} int" for name in columns), rows)
        for columns, rows in relations
    ]
    assert joined(relations)
    assert_rows_equal(join_size(dfs), [(len(joined(relations)),)])
    assert_rows_equal(join_size([dfs[0].limit(0), *dfs[1:]]), [(0,)])
