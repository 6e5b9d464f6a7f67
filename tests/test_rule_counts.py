"""Tests for block-wise approximate FD counts against whole-group counts in pure Python."""

from collections import Counter

import pytest

from formwright import Dependency
from formwright.operators.discovery import find_approximate_fds
from tests.support import (
    collect_multiset,
    group_rows,
    assert_rows_equal,
    project_row,
    random_rows,
    subsets,
    measure_shuffle_bytes,
)


def expected_rule_counts(rows, lhs, rhs):
    groups = group_rows(rows, lhs).values()
    n_retained = sum(
        max(Counter(project_row(row, rhs) for row in group).values())
        for group in groups
    )
    return (
        len(rows) - n_retained,
        len(groups),
        sum(len(group) for group in groups if len(group) > 1),
    )


def expected_counts_by_rule(rows, columns):
    candidates = [
        (lhs, rhs) for lhs in subsets(columns) for rhs in columns if rhs not in lhs
    ]
    return {
        Dependency(lhs, rhs): expected_rule_counts(rows, lhs, rhs)
        for lhs, rhs in candidates
    }


def test_finds_minimal_approximate_fds_without_shuffling_table_per_candidate(
    spark, table
):
    rows = {
        (
            a,
            b,
            c,
            d,
            None if a is None or b is None or index % 150 == 0 else (a + b) % 9,
        )
        for index, (a, b, c, d) in enumerate(random_rows(2, 3000, 25, 25, 40, 900))
    }
    approx_fds = {
        fd: counts
        for fd, counts in expected_counts_by_rule(rows, "abcde").items()
        if counts[0] * 50 <= len(rows)
    }
    expected = [
        (",".join(fd.lhs), *fd.rhs, len(fd.lhs), *counts)
        for fd, counts in approx_fds.items()
        if not any(
            other.rhs == fd.rhs and set(other.lhs) < set(fd.lhs) for other in approx_fds
        )
    ]
    df = table("a int, b int, c int, d int, e int", rows)
    df = df.selectExpr(*(f"sha2(string({name}), 512) AS {name}" for name in df.columns))
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_multiset(find_approximate_fds(df))
    )
    assert actual == Counter(expected)
    assert shuffle_bytes < 2 * len(rows) * 5 * 128


def test_handles_empty_input_nested_nulls_and_dotted_column_names(table):
    schema = "`a.b` array<int>, c int"
    rows = [([], 1), ([None], 2), (None, 2)]
    expected_when_empty = [("", name, 0, 0, 0, 0) for name in ("a.b", "c")]
    assert_rows_equal(find_approximate_fds(table(schema, [])), expected_when_empty)
    assert_rows_equal(
        find_approximate_fds(table(schema, rows)), [("a.b", "c", 1, 0, 3, 0)]
    )
