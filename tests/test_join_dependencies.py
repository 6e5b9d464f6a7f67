"""Tests that join dependency discovery computes join sizes on numeric IDs instead of long strings."""

from itertools import combinations
from unittest.mock import Mock

import pytest

from formwright.operators import join_dependencies
from formwright.operators.join_dependencies import find_join_dependencies
from tests.support import (
    determines,
    long_text_sql,
    random_rows,
    join_projections,
    measure_shuffle_bytes,
)


def test_strings_are_not_shuffled_once_per_candidate(spark, table):
    rows = [(n if n else None, n % 7, n % 3) for n in range(2000)] + [
        (1, 2, 1),
        (1, 1, 2),
    ]
    df = table("a int, b int, c int", rows).selectExpr(
        f"{long_text_sql('a')} AS a", "b", "c"
    )
    candidates, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_join_dependencies(df).collect()
    )
    assert len(candidates) == 4
    for candidate in candidates:
        components = [
            component.split(",") for component in candidate.components.split("|")
        ]
        assert candidate.spurious_rows == len(join_projections(rows, components)) - len(
            rows
        )
    assert shuffle_bytes < 3 * len(rows) * 256


def test_rescans_only_wider_projections_and_skips_resolved_cycles(table, monkeypatch):
    spies = []
    for name in ("count_projected", "retag"):
        spies.append(Mock(wraps=getattr(join_dependencies, name)))
        monkeypatch.setattr(join_dependencies, name, spies[-1])
    df = table("a int, b int, c int, d int", [(n, n, n, n) for n in range(10)])
    assert [candidate.holds for candidate in find_join_dependencies(df).collect()] == [
        True
    ] * 24
    rows_read = sum(
        call.args[0].count() for spy in spies for call in spy.call_args_list
    )
    n_triple_rows, n_pair_rows = 4 * 10, 6 * 10
    assert rows_read <= 2 * n_triple_rows + n_pair_rows


@pytest.mark.parametrize(
    "rows", [random_rows(3, 40, 3, 2, 2, 1, 0), []], ids=["nulls and repeats", "empty"]
)
def test_evaluates_all_five_column_decompositions_on_edge_case_rows(table, rows):
    df = table("a int, b int, c int, d int, e int", rows)
    candidates = find_join_dependencies(
        df.withColumn("b", df.b.cast("string"))
    ).collect()
    assert len({candidate.components for candidate in candidates}) == 100
    for candidate in candidates:
        components = [
            component.split(",") for component in candidate.components.split("|")
        ]
        join_keys = [
            set(left) & set(right) for left, right in combinations(components, 2)
        ]
        assert candidate.spurious_rows == len(join_projections(rows, components)) - len(
            set(rows)
        )
        assert candidate.implied_by_keys == any(
            determines(rows, key, "abcde") for key in join_keys
        )
