"""Tests for the 5NF decomposition search against a brute-force Python reference."""

from itertools import combinations, product
from pathlib import Path

import pytest

from formwright import Declarations, Output, normalize
from formwright.jobs import normalization
from formwright.jobs.datasets import DELIVERIES, EXAM_SLOTS
from formwright.operators import decompose, fifth_form
from formwright.operators.fifth_form import SearchBudgetExceeded, SplitSearch
from tests.support import determines, random_rows, join_projections, subsets, values

SCHEMA = "a int, b int, c int, d int"
CYCLIC_ROWS = [(1, 1, 2), (1, 2, 1), (2, 1, 1), (1, 1, 1)]


def is_lossless_decomposition(rows, columns, components):
    connected = set(components[0]) if components else set()
    for _ in components:
        connected.update(
            *(
                component
                for component in components
                if connected.intersection(component)
            )
        )
    return connected == set(columns) and join_projections(rows, components) == values(
        rows, columns
    )


def needs_decomposition(rows, columns):
    components = [
        subset for subset in subsets(columns) if 2 <= len(subset) < len(columns)
    ]
    excluded_pairs = {
        (left, right)
        for left, right in combinations(components, 2)
        if set(left) < set(right)
        or determines(rows, sorted(set(left) & set(right)), columns)
    }
    candidates = (
        subset
        for subset in subsets(components)
        if excluded_pairs.isdisjoint(combinations(subset, 2))
    )
    return any(
        is_lossless_decomposition(rows, columns, candidate) for candidate in candidates
    )


def assert_fully_decomposed(rows, columns, components):
    assert is_lossless_decomposition(rows, columns, components)
    assert not any(needs_decomposition(rows, component) for component in components)
    assert not any(
        is_lossless_decomposition(rows, columns, subset)
        for subset in combinations(components, len(components) - 1)
    )


def random_joined_rows(seed, n_rows, components):
    return sorted(
        join_projections(random_rows(seed, n_rows, 2, 2, 2, 2), components), key=str
    )


@pytest.mark.parametrize(
    "rows",
    [
        random_rows(5, 14, 2, 2, 2, 20),
        random_rows(3, 8, 3, 3, 3, 3),
        random_rows(6, 60, 2, 2, 2, 2),
        random_joined_rows(7, 9, ["ab", "bc", "cd", "ad"]),
        random_joined_rows(8, 26, ["abc", "abd", "acd", "bcd"]),
        [(a, a % 3, a % 3, None) for a in range(7)],
        [],
    ],
    ids=[
        "sparse",
        "many keys",
        "dense",
        "ring of four",
        "four triples",
        "keyed",
        "empty",
    ],
)
def test_final_components_are_irreducible_and_non_redundant(table, rows):
    assert_fully_decomposed(
        rows, "abcd", SplitSearch(table(SCHEMA, rows)).final_pieces()
    )


def test_three_components_can_share_a_column(table):
    rows = [(*row, 1) for row in CYCLIC_ROWS] + [
        (3 - a, 3 - b, 3 - c, 2) for a, b, c in CYCLIC_ROWS
    ]
    components = SplitSearch(table(SCHEMA, rows)).final_pieces()
    assert ["".join(component) for component in components] == ["abd", "acd", "bcd"]


def test_wide_table_is_decomposed_without_materializing_projections(spark, table):
    odd_parity_rows = [bits for bits in product([0, 1], repeat=3) if sum(bits) % 2]
    rows_by_a = {0: odd_parity_rows, 1: [(1 - x, y, z) for x, y, z in odd_parity_rows]}
    rows = [
        (a, *left, *right)
        for a in rows_by_a
        for left in rows_by_a[a]
        for right in rows_by_a[a]
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("formwright/scratch-*"))

    df = table(", ".join(f"{name} int" for name in "abcdefg"), rows)
    assert ["".join(component) for component in SplitSearch(df).final_pieces()] in (
        ["abcd", "aefg"],
        ["abcd", "bcdefg"],
        ["aefg", "bcdefg"],
    )
    new_dirs = set(checkpoint_dir.glob("formwright/scratch-*")) - existing_dirs
    assert sum(spark.read.parquet(str(path)).count() for path in new_dirs) == len(rows)


def test_sampling_causes_no_false_negatives_or_false_positives(table):
    rows = [(3 * n + a, 3 * n + b, c) for n in range(100) for a, b, c in CYCLIC_ROWS]
    complete_df, incomplete_df = (
        table("a int, b int, c int", data) for data in (rows, rows[:-1])
    )
    assert SplitSearch(complete_df, trial_rows=30).needed_split() == (
        ("a", "b"),
        ("a", "c"),
        ("b", "c"),
    )
    assert SplitSearch(incomplete_df, trial_rows=30).needed_split() is None


def test_5nf_is_not_written_when_search_budget_is_exceeded(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        decompose, "SplitSearch", lambda df, key: SplitSearch(df, key, max_joins=0)
    )
    with pytest.raises(SearchBudgetExceeded):
        normalize(
            table("a int, b int, c int", CYCLIC_ROWS),
            Declarations(list("abc")),
            5,
            str(tmp_path),
        )
    assert (tmp_path / "4NF").exists() and not (tmp_path / "5NF").exists()


def test_deliveries_normalize_to_5nf(spark, data_root, tmp_path):
    df = DELIVERIES.read(spark, str(data_root / "sf0.001"))
    output_dir = str(tmp_path)
    result = normalize(
        df, DELIVERIES.declared, 5, Output(output_dir, "parquet", every_stage=False)
    )
    assert all(finding.holds for finding in result.findings) and result.is_lossless()


def test_exam_slots_are_fully_decomposed(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    output_rows = normalization.normalize_by_full_join_search(spark, data_dir).collect()
    input_rows = EXAM_SLOTS.read(spark, data_dir).collect()
    column_aliases = dict(zip(EXAM_SLOTS.columns, "abcde"))
    components = {
        name: [alias for column, alias in column_aliases.items() if column in name]
        for name in sorted({row.table_name for row in output_rows}, reverse=True)
    }
    assert len(components) > 3
    assert_fully_decomposed(input_rows, "abcde", list(components.values()))
    for name, component in components.items():
        table_rows = [row[1:] for row in output_rows if row.table_name == name]
        assert values(table_rows, component) == values(input_rows, component)
        assert len(table_rows) == len(set(table_rows))


def test_lossy_decompositions_are_rejected_without_counting_all_rows(
    spark, monkeypatch
):
    # The few sampled values of a rarely share a value of b.
    input_df = spark.range(12_000).selectExpr(
        "id DIV 2 AS a", "id DIV 4 AS b", "id % 4 AS c"
    )
    full_scan_dependencies = []
    original_combination_counts = fifth_form.combination_counts

    def spy_combination_counts(df, dependencies):
        full_scan_dependencies.extend(dependencies if df.count() == 12_000 else [])
        return original_combination_counts(df, dependencies)

    monkeypatch.setattr(fifth_form, "combination_counts", spy_combination_counts)
    search = SplitSearch(input_df.select("b", "a", "c"), trial_rows=30)
    assert search.needed_split() == (("b", "a"), ("a", "c"))
    assert not [
        dependency for dependency in full_scan_dependencies if dependency.lhs == ("b",)
    ]
