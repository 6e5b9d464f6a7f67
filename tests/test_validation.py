"""Tests for keys, dependencies, audits and decompositions against pure-Python reference results."""

import pytest

from formwright import Declarations, Dependency, Relation
from formwright.operators import audits, lossless, validation
from formwright.operators.inclusion import check_foreign_key, find_inclusions
from formwright.operators.join_dependencies import find_join_dependencies
from tests.support import (
    determines,
    group_rows,
    assert_rows_equal,
    random_rows,
    join_projections,
    values,
)

SCHEMA = "a int, b int, c int, d int"
CYCLIC_ROWS = [(1, 1, 2), (1, 2, 1), (2, 1, 1), (1, 1, 1)]


@pytest.mark.parametrize("seed", range(2))
def test_dependency_and_key_counts(table, seed):
    rows = random_rows(seed, 25, 6, 2, 2, 1)
    df = table(SCHEMA, rows)
    dependencies = [("a", "b"), ("ab", "cd"), ("bcd", "a"), ("", "d")]
    expected_fds = []
    expected_mvds = []
    expected_keys = []
    for lhs, rhs in dependencies:
        other_cols = set("abcd") - set(lhs + rhs)
        groups = group_rows(set(rows), lhs)
        prefix = (",".join(lhs), ",".join(rhs), len(groups))
        n_violations = sum(len(values(group, rhs)) > 1 for group in groups.values())
        expected_fds.append((*prefix, n_violations, n_violations == 0))
        missing_counts = [
            len(values(group, rhs)) * len(values(group, other_cols)) - len(group)
            for group in groups.values()
        ]
        expected_mvds.append(
            (
                *prefix,
                sum(map(bool, missing_counts)),
                sum(missing_counts),
                not any(missing_counts),
            )
        )
        n_duplicate_keys = sum(len(group) > 1 for group in groups.values())
        n_null_rows = sum(
            len(group) for value, group in groups.items() if None in value
        )
        expected_keys.append(
            (
                prefix[0],
                len(set(rows)),
                len(groups),
                n_duplicate_keys,
                n_null_rows,
                n_duplicate_keys == 0,
            )
        )

    pairs = [(list(lhs), list(rhs)) for lhs, rhs in dependencies]
    assert_rows_equal(validation.check_fds(df, pairs), expected_fds)
    assert_rows_equal(validation.check_mvds(df, pairs), expected_mvds)
    assert_rows_equal(
        validation.check_keys(df, [lhs for lhs, _ in pairs]), expected_keys
    )


def test_null_counts_as_value_and_null_struct_differs_from_struct_of_nulls(table):
    df = table(
        "a int, b string, s struct<t:int>",
        [(None, "x", None), (None, None, {"t": None})],
    )
    report = validation.check_fds(df, [("a", "b"), ("a", "s"), ("s", "b")])
    assert_rows_equal(
        report.select("lhs", "holds"), [("a", False), ("a", False), ("s", True)]
    )


def test_independent_values_violate_fd_but_satisfy_mvd(table):
    df = table("a int, b int, c int", [(1, b, c) for b in (1, None) for c in (1, 2)])
    assert not validation.check_fds(df, [("a", "b")]).first().holds
    assert validation.check_mvds(df, [("a", "b")]).first().holds


def test_empty_dependency_list_returns_empty_report(table):
    relation = Relation("t", table(SCHEMA, [(1, 2, 3, 4)]), "a")
    for report in (
        validation.check_fds(relation.df, []),
        audits.check_4nf(relation, []),
    ):
        assert report.collect() == []
        assert dict(report.dtypes)["lhs"] == "string"


def test_each_audit_flags_fds_violating_its_normal_form(table):
    relation = Relation("t", table("a int, b int, c int, d int, e int", []), ["a", "b"])
    fds = [("a", "c"), ("c", "d"), ("e", "b"), (["a", "e"], "d")]
    for audit, expected_lhs in [
        (audits.check_2nf, "a"),
        (audits.check_3nf, "ac"),
        (audits.check_bcnf, "ace"),
    ]:
        assert_rows_equal(
            audit(relation, fds).filter("violates").select("lhs"),
            [(lhs,) for lhs in expected_lhs],
        )


@pytest.mark.parametrize(
    ("rows", "declared", "highest"),
    [
        ([("1", "x,y", "1")], Declarations("a"), None),
        ([], Declarations(["a", "b"], fds=[("a", "c")]), "1NF"),
        ([], Declarations("a", fds=[("b", "c")]), "2NF"),
        ([], Declarations(["a", "b"], fds=[("c", "b")]), "3NF"),
        ([(1, 1, 1), (1, 2, 1)], Declarations(list("abc"), mvds=[("a", "b")]), "BCNF"),
        (CYCLIC_ROWS, Declarations(list("abc"), mvds=[("a", "b")]), "4NF"),
        (CYCLIC_ROWS[:3], Declarations(list("abc")), "5NF"),
        ([(1, 1, 1)], Declarations("a", jds=[[["a", "b"], ["a", "c"]]]), "5NF"),
    ],
)
def test_highest_normal_form(table, rows, declared, highest):
    df = table("a string, b string, c string", [tuple(map(str, row)) for row in rows])
    report = audits.highest_normal_form("t", df, declared).filter("is_highest")
    assert [row.normal_form for row in report.collect()] == (
        [highest] if highest else []
    )


def test_three_way_join_dependency_with_shared_column_violates_5nf(table):
    rows = [(*row, 1) for row in CYCLIC_ROWS] + [
        (3 - a, 3 - b, 3 - c, 2) for a, b, c in CYCLIC_ROWS
    ]
    report = audits.highest_normal_form(
        "t", table(SCHEMA, rows), Declarations(list("abcd"))
    )
    assert [tuple(row)[1:] for row in report.collect()[-2:]] == [
        ("4NF", 0, True, True),
        ("5NF", 1, False, False),
    ]


@pytest.mark.parametrize(
    "components", [["ab", "bcd"], ["abc", "bd", "cd"], ["ab", "bc", "cd"]]
)
def test_spurious_rows_are_counted_and_listed(table, components):
    rows = random_rows(3, 12, 2, 2, 2, 2)
    df = table(SCHEMA, rows)
    projections = [list(component) for component in components]
    spurious = join_projections(rows, components) - set(rows)
    assert spurious
    n_rows = len(set(rows))
    counts = (n_rows, n_rows + len(spurious), len(spurious), 0, False)
    assert_rows_equal(lossless.check_lossless(df, projections), [counts])
    assert_rows_equal(lossless.spurious_rows(df, projections), spurious)


def test_missing_row_is_not_offset_by_spurious_row(table):
    df = table("a int, b int, c int", [(1, None, 1), (2, 2, 2)])
    components = [df.select("a", "b"), table("c int, b int", [(1, None), (9, 2)])]
    assert_rows_equal(lossless.check_lossless(df, components), [(2, 2, 1, 1, False)])
    assert not lossless.verify_lossless_join(df, components)
    assert lossless.verify_lossless_join(df, [df.select("c", "b"), df.select("a", "b")])
    with pytest.raises(ValueError, match="the pieces hold"):
        lossless.check_lossless(df, [["a", "b"]])


@pytest.mark.parametrize("tile_side", [2, 1000])
def test_missing_combinations_are_independent_of_tile_size(table, tile_side):
    rows = random_rows(4, 30, 2, 6, 3, 2)
    missing_df = lossless.missing_combinations(
        table(SCHEMA, rows), Dependency("a", "b"), tile_side
    )
    assert_rows_equal(missing_df, join_projections(rows, ["ab", "acd"]) - set(rows))


@pytest.mark.parametrize(
    "rows",
    [
        random_rows(5, 14, 2, 2, 2, 20),
        random_rows(6, 300, 90, 90, 90, 2),
        sorted(
            join_projections(random_rows(7, 9, 2, 2, 2, 2), ["abc", "abd", "cd"]),
            key=str,
        ),
        [(a, a % 3, a % 3, None) for a in range(7)],
    ],
    ids=["random", "more values than a bitmap word", "cyclic", "keyed"],
)
def test_join_dependency_search_matches_brute_force(table, rows):
    results = find_join_dependencies(table(SCHEMA, rows)).collect()
    assert len({row.components for row in results}) == 24
    for row in results:
        components = [component.split(",") for component in row.components.split("|")]
        overlaps = [
            set(left) & set(right)
            for left in components
            for right in components
            if left < right
        ]
        assert row.spurious_rows == len(join_projections(rows, components)) - len(
            set(rows)
        )
        assert row.implied_by_keys == any(
            determines(rows, join_key, "abcd") for join_key in overlaps
        )


def test_measures_cyclic_decompositions_with_high_cardinality_blocks(table):
    rows = [
        (3 * n + a, 3 * n + b, 3 * n + c)
        for n in range(600)
        for a, b, c in CYCLIC_ROWS[:3]
    ]
    report = find_join_dependencies(table("a int, b int, c int", rows))
    assert_rows_equal(
        report.filter("n_components = 3"), [("a,b|a,c|b,c", 3, 600, False, False)]
    )


def test_rows_with_null_in_foreign_key_are_not_orphans(table):
    child_df = table(
        "a int, b int, c int",
        [(1, 1, 1), (1, None, 1), (1, 2, 1), (1, 2, 2), (1, 2, 2)],
    )
    parent_df = table("a int, b int", [(1, 1), (1, 1), (2, 2)])
    assert_rows_equal(
        check_foreign_key(child_df, parent_df, ["a", "b"]), [(4, 1, 2, 1, False)]
    )


def test_inclusion_dependencies_require_same_type_and_different_tables(table):
    left_df = table(
        "id bigint, copy bigint, text string", [(1, 1, "1"), (None, 7, None)]
    )
    right_df = table(
        "id bigint, text string, day date", [(1, "7", None), (2, None, None)]
    )
    report = find_inclusions(
        {"one": left_df, "other": right_df, "none": right_df.select("day")}
    )
    assert_rows_equal(
        report,
        [
            ("one", "id", "other", "id", 1, 1, 1.0, True),
            ("one", "copy", "other", "id", 2, 1, 0.5, False),
            ("other", "id", "one", "id", 2, 1, 0.5, False),
            ("other", "id", "one", "copy", 2, 1, 0.5, False),
        ],
    )
