"""Test the edge cases and invariants of decomposition into each normal form."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formwright import BrokenDeclarations, Declarations, Dependency, normalize
from formwright.implication import closure
from formwright.model import MultivaluedDependency
from tests.support import (
    collect_multiset,
    determines,
    assert_rows_equal,
    joined,
    describe_layout,
    random_rows,
    subsets,
)

CYCLIC_ROWS = [(1, 1, None), (1, 2, 1), (2, 1, 1), (1, 1, 1)]

column_sets = st.lists(st.sampled_from("abcdef"), min_size=1, max_size=2, unique=True)
dependencies = st.lists(
    st.builds(Dependency, column_sets, column_sets), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def integers(table):
    return lambda columns, rows=(): table(
        ", ".join(f"{name} int" for name in columns), rows
    )


@pytest.fixture(scope="module")
def split(integers):
    """Return a function that gives the layout for single-letter columns and FDs like ``"ab>c"``."""

    def decompose(columns, key, fds, target):
        parsed_fds = [tuple(map(list, fd.split(">"))) for fd in fds]
        declarations = Declarations(list(key), parsed_fds, lists=())
        return describe_layout(
            normalize(
                integers(columns), declarations, target, on_violation="trust"
            ).tables
        )

    return decompose


def find_minimal_key(fds):
    return next(key for key in subsets("abcdef") if closure(key, fds) == set("abcdef"))


def test_2nf_extracts_partial_dependency_with_transitive_dependents(split):
    assert split("abcd", "ab", ["a>c", "c>d"], 2) == {
        "a_relation": ("a c d", "a"),
        "a_b_main_relation": ("a b", "a b"),
    }


def test_2nf_detects_implied_partial_dependency(split):
    assert split("abcdef", "abc", ["a>d", "b>e", "de>f"], 2)["a_b_relation"] == (
        "a b f",
        "a b",
    )


def test_determinant_can_mix_key_and_non_key_columns(split):
    assert split("abcd", "ab", ["bc>d"], 3)["b_c_relation"] == ("b c d", "b c")


def test_alternate_key_does_not_trigger_decomposition(split):
    assert split("abc", "a", ["b>ac"], "BCNF") == {"a_main_relation": ("a b c", "a")}


def test_dependent_columns_can_span_multiple_tables(split):
    assert split("abcde", "ab", ["a>d", "c>de"], 3)["c_relation"] == ("c e", "c")


def test_column_is_retained_while_part_of_another_determinant(split):
    assert split("abcde", "a", ["b>c", "cd>e"], 3)["c_d_relation"] == ("c d e", "c d")


def test_key_columns_are_not_extracted_before_bcnf(split):
    assert split("abc", "ab", ["c>b"], 3) == {"a_b_main_relation": ("a b c", "a b")}
    assert split("abc", "ab", ["c>b"], "BCNF") == {
        "c_BCNF_relation": ("c b", "c"),
        "a_b_final_relation": ("a c", "a c"),
    }


def test_main_table_retains_one_of_two_mutually_dependent_columns(split):
    assert split("abc", "ac", ["a>b", "b>a"], "BCNF") == {
        "a_relation": ("a b", "a"),
        "a_c_main_relation": ("a c", "a c"),
    }


@settings(max_examples=80)
@given(dependencies)
def test_bcnf_tables_have_minimal_keys_and_only_superkey_determinants(integers, fds):
    declarations = Declarations(find_minimal_key(fds), fds, lists=())
    tables = normalize(
        integers("abcdef"), declarations, "BCNF", on_violation="trust"
    ).tables
    assert len({table.name for table in tables}) == len(tables)
    assert {name for table in tables for name in table.columns} == set("abcdef")
    for table in tables:
        for columns in subsets(table.columns):
            table_closure = closure(columns, fds) & set(table.columns)
            assert table_closure in (set(columns), set(table.columns))
            if set(columns) <= set(table.key):
                assert (table_closure == set(table.columns)) == (
                    set(columns) == set(table.key)
                )


@given(dependencies, st.integers(0, 99), st.sampled_from([2, 3, 3.5]))
def test_decomposition_is_lossless_when_declarations_hold(integers, fds, seed, target):
    rows = []
    for row in random_rows(seed, 60, *[2] * 6):
        if all(determines([*rows, row], *fd) for fd in fds):
            rows.append(row)
    declarations = Declarations(find_minimal_key(fds), fds, lists=())
    tables = normalize(integers("abcdef", rows), declarations, target).tables
    projections = [
        (table.columns, list(collect_multiset(table.df).elements())) for table in tables
    ]
    assert sorted(joined(projections), key=str) == sorted(set(rows), key=str)
    assert all(determines(rows, table.key, table.columns) for table in tables)


def test_1nf_extracts_list_columns_into_keyed_tables(table):
    df = table(
        "id int, kind string, tags string, extra string, json string",
        [(1, " k ", "{a, b}", "x", '{"a": 1, "b": 2}')],
    )
    declarations = Declarations(
        "id", [("kind", "tags")], lists=["tags", "extra"], verbatim="json"
    )
    result = normalize(df, declarations, 1)
    assert describe_layout(result.tables) == {
        "BaseTable_1NF": ("id kind json", "id"),
        "tags_relation": ("kind tags", "kind tags"),
        "extra_relation": ("id extra", "id extra"),
    }
    assert_rows_equal(result.base.df, [(1, "k", '{"a": 1, "b": 2}')])
    assert_rows_equal(result.table("tags_relation").df, [("k", "a"), ("k", "b")])


def test_lossless_join_check_excludes_list_table_projections(table):
    df = table(
        "a int, b int, tags string", [(1, 1, "x,y"), (1, 2, "x,y"), (2, 1, None)]
    )
    result = normalize(df, Declarations(["a", "b"], lists="tags"), 5)
    assert "a_b_5NF_relation" in describe_layout(result.tables)
    assert [relation.name for relation in result.base_pieces] == ["a_b_main_relation"]
    assert result.is_lossless()


def test_1nf_leaves_atomic_table_unchanged(table):
    rows = [(1, " {x} ")] * 2
    assert_rows_equal(
        normalize(table("id int, text string", rows), Declarations("id"), 1).base.df,
        rows,
    )


def test_detected_list_columns_must_be_non_key_with_declared_determinant(table):
    df = table("id int, note string", [(1, "well, then")])
    with pytest.raises(ValueError, match="no declared dependency"):
        normalize(df, Declarations("id"))
    with pytest.raises(ValueError, match="hold lists"):
        normalize(df, Declarations("note"))


def test_violated_dependency_raises_or_is_reported(integers):
    df = integers("abc", [(1, 1, 1), (2, 1, None)])
    declarations = Declarations("a", [("b", "c")])
    with pytest.raises(BrokenDeclarations, match="b -> c"):
        normalize(df, declarations)
    result = normalize(df, declarations, on_violation="report")
    violation_counts = [
        (finding.rule, finding.violations) for finding in result.findings
    ]
    assert violation_counts == [("a", 0), ("b -> c", 1)]
    assert not result.is_lossless()
    assert normalize(df, declarations, on_violation="trust").findings == []


def test_4nf_skips_violated_multivalued_dependency(integers):
    rows = [(1, b, *rest) for b in (1, None) for rest in [(1, 1), (2, 2)]]
    declarations = Declarations(list("abcd"), mvds=[("a", "c"), ("a", "b")])
    result = normalize(integers("abcd", rows), declarations, 4)
    assert describe_layout(result.tables) == {
        "a_4NF_relation": ("a b", "a b"),
        "a_b_c_d_final_relation": ("a c d", "a c d"),
    }
    assert {finding.rule: finding.holds for finding in result.stages[-1].findings} == {
        "a ->> b": True,
        "a ->> c": False,
    }
    assert result.is_lossless()


def test_duplicate_table_names_get_numeric_suffix(integers):
    rows = list(product([1], [1, 2], [1, 2], [1, 2]))
    declarations = Declarations(list("abcd"), mvds=[("a", "b"), ("a", "c")])
    assert describe_layout(
        normalize(integers("abcd", rows), declarations, 4).tables
    ) == {
        "a_4NF_relation": ("a b", "a b"),
        "a_4NF_relation_1": ("a c", "a c"),
        "a_b_c_d_final_relation": ("a d", "a d"),
    }


def test_embedded_multivalued_dependency_does_not_affect_other_tables(integers):
    mvd = MultivaluedDependency("a", "b", among=list("abc"))
    declarations = Declarations(list("abc"), [(["a", "b"], "d")], [mvd])
    tables = describe_layout(
        normalize(integers("abcd", [(1, 1, 1, 1)]), declarations, 4).tables
    )
    assert set(tables) == {"a_b_relation", "a_4NF_relation", "a_b_c_final_relation"}


@pytest.mark.parametrize(
    "jds", [None, [["ab", "cb", "ac"]]], ids=["inferred", "declared"]
)
def test_cyclic_join_dependency_yields_three_tables_only_if_it_holds(integers, jds):
    declarations = Declarations(
        list("abc"), jds=jds and [[list(component) for component in jd] for jd in jds]
    )
    result = normalize(integers("abc", CYCLIC_ROWS), declarations, 5)
    assert describe_layout(result.tables) == {
        f"{left}_{right}_5NF_relation": (f"{left} {right}",) * 2
        for left, right in ["ab", "bc", "ac"]
    }
    assert result.is_lossless()
    violated_result = normalize(integers("abc", CYCLIC_ROWS[:3]), declarations, 5)
    assert list(describe_layout(violated_result.tables)) == ["a_b_c_main_relation"]


def test_join_dependency_inference_can_be_disabled(integers):
    result = normalize(
        integers("abc", CYCLIC_ROWS), Declarations(list("abc"), jds=()), 5
    )
    assert list(describe_layout(result.tables)) == ["a_b_c_main_relation"]
