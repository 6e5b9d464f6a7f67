"""Tests for cell cleaning and multivalued column handling."""

import sys

import pytest

from formwright.operators import lists
from tests.support import assert_rows_equal

ALL_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))


def test_clean_cells_strips_unicode_whitespace_but_keeps_other_invisible_characters(
    table,
):
    zero_width_text = "\N{ZERO WIDTH SPACE}x\N{ZERO WIDTH NO-BREAK SPACE}"
    cells = [
        f"{ALL_WHITE_SPACE}{{ a  b}} {ALL_WHITE_SPACE}",
        "{}",
        None,
        zero_width_text,
        "\0à…",
    ]
    df = table("text string, raw string, n int", [(cell, " {1} ", 1) for cell in cells])
    expected = ["a  b", "", None, zero_width_text, "\0à…"]
    assert_rows_equal(
        lists.clean_cells(df, ["text", "n"]), [(cell, " {1} ", 1) for cell in expected]
    )


def test_extract_multivalued_trims_and_drops_empty_elements(table):
    rows = [(1, "{}"), (2, "a,,b"), (3, "a, a"), (3, "{A}"), (4, None), (None, "c")]
    relation = lists.extract_multivalued(
        table("id int, tags string", rows), "tags", "id"
    )
    assert (relation.name, relation.key) == ("tags_relation", ("id", "tags"))
    assert_rows_equal(relation.df, [(2, "a"), (2, "b"), (3, "a"), (3, "A")])


def test_array_elements_keep_their_type_and_embedded_commas(table):
    df = table(
        "id int, texts array<string>, grid array<array<int>>",
        [(1, [" a,b ", None, "{}"], [[1, None], None, [2]]), (2, [], None)],
    )
    assert_rows_equal(lists.extract_multivalued(df, "texts", "id").df, [(1, "a,b")])
    assert_rows_equal(lists.extract_multivalued(df, "grid", "id").df, [(1, 1), (1, 2)])
    with pytest.raises(ValueError, match="neither text nor an array"):
        lists.unnest(df, "id")


@pytest.mark.parametrize("separator", ["|", ".", "\\", "'", "$", " / ", "·"])
def test_separators_are_treated_as_literals(table, separator):
    df = table("text string", [(separator.join(["b", "", "a", "b"]),)])
    assert_rows_equal(
        lists.unnest_in_order(df, "text", separator), [(1, "b"), (2, "a"), (3, "b")]
    )
    assert_rows_equal(
        lists.profile_multivalued(df, separator=separator), [("text", 1, 4, True)]
    )


def test_find_determinant_prefers_shortest_then_first_declared():
    fds = [(["a", "b"], "tags"), ("c", "tags"), ("a", "tags")]
    assert lists.find_determinant("tags", fds) == ("c",)
    with pytest.raises(ValueError, match="no declared dependency"):
        lists.find_determinant("notes", fds)


def test_first_normal_form(table):
    df = table(
        "a string, b string, s struct<t:string>", [("{x}", "x,y", {"t": "x,y"})] * 2
    )
    assert_rows_equal(lists.check_1nf(df), [(1, 2, False)])
    assert_rows_equal(lists.check_1nf(df, ["a", "s"]), [(0, 0, True)])
    assert_rows_equal(lists.check_1nf(table("n int", [])), [(0, 0, True)])
    assert lists.find_list_columns(df) == ("b",)
    assert lists.find_list_columns(table("n int", [(1,)])) == ()


def test_renest_avoids_join_fan_out(table):
    parents_df = table("id int", [(1,), (1,), (2,)])
    tags_df = table("id int, tag string", [(1, "b"), (1, "a"), (3, "stray")])
    sizes_df = table("id int, size int", [(1, 9), (1, 8), (1, 7)])
    nested_rows = sorted(
        map(tuple, lists.renest(parents_df, [tags_df, sizes_df]).collect())
    )
    assert nested_rows == [(1, ["a", "b"], [7, 8, 9]), (2, [], [])]
