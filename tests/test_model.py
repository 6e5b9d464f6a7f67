"""Tests for declarations, input validation and dependency implication."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formwright import Declarations, Dependency, NormalForm, Relation, normalize
from formwright.implication import closure, is_superkey, project_dependencies
from tests.support import subsets

column_sets = st.lists(st.sampled_from("abcdef"), min_size=1, max_size=3)


@pytest.mark.parametrize("target", [3.5, "3.5", "bcnf", "BCNF", NormalForm.BOYCE_CODD])
def test_normal_form_is_parsed_from_number_or_label(target):
    assert NormalForm.of(target) is NormalForm.BOYCE_CODD


@pytest.mark.parametrize("target", [0, 2.5, 6, "third", None])
def test_unknown_normal_forms_are_rejected(target):
    with pytest.raises(ValueError, match="unknown normal form"):
        NormalForm.of(target)


def test_column_on_both_sides_of_dependency_is_kept_only_in_lhs():
    assert Dependency(["a", "b"], ["b", "c", "c"]).columns == ("a", "b", "c")


def test_is_superkey_follows_transitive_dependencies():
    fds = [Dependency("x", "y"), Dependency("y", "a")]
    assert is_superkey(["x", "b"], ("a", "b"), fds)
    assert not is_superkey(["x"], ("a", "b"), fds)


@settings(max_examples=300)
@given(st.lists(st.builds(Dependency, column_sets, column_sets), max_size=6))
def test_projected_dependencies_preserve_closures(fds):
    projected_fds = project_dependencies(fds, "abcd")
    for columns in subsets("abcd"):
        assert closure(columns, projected_fds) == closure(columns, fds) & set("abcd")


@pytest.mark.parametrize(
    "declared",
    [
        Declarations("nothing"),
        Declarations("A"),
        Declarations("a", fds=[("a", "nothing")]),
        Declarations("a", mvds=[("nothing", "b")]),
        Declarations("a", jds=[[["a"], ["nothing"]]]),
        Declarations("a", lists="nothing"),
    ],
)
def test_unknown_columns_are_rejected(table, declared):
    with pytest.raises(ValueError, match="unknown columns"):
        normalize(table("a int, b int", []), declared)


def test_map_columns_and_colliding_column_names_are_rejected(table):
    with pytest.raises(ValueError, match="map columns"):
        normalize(table("a int, b array<map<int,int>>", []), Declarations("a"))
    with pytest.raises(ValueError, match="collide"):
        normalize(table("a int, b int", []).toDF("a", "A"), Declarations("a"))


def test_empty_and_unknown_keys_are_rejected(table):
    with pytest.raises(ValueError, match="at least one column"):
        Declarations([])
    with pytest.raises(ValueError, match="unknown columns"):
        Relation("t", table("a int", []), "b")
