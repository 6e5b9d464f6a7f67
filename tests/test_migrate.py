"""Tests for migrating stored tables when dependencies are added or withdrawn."""

import pytest

from formwright import Relation, TableStore
from formwright.operators.joins import natural_join
from formwright.plans.migrate import migrate
from tests.support import collect_multiset, describe_layout


@pytest.fixture
def store(spark, table, tmp_path):
    members = [(1, "a", 7), (2, None, 7), (3, "a", 8)]
    teams = [("a", 1, "east", 10), (None, 1, "east", 20), ("b", None, "west", 10)]
    store = TableStore(spark, str(tmp_path))
    store.replace(
        [
            Relation("members", table("id int, team string, desk int", members), "id"),
            Relation(
                "teams",
                table("team string, floor int, wing string, budget int", teams),
                "team",
            ),
            Relation(
                "desks",
                table("desk int, lamp boolean", [(7, True), (7, None), (8, True)]),
                "desk",
            ),
        ]
    )
    return store


def collect_denormalized_rows(store):
    joined_df = natural_join([table.df for table in store.relations()])
    return collect_multiset(joined_df.select(sorted(joined_df.columns)))


def test_decomposes_on_valid_dependencies_and_rejects_violated_ones(
    spark, store, tmp_path
):
    rows_before = collect_denormalized_rows(store)
    members_before = store.tables["members"]
    added_fds = [("floor", "wing"), ("team", "desk")]
    result = migrate(store, added_fds)
    assert result.actions == {
        "members": "kept",
        "teams": "rewritten",
        "desks": "kept",
        "floor_relation": "created",
    }
    assert [finding.violations for finding in result.findings] == [0, 1]
    assert (
        store.tables["members"] == members_before
        and collect_denormalized_rows(store) == rows_before
    )
    assert (tmp_path / "create_tables.sql").read_text().count("PRIMARY KEY") == 4

    reopened_store = TableStore(spark, store.folder)
    assert (
        migrate(reopened_store, added_fds) == result
        and reopened_store.version == store.version
    )


def test_withdrawn_dependencies_are_denormalized_into_referencing_table(store):
    rows_before = collect_denormalized_rows(store)
    migrate(store, withdrawn=[("desk", "lamp"), ("team", "budget")])
    assert describe_layout(store.relations()) == {
        "members": ("id team desk lamp budget", "id"),
        "teams": ("team floor wing", "team"),
    }
    assert collect_denormalized_rows(store) == rows_before


def test_cross_table_dependency_raises_and_leaves_store_unchanged(spark, store):
    with pytest.raises(ValueError, match="no stored table"):
        migrate(store, added=[("floor", "wing"), ("lamp", "wing")])
    assert TableStore(spark, store.folder).version == 1
