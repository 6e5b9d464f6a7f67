"""Tests for table merges and appends, surrogate keys and validity periods."""

import random
from itertools import groupby

import pytest

from formwright import Declarations, TableStore, normalize
from formwright.operators.history import validity_periods
from formwright.operators.relational import summary_table
from formwright.operators.surrogates import assign_surrogate_keys
from formwright.plans.append import append_new_rows
from formwright.plans.merge import ChangeFeedSpec, VersionedTables
from tests.support import assert_rows_equal

WIDE_SCHEMA = "id int, team string, floor int"
CHANGES_SCHEMA = f"{WIDE_SCHEMA}, version int, gone boolean"
FEED_SPEC = ChangeFeedSpec(key=("id",), version=("version",), deleted="gone")


@pytest.fixture
def start(table):
    df = table(
        WIDE_SCHEMA, [(1, "a", 1), (2, "a", 2), (3, "b", 1), (3, None, 1), (4, "b", 2)]
    )
    return normalize(
        df, Declarations("id", [("team", "floor")]), on_violation="trust"
    ).tables


@pytest.fixture
def many_tasks(spark):
    """Return a session with AQE coalescing disabled so small inputs span many shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    return session


@pytest.mark.parametrize("apply", [VersionedTables.merge, VersionedTables.upsert])
def test_late_and_replayed_changes_do_not_overwrite_newer_versions(
    spark, table, start, tmp_path, apply
):
    tables = VersionedTables(TableStore(spark, str(tmp_path)), FEED_SPEC.version)
    tables.load(start)
    newer_changes = [
        (1, "a", None, 8, False),
        (3, None, None, 9, True),
        (5, None, 7, 7, False),
    ]
    older_changes = [(1, "a", 5, 1, False), (3, "c", 3, 2, False)]
    for changes in (newer_changes, older_changes, newer_changes):
        apply(tables, FEED_SPEC.split(table(CHANGES_SCHEMA, changes), start))

    expected_members = [(1, "a", 8), (2, "a", None), (4, "b", None), (5, None, 7)]
    assert_rows_equal(tables.read("id_main_relation").df, expected_members)
    expected_teams = [
        ("a", None, 8),
        ("b", 1, None),
        ("b", 2, None),
        ("c", 3, 2),
        (None, 7, 7),
    ]
    assert_rows_equal(tables.read("team_relation").df, expected_teams)


def test_append_quarantines_key_conflicts_and_is_idempotent(
    spark, table, start, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    store.replace(relation for relation in start if relation.name == "team_relation")
    teams = [("a", 1), (None, 2), ("c", 1), ("c", None), ("d", 4), ("d", 4)]
    incoming_df = table("team string, floor int", teams)

    assert_rows_equal(
        append_new_rows(store, incoming_df), [("team_relation", 5, 1, 3, 1, 6)]
    )
    quarantined_df = (
        TableStore(spark, str(tmp_path / "set_aside")).read("conflicting_rows").df
    )
    assert_rows_equal(quarantined_df.drop("table_name"), teams[1:4])
    assert_rows_equal(
        append_new_rows(store, incoming_df), [("team_relation", 6, 2, 3, 0, 6)]
    )


def test_surrogate_keys_follow_code_point_order_across_partitions(many_tasks):
    texts = [
        "",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{GRINNING FACE}",
        *map(str, range(200)),
    ]
    df = summary_table(
        many_tasks, [(text,) for text in [None, *texts, *texts]], "text string"
    )
    assert_rows_equal(
        assign_surrogate_keys(df, "text", "number"), enumerate(sorted(texts), start=1)
    )


@pytest.mark.parametrize("change_rate", [0, 0.03, 0.6])
def test_validity_periods_of_skewed_key_are_merged_across_partitions(
    many_tasks, change_rate
):
    rng, price, events = random.Random(1), 0, []
    for number in range(400):
        price = (price + (rng.random() < change_rate)) % 3
        events.append(
            (rng.choice(["hot"] * 6 + ["a", "z", None]), price, number // 3, number)
        )

    expected = []
    for subject in {event[0] for event in events}:
        subject_events = [event for event in events if event[0] == subject]
        runs = [
            list(run) for _, run in groupby(subject_events, key=lambda event: event[1])
        ]
        end_times = [run[0][2] for run in runs[1:]] + [None]
        for number, (run, end_time) in enumerate(zip(runs, end_times), start=1):
            expected.append((subject, number, run[0][1], run[0][2], end_time, len(run)))

    rows = events + events[::7] + [("hot", None, 5, 999), ("hot", 1, None, 998)]
    rng.shuffle(rows)
    df = summary_table(many_tasks, rows, "subject string, price int, time int, id int")
    assert_rows_equal(validity_periods(df, "subject", "price", "time", "id"), expected)
