"""Tests for streaming output between micro-batches and after a crash before the checkpoint commit."""

import re
from datetime import date, datetime, timedelta

import pytest

from formwright import Declarations, Dependency, MultivaluedDependency, normalize
from formwright.plans.merge import ChangeFeedSpec
from formwright.sources.csv_records import WHOLE_FILE_BYTES
from formwright.streaming import monitors, tables
from formwright.streaming.replay import watch_files
from formwright.streaming.runtime import STATE_SETTINGS, run_available_now
from tests.support import assert_rows_equal

EVENTS_SCHEMA = "id bigint, team string, floor int"
TEAM_FLOOR_FDS = [("team", "floor")]
STAFF_DECLARATIONS = Declarations("id", TEAM_FLOOR_FDS, lists=())


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run_and_crash(spark, tmp_path):
    """Run a job, then delete its latest checkpoint commit to simulate a crash."""

    def run(job, stream):
        run_available_now(
            spark, job.writer(stream), {"spark.sql.shuffle.partitions": "2"}
        )
        commits_dir = tmp_path / "out" / "_checkpoint" / "commits"
        last_batch_id = max(path.name for path in commits_dir.glob("[0-9]"))
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()
        return job

    return run


@pytest.fixture
def send(spark, table, tmp_path, run_and_crash):
    """Send rows to a new job instance, which must first replay the previous batch."""

    def send_batch(job, schema, rows):
        input_dir = str(tmp_path / "inbox")
        table(schema, rows).write.mode("append").parquet(input_dir)
        return run_and_crash(job, spark.readStream.schema(schema).parquet(input_dir))

    return send_batch


def test_csv_stream_writes_valid_and_rejected_rows_exactly_once(
    spark, folder, tmp_path, run_and_crash
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, records in enumerate(["1,a,1\nx,a,1\n2,,2", "2,,2\n3,a,9"]):
        (input_dir / f"{index}.csv").write_text(f"id,team,floor\n{records}")
        job = tables.CsvFolderTables(spark, folder, EVENTS_SCHEMA, STAFF_DECLARATIONS)
        run_and_crash(job, watch_files(spark, str(input_dir)))
    teams, members = job.relations()
    assert_rows_equal(teams.df, [("a", 1), ("a", 9), (None, 2)])
    assert_rows_equal(members.df, [(1, "a"), (2, None), (3, "a")])
    assert_rows_equal(job.rejected().select("record"), [("x,a,1",)])


def test_late_file_scans_only_matching_range_partitions(
    spark, table, folder, tmp_path, capsys
):
    (input_dir := tmp_path / "inbox").mkdir()
    job = tables.CsvFolderTables(
        spark, folder, EVENTS_SCHEMA, STAFF_DECLARATIONS, ids_per_range=10
    )
    for index, ids in enumerate([range(50), [3, 49, 50]]):
        (input_dir / f"{index}.csv").write_text(
            "id,team,floor" + "".join(f"\n{n},a,1" for n in ids)
        )
        run_available_now(spark, job.writer(watch_files(spark, str(input_dir))))
    assert job.relations()[1].df.count() == 51

    pruned_df = job.stored_near(table(EVENTS_SCHEMA, [(3, "a", 1), (51, "a", 1)]))[
        "id_main_relation"
    ]
    assert_rows_equal(pruned_df, [(n, "a") for n in [*range(10), 50]])
    pruned_df.explain("formatted")
    assert "PartitionFilters: [_range" in capsys.readouterr().out


def test_large_input_file_is_read_in_chunks(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    name = "x" * 1000 + "\ny"
    record = f'1,"{name}",2\n'
    (input_dir / "large[1].csv").write_text(
        "id,team,floor\n" + record * (WHOLE_FILE_BYTES // 1000)
    )
    (input_dir / "small.csv").write_text("id,team,floor\n2,a,1")
    job = tables.CsvFolderTables(spark, folder, EVENTS_SCHEMA, STAFF_DECLARATIONS)
    run_available_now(spark, job.writer(watch_files(spark, str(input_dir))))
    assert_rows_equal(job.relations()[0].df, [(name, 2), ("a", 1)])


def test_list_elements_are_emitted_once(spark, folder, send):
    schema = "id int, tags array<string>"
    for rows in ([(1, ["a", " a"]), (2, None)], [(1, ["{a}", "b", None])]):
        job = send(tables.ListTable(spark, folder, schema, "tags", "id"), schema, rows)
    assert_rows_equal(job.read(), [(1, "a"), (1, "b")])
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_late_upsert_does_not_restore_deleted_row(spark, table, folder, send):
    schema = f"{EVENTS_SCHEMA}, version int, gone boolean"
    layout = normalize(table(EVENTS_SCHEMA, []), STAFF_DECLARATIONS).tables
    feed_spec = ChangeFeedSpec(key=("id",), version=("version",), deleted="gone")

    def create_job():
        return tables.UpsertedTables(spark, folder, schema, layout, feed_spec)

    _, members = send(create_job(), schema, [(1, "a", 1, 1, False)]).relations()
    assert_rows_equal(members.df, [(1, "a", 1)])
    send(create_job(), schema, [(1, None, None, 3, True)])
    teams, members = send(create_job(), schema, [(1, "a", 2, 2, False)]).relations()
    assert_rows_equal(members.df, [])
    assert_rows_equal(teams.df, [("a", 2, 2)])


def test_out_of_order_event_updates_first_conflict(spark, folder, send):
    def send_and_get_conflicts(rows):
        job = monitors.DependencyMonitor(
            spark, folder, EVENTS_SCHEMA, TEAM_FLOOR_FDS, "id"
        )
        return send(job, EVENTS_SCHEMA, rows).conflicts()

    first_batch = [(5, None, 1), (6, None, None), (7, "a", 1)]
    assert_rows_equal(send_and_get_conflicts(first_batch), [("team", None, 2, 2, 6)])
    assert_rows_equal(
        send_and_get_conflicts([(5, None, 1), (2, None, None)]),
        [("team", None, 3, 2, 5)],
    )


def test_late_event_updates_counts_for_its_event_date(spark, folder, send, capsys):
    schema = f"{EVENTS_SCHEMA}, made timestamp_ntz, logged timestamp_ntz, gone boolean"
    columns = {
        "event_id": "id",
        "made_at": "made",
        "logged_at": "logged",
        "exempt": "gone",
    }

    def create_job():
        fd = Dependency("team", "floor")
        return monitors.DailyDependencyCheck(spark, folder, schema, fd, **columns)

    def send_and_get_daily_counts(*events):
        rows = [
            (
                *event,
                datetime(2025, 1, day, 23),
                datetime(2025, 1, day, 23) + delay,
                is_deleted,
            )
            for *event, day, delay, is_deleted in events
        ]
        return send(create_job(), schema, rows).days()

    on_time_event = (1, "a", 1, 1, timedelta(hours=1), False)
    second_day = (date(2025, 1, 2), 1, 0, 0, 0)
    daily_df = send_and_get_daily_counts(
        on_time_event, (2, "a", 2, 2, timedelta(0), True)
    )
    assert_rows_equal(daily_df, [(date(2025, 1, 1), 1, 0, 1, 0), second_day])
    daily_df = send_and_get_daily_counts(
        on_time_event, (3, "a", None, 1, timedelta(days=30), False)
    )
    assert_rows_equal(daily_df, [(date(2025, 1, 1), 2, 1, 1, 1), second_day])
    create_job().recount([0]).explain("formatted")
    assert re.search(r"PartitionFilters: .*_range", capsys.readouterr().out)


def test_completed_group_is_removed_from_mvd_report(spark, folder, send):
    def send_and_get_incomplete_groups(rows):
        mvd = MultivaluedDependency("id", "team")
        job = monitors.MultivaluedMonitor(spark, folder, EVENTS_SCHEMA, mvd)
        return send(job, EVENTS_SCHEMA, rows).incomplete_groups()

    assert_rows_equal(
        send_and_get_incomplete_groups([(1, "a", 1), (1, None, 2), (1, "a", 2)]),
        [(1, 3, 2, 2, 1)],
    )
    assert_rows_equal(send_and_get_incomplete_groups([(1, None, 1), (1, "a", 1)]), [])


def test_each_event_is_validated_once(spark, table, folder, send):
    reference_dfs = [
        table("team string, floor int", [("a", 1), ("a", None), (None, 2)])
    ]
    for rows in ([(1, "a", None), (2, None, 1)], [(1, "a", None), (3, "b", 1)]):
        job = send(
            monitors.StreamFactValidator(
                spark, folder, EVENTS_SCHEMA, reference_dfs, TEAM_FLOOR_FDS, "id"
            ),
            EVENTS_SCHEMA,
            rows,
        )
    assert_rows_equal(
        job.verdicts(),
        [(1, "team", "agrees"), (2, "team", "conflicts"), (3, "team", "new")],
    )
