"""Run the streaming jobs by replaying stored tables in batches, restarting the query for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formwright.jobs.datasets import (
    CAFE_ORDERS,
    DELIVERIES,
    ENROLMENT_CHANGES,
    ENROLMENT_FEED,
    ENROLMENTS,
    MENU_OPTIONS,
    MILK_MVD,
    ORDER_FILES,
    build_3nf_tables,
)
from formwright.model import Dependency, without
from formwright.operators.relational import empty_table, stack_tables
from formwright.plans.normalize import normalize
from formwright.sources.scratch import new_scratch_path
from formwright.sources.store import TableStore
from formwright.streaming.monitors import (
    DailyDependencyCheck,
    DependencyMonitor,
    StreamFactValidator,
    MultivaluedMonitor,
)
from formwright.streaming.replay import replay_files, replay_table
from formwright.streaming.tables import CsvFolderTables, ListTable, UpsertedTables


def stream_csv_folder_to_3nf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load arriving files incrementally into the 3NF order tables and return the final rows."""
    output_dir = output or new_scratch_path(spark, "order-stream")
    job = CsvFolderTables(spark, output_dir, CAFE_ORDERS.schema, CAFE_ORDERS.declared)
    replay_files(ORDER_FILES.read(spark, data_dir), job.writer)
    return stack_tables(
        job.relations(), without(CAFE_ORDERS.columns, CAFE_ORDERS.declared.lists)
    )


def stream_list_extraction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract lot codes from the delivery stream, deduplicating them if a delivery is resent."""
    output_dir = output or new_scratch_path(spark, "lot-codes")
    job = ListTable(
        spark, output_dir, DELIVERIES.schema, "lot_codes", DELIVERIES.declared.key
    )
    replay_table(
        DELIVERIES.read(spark, data_dir).select("delivery_id", "lot_codes"), job.writer
    )
    return job.read().withColumnRenamed("lot_codes", "lot_code")


def stream_upsert_normalized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert changes into empty 3NF enrolment tables and return each row with its ``change_id``."""
    output_dir = output or new_scratch_path(spark, "roll-stream")
    empty_df = empty_table(spark, ENROLMENTS.schema)
    layout = normalize(empty_df, ENROLMENTS.declared, on_violation="trust").tables
    job = UpsertedTables(
        spark, output_dir, ENROLMENT_CHANGES.schema, layout, ENROLMENT_FEED
    )
    replay_table(ENROLMENT_CHANGES.read(spark, data_dir), job.writer)
    return stack_tables(job.relations(), [*ENROLMENTS.columns, "change_id"])


def stream_dependency_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report FD violations by student, course and professor, with the first conflicting change."""
    output_dir = output or new_scratch_path(spark, "dependency-monitor")
    fds = ENROLMENT_CHANGES.declared.fds
    job = DependencyMonitor(
        spark, output_dir, ENROLMENT_CHANGES.schema, fds, event_id="change_id"
    )
    changes = ENROLMENT_CHANGES.read(spark, data_dir)
    replay_table(changes, lambda stream: job.writer(stream.filter("NOT withdrawn")))
    return job.conflicts().withColumnRenamed("n_events", "n_changes")


def stream_daily_dependency_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count changes, late changes and enrolments with multiple professors per event date."""
    job = DailyDependencyCheck(
        spark,
        output or new_scratch_path(spark, "daily-check"),
        ENROLMENT_CHANGES.schema,
        Dependency(ENROLMENTS.declared.key, "professor"),
        event_id="change_id",
        made_at="changed_at",
        logged_at="logged_at",
        exempt="withdrawn",
        days_per_range=28,
    )
    replay_table(ENROLMENT_CHANGES.read(spark, data_dir), job.writer)
    renames = {
        "day": "change_day",
        "n_events": "n_changes",
        "late_events": "late_changes",
    }
    return job.days().withColumnsRenamed(renames)


def stream_check_against_stored_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each change against the stored enrolments, per FD: new, agrees or conflicts."""
    output_dir = output or new_scratch_path(spark, "fact-check")
    enrolment_store = TableStore(spark, f"{output_dir}/roll")
    enrolment_store.replace(build_3nf_tables(spark, data_dir, ENROLMENTS).tables)
    job = StreamFactValidator(
        spark,
        f"{output_dir}/checks",
        ENROLMENT_CHANGES.schema,
        known=[table.df for table in enrolment_store.relations()],
        fds=ENROLMENTS.declared.fds,
        event_id="change_id",
    )
    changes = ENROLMENT_CHANGES.read(spark, data_dir)
    replay_table(changes, lambda stream: job.writer(stream.filter("NOT withdrawn")))
    return job.verdicts()


def stream_multivalued_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the offers still missing a milk combination at the end of the menu stream."""
    output_dir = output or new_scratch_path(spark, "menu-monitor")
    job = MultivaluedMonitor(spark, output_dir, MENU_OPTIONS.schema, MILK_MVD)
    replay_table(MENU_OPTIONS.read(spark, data_dir), job.writer)
    return job.incomplete_groups().withColumnsRenamed(
        {"n_right": "n_milks", "n_rest": "n_others"}
    )
