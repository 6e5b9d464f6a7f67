"""Ingest raw CSV files and export tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formwright.jobs.datasets import (
    CAFE_ORDERS,
    DELIVERIES,
    ENROLMENT_FILES,
    ENROLMENTS,
    ORDER_FILES,
    CsvArchive,
)
from formwright.model import NormalForm, Relation
from formwright.operators.relational import project, union_labelled
from formwright.parallel import map_concurrently, run_concurrently
from formwright.plans.normalize import rejected_records_table, set_aside
from formwright.sources.archive import file_id_sql
from formwright.sources.csv_records import read_records, read_content_records
from formwright.sources.csv_scan import (
    infer_column_types,
    build_ingestion_report,
    read_csv,
)
from formwright.sources.scratch import new_scratch_path
from formwright.sources.store import TableStore

ARCHIVES = (ORDER_FILES, ENROLMENT_FILES)
EXPORTED_DELIVERY_COLUMNS = (
    "delivery_id",
    "delivered_at",
    "chilled",
    "quantity",
    "unit_price",
    "handling",
    "remark",
)

_FILE_ID = f"{file_id_sql('_file')} AS file_id"


def csv_scan_with_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return valid records from the order files as typed rows and quarantine the rest."""
    scan = read_csv(spark, ORDER_FILES.unpack(spark, data_dir), CAFE_ORDERS.schema)
    set_aside(
        spark,
        output or new_scratch_path(spark, "intake"),
        [rejected_records_table(scan)],
    )
    return scan.located.selectExpr(_FILE_ID, *CAFE_ORDERS.columns)


def csv_encoding_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite enrolment files (some ISO-8859-1) as UTF-8, tagging rows with the source encoding."""
    output_dir = output or new_scratch_path(spark, "recoded")
    scan = read_csv(spark, ENROLMENT_FILES.unpack(spark, data_dir), ENROLMENTS.schema)
    records_df = scan.located.selectExpr(
        _FILE_ID, "_encoding AS encoding", *ENROLMENTS.columns
    )
    store = TableStore(spark, output_dir, "csv")
    run_concurrently(
        spark,
        lambda: store.export([Relation(ENROLMENTS.name, records_df, ())]),
        lambda: set_aside(spark, output_dir, [rejected_records_table(scan)]),
    )
    return store.read(ENROLMENTS.name).df


def csv_infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types for the order and enrolment files from all their records."""

    def infer_schema(archive: CsvArchive) -> tuple[str, DataFrame]:
        records_df = read_records(spark, archive.unpack(spark, data_dir))
        return archive.name, infer_column_types(records_df)

    return union_labelled(
        dict(map_concurrently(spark, infer_schema, ARCHIVES)), "source"
    )


def csv_file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's encoding, padded headers, and valid, short and invalid record counts."""
    reports = {}
    for archive in ARCHIVES:
        files_df = archive.read(spark, data_dir)
        reports[archive.name] = build_ingestion_report(
            files_df.selectExpr("file_id AS _file"),
            read_content_records(files_df, file="file_id", content="csv_bytes"),
            archive.content.schema,
        )
    column_renames = {"file": "file_id", "bad_value_records": "bad_integer_records"}
    return union_labelled(reports, "source").withColumnsRenamed(column_renames)


def csv_write_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export delivery-level columns as CSV, overwriting any earlier export, and read them back."""
    deliveries_df = project(DELIVERIES.read(spark, data_dir), EXPORTED_DELIVERY_COLUMNS)
    table = Relation(
        "delivery_id_main_relation", deliveries_df, DELIVERIES.declared.key
    )
    output_dir = output or new_scratch_path(spark, "export")
    store = TableStore(spark, f"{output_dir}/{NormalForm.THIRD.label}", "csv")
    store.export([table])
    return store.read(table.name).df
