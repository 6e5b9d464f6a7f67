"""Test that external tools can read the exported files and run the generated DDL."""

from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from formwright import Relation, TableStore
from formwright.jobs import intake, normalization, warehouse
from formwright.jobs.datasets import DELIVERIES, build_3nf_tables
from formwright.operators.ddl import create_statements
from formwright.plans.export import export_load_files
from formwright.sources import files
from tests.support import assert_rows_equal


def load(export_dir, report):
    """Run the exported DDL in DuckDB, load the CSV files and return the connection."""
    connection = duckdb.connect()
    connection.execute((export_dir / "3NF" / "create_tables.sql").read_text())
    for row in report:
        options = "HEADER, ALLOW_QUOTED_NULLS false, AUTO_DETECT false, NEW_LINE '\\n'"
        connection.execute(
            f"COPY {row.table_name} FROM '{export_dir / row.path}/*.csv' ({options})"
        )
    return connection


def test_second_export_loads_into_database_unchanged(spark, table, tmp_path):
    schema = 'id int, `say "x"` string, at timestamp_ntz, price decimal(10,2)'
    valid_rows = [
        (1, None, datetime(2024, 2, 29, 1, 2, 3, 4), Decimal("1.50")),
        (2, "", None, None),
        (3, ' a,"b"\\\nNULL ', None, None),
    ]
    quarantined_rows = [
        (None, "x", None, None),
        (4, "y" * 300, None, None),
        (4, "z", None, None),
    ]
    export_load_files(
        [Relation("t", table(schema, [(9, "old", None, None)]), "id")], str(tmp_path)
    )
    report = export_load_files(
        [Relation("t", table(schema, valid_rows + quarantined_rows), "id")],
        str(tmp_path),
    )

    columns = (
        '"id" INTEGER, "say ""x""" VARCHAR(255), "at" TIMESTAMP, "price" DECIMAL(10,2)'
    )
    assert_rows_equal(
        report,
        [("t", "3NF/t", 3, 3, f'CREATE TABLE "t" ({columns}, PRIMARY KEY ("id"));')],
    )
    assert (
        load(tmp_path, report.collect()).execute("FROM t ORDER BY id").fetchall()
        == valid_rows
    )
    reasons_df = (
        TableStore(spark, str(tmp_path / "set_aside"))
        .read("t")
        .df.select("id", "reason")
    )
    assert_rows_equal(
        reasons_df, [(None, "null_key"), (4, "shared_key"), (4, "shared_key")]
    )


def test_deliveries_export_loads_into_database(spark, data_root, tmp_path):
    report = warehouse.export_database_load_files(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    )
    connection = load(tmp_path, report := report.collect())
    for row in report:
        assert len(connection.table(row.table_name)) == row.file_rows


def test_standard_ddl_runs_for_primitive_and_nested_types(spark, table, data_root):
    typed_df = table(
        "a tinyint, b float, c double, d binary, e timestamp, f date, g array<string>",
        [],
    )
    tables = build_3nf_tables(spark, str(data_root / "sf0.001"), DELIVERIES).tables
    connection = duckdb.connect()
    for row in create_statements(
        [*tables, Relation("typed", typed_df, "a")], "standard"
    ).collect():
        connection.execute(row.ddl)
    assert len(connection.execute("SHOW TABLES").fetchall()) == 8


def test_second_export_does_not_duplicate_rows(spark, data_root, tmp_path):
    for _ in range(2):
        result_df = intake.csv_write_round_trip(
            spark, str(data_root / "sf0.001"), str(tmp_path)
        )
    table_dir = str(tmp_path / "3NF" / "delivery_id_main_relation")
    raw_df = spark.read.csv(
        table_dir, header=True, multiLine=True, escape='"', recursiveFileLookup=True
    )
    assert raw_df.count() == result_df.count()


def test_resume_does_not_duplicate_rows(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    sizes_df = normalization.normalize_resume_after_stop(spark, data_dir, str(tmp_path))
    for normal_form, name, n_rows, _ in sizes_df.collect():
        assert (
            len(duckdb.sql(f"FROM '{tmp_path / normal_form / name}/**/*.parquet'"))
            == n_rows
        )


def test_export_retains_old_data_and_moves_only_managed_directories(
    spark, table, tmp_path
):
    def export(name, value):
        store = TableStore(spark, str(tmp_path))
        store.export([Relation(name, table("n int", [(value,)]), "n")])
        return store

    (tmp_path / "foreign").mkdir()
    export("own", 1)
    with pytest.raises(FileExistsError, match="not from an earlier export"):
        export("foreign", 2)
    [obsolete_dir] = export("own", 3).obsolete_folders()
    assert_rows_equal(spark.read.parquet(obsolete_dir), [(1,)])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "own")), [(3,)])


def test_export_can_be_retried_after_partial_publish_failure(
    spark, table, tmp_path, monkeypatch
):
    relations = [Relation(name, table("n int", [(1,)]), "n") for name in "ab"]
    publish = files.publish

    def fail_on_second_table(spark, staging_path, target):
        if target == str(tmp_path / "b"):
            raise ConnectionError
        publish(spark, staging_path, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "publish", fail_on_second_table)
        TableStore(spark, str(tmp_path)).export(relations)
    assert not TableStore(spark, str(tmp_path)).tables
    TableStore(spark, str(tmp_path)).export(relations)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "[ab]"), recursiveFileLookup=True),
        [(1,), (1,)],
    )
