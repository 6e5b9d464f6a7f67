"""Export normalized tables as CSV files and DDL, ready to load into a relational database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formwright.functions.sql import any_null, case_when, quote
from formwright.model import NormalForm, Relation, unused_name
from formwright.operators.ddl import format_sql_script, create_statement
from formwright.operators.joins import join_on
from formwright.operators.relational import aggregate, drop_null_rows, select, union_all
from formwright.operators.tagging import sum_by_tag
from formwright.parallel import map_concurrently, run_concurrently
from formwright.plans.normalize import set_aside
from formwright.plans.stages import STATEMENTS_FILE
from formwright.sources import files
from formwright.sources.formats import is_csv_compatible, read_files
from formwright.sources.scratch import materialize
from formwright.sources.store import TableStore


def export_load_files(
    relations: Sequence[Relation], folder: str, form: NormalForm = NormalForm.THIRD
) -> DataFrame:
    """Write each table as CSV to ``<folder>/<form>/<table>``, overwriting any previous export.

    ``<folder>/<form>/create_tables.sql`` contains the DDL in standard SQL. Rows that violate the
    primary key are quarantined in ``<folder>/set_aside`` with the reason 'null_key' or
    'shared_key'. Returns ``table_name, path, held_rows, file_rows, ddl``, where ``file_rows`` is
    the number of rows read back from that path.
    """
    spark = relations[0].df.sparkSession
    if unsupported := [
        table.name for table in relations if not is_csv_compatible(table.df.schema)
    ]:
        raise ValueError(
            f"CSV cannot hold the types of {unsupported}; flatten them first"
        )
    valid, rejected = zip(*map_concurrently(spark, _split_rejected_rows, relations))
    store = TableStore(spark, f"{folder}/{form.label}", "csv")
    run_concurrently(
        spark, lambda: store.export(valid), lambda: set_aside(spark, folder, rejected)
    )

    metadata = [store.tables[table.name] for table in valid]
    statements = [
        create_statement(t, meta.widths, "standard") for t, meta in zip(valid, metadata)
    ]
    files.write_text(
        spark, f"{store.folder}/{STATEMENTS_FILE}", format_sql_script(statements)
    )

    paths = [f"{form.label}/{table.folders[0]}" for table in metadata]
    tagged = [
        select(table.df, _tag=str(tag), _held="true")
        for tag, table in enumerate(rejected)
    ]
    for tag, (path, table) in enumerate(zip(paths, metadata)):
        exported_df = read_files(spark, [f"{folder}/{path}"], table.row_type, "csv")
        tagged.append(select(exported_df, _tag=str(tag), _held="false"))
    labels = {
        "table_name": [table.name for table in metadata],
        "path": paths,
        "ddl": statements,
    }
    report = sum_by_tag(
        union_all(tagged), labels, held_rows="_held", file_rows="NOT _held"
    )
    return select(report, ["table_name", "path", "held_rows", "file_rows", "ddl"])


def _split_rejected_rows(table: Relation) -> tuple[Relation, Relation]:
    """Split a table into rows that satisfy its primary key and rejected rows with a reason."""
    reason_col = unused_name("reason", table.columns)
    key_counts = aggregate(
        drop_null_rows(table.df, table.key), table.key, _claims="count(*)"
    )
    reason_expr = case_when(
        [(any_null(table.key), "'null_key'"), ("_claims > 1", "'shared_key'")]
    )
    joined = join_on(table.df, key_counts.filter("_claims > 1"), table.key, "left")
    flagged = materialize(select(joined, table.columns, **{reason_col: reason_expr}))
    valid_df = select(flagged.filter(f"{quote(reason_col)} IS NULL"), table.columns)
    rejected_df = flagged.filter(f"{quote(reason_col)} IS NOT NULL")
    return table.with_rows(valid_df), Relation(table.name, rejected_df, ())
