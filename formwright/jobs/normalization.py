"""End-to-end normalization jobs. Each writes its tables and DDL, then returns the stored result."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from formwright.functions.sql import literal
from formwright.jobs.datasets import (
    CAFE_ORDERS,
    COURSE_BOOKS,
    DELIVERIES,
    ENROLMENT_FILES,
    ENROLMENTS,
    EXAM_SLOTS,
    MENU_OPTIONS,
    ORDER_FILES,
    STOCK_FILES,
    SUPPLY_DEALS,
    TUTORIALS,
    CsvArchive,
)
from formwright.model import NormalForm, label
from formwright.operators.profiling import rows_as_text
from formwright.operators.relational import (
    empty_table,
    extend,
    select,
    stack_tables,
    union_all,
    union_labelled,
)
from formwright.parallel import map_concurrently
from formwright.plans.guarded import normalize_if_valid, normalize_majority
from formwright.plans.normalize import (
    Normalization,
    OnViolation,
    Target,
    normalize,
    normalize_csv,
)
from formwright.plans.stages import Output, RunStopped
from formwright.plans.undeclared import normalize_undeclared
from formwright.sources.scratch import new_scratch_path
from formwright.sources.tables import Dataset


def normalize_csv_orders_to_4nf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the raw order files to 4NF and return the union of all final tables."""
    result = _normalize_files(spark, data_dir, ORDER_FILES, 4, output)
    return stack_tables(result.tables, CAFE_ORDERS.columns)


def normalize_csv_orders_to_5nf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the order files to 5NF, searching each 4NF table for lossless decompositions."""
    result = _normalize_files(spark, data_dir, ORDER_FILES, 5, output)
    return stack_tables(result.tables, CAFE_ORDERS.columns)


def normalize_csv_enrolments_to_3nf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decompose the enrolment files into students, courses, professors, rooms and enrolments."""
    result = _normalize_files(spark, data_dir, ENROLMENT_FILES, 3, output)
    return stack_tables(result.tables, ENROLMENTS.columns)


def normalize_csv_without_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the enrolment and stock files to 3NF given only their keys and dependencies.

    Returns the rows of the final tables as text.
    """
    output_dir = output or new_scratch_path(spark, "inferred")
    archives = (ENROLMENT_FILES, STOCK_FILES)

    def normalize_archive(archive: CsvArchive) -> DataFrame:
        constraints = replace(archive.content.declared, lists=None)
        input_path = archive.unpack(spark, data_dir)
        output_path = f"{output_dir}/{archive.name}"
        result = normalize_csv(
            spark, input_path, constraints, 3, output_path, on_violation="report"
        )
        return rows_as_text(result.tables, archive.content.columns)

    names = [archive.name for archive in archives]
    return union_labelled(
        dict(zip(names, map_concurrently(spark, normalize_archive, archives))), "source"
    )


def normalize_orders_to_1nf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode every order column containing a comma; return the elements and their parent keys."""
    dataset = replace(CAFE_ORDERS, declared=replace(CAFE_ORDERS.declared, lists=None))
    _, *list_tables = _normalize(
        spark, data_dir, dataset, 1, output, on_violation="trust"
    ).tables
    empty_df = empty_table(
        spark,
        "table_name string, order_id bigint, customer_id bigint, drink_id bigint, food_id bigint, "
        "element string",
    )
    element_dfs = (
        select(
            table.df,
            table.key[:-1],
            table_name=literal(table.name),
            element=table.key[-1],
        )
        for table in list_tables
    )
    return union_all([empty_df, *element_dfs])


def normalize_orders_to_2nf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove partial dependencies on the order key; return all tables except the list tables."""
    result = _normalize(spark, data_dir, CAFE_ORDERS, 2, output)
    return stack_tables(result.base_pieces, result.base.columns)


def normalize_deliveries_to_3nf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decompose the deliveries on shop, town and district, writing Parquet to preserve types."""
    parquet_output = Output(
        output or new_scratch_path(spark, "deliveries"), "parquet", every_stage=False
    )
    result = _normalize(spark, data_dir, DELIVERIES, 3, parquet_output)
    columns = list(DELIVERIES.columns)
    combined_df = stack_tables(result.tables, columns)
    contact_index = columns.index("supplier_contact")
    columns[contact_index : contact_index + 1] = [
        "supplier_contact.email AS contact_email",
        "supplier_contact.extension AS contact_extension",
    ]
    return combined_df.selectExpr("table_name", *columns)


def normalize_tutorials_to_bcnf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move ``subject`` to a tutor table, changing the bookings' key; tag rows with key columns."""
    tables = _normalize(spark, data_dir, TUTORIALS, "BCNF", output).tables
    labelled_tables = [
        table.with_rows(extend(table.df, key_columns=literal(label(table.key))))
        for table in tables
    ]
    return stack_tables(labelled_tables, ["key_columns", *TUTORIALS.columns])


def normalize_course_books_to_4nf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split course professors and textbooks into separate tables if they are independent."""
    result = _normalize(spark, data_dir, COURSE_BOOKS, 4, output)
    return stack_tables(result.tables, COURSE_BOOKS.columns)


def normalize_menu_options_to_4nf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move sizes and milks to their own tables, each only if its multivalued dependency holds."""
    result = _normalize(spark, data_dir, MENU_OPTIONS, 4, output)
    return stack_tables(result.tables, MENU_OPTIONS.columns)


def normalize_supply_deals_to_5nf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Discover an undeclared join dependency in the supply deals and decompose on it."""
    dataset = replace(SUPPLY_DEALS, declared=replace(SUPPLY_DEALS.declared, jds=None))
    result = _normalize(spark, data_dir, dataset, 5, output)
    return stack_tables(result.tables, SUPPLY_DEALS.columns)


def normalize_by_full_join_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Losslessly decompose the exam slots into their source tables, however many there are."""
    result = _normalize(spark, data_dir, EXAM_SLOTS, 5, output)
    if not result.is_lossless():
        raise RuntimeError("the stored tables do not rejoin to the exam slots")
    return stack_tables(result.tables, EXAM_SLOTS.columns)


def normalize_with_validation_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate three tables, publish those that meet all constraints, and return the report."""
    datasets = (ENROLMENTS, TUTORIALS, DELIVERIES)
    return normalize_if_valid(
        {dataset.name: dataset.read(spark, data_dir) for dataset in datasets},
        {dataset.name: dataset.declared for dataset in datasets},
        output or new_scratch_path(spark, "gated"),
    )


def normalize_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize dirty enrolments with valid primary keys; return tables and quarantined rows."""
    output_dir = output or new_scratch_path(spark, "quarantined")
    result = normalize_majority(
        ENROLMENTS.read(spark, data_dir), ENROLMENTS.declared, output_dir
    )
    tables = [*result.normalization.tables, result.quarantine]
    return stack_tables(tables, [*ENROLMENTS.columns, "reason"])


def normalize_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a restart: stop the enrolment normalization during the 3NF stage, then resume it.

    Returns the stored row count of each stage's tables, and the run that completed the stage.
    """

    def is_3nf_main_table(form: NormalForm, table_name: str) -> bool:
        return form is NormalForm.THIRD and table_name.endswith("_main_relation")

    parquet_output = Output(output or new_scratch_path(spark, "resumed"), "parquet")
    with suppress(RunStopped):
        _normalize(
            spark,
            data_dir,
            ENROLMENTS,
            3,
            replace(parquet_output, should_stop=is_3nf_main_table),
        )
    resumed = _normalize(
        spark, data_dir, ENROLMENTS, 3, replace(parquet_output, resume=True)
    )
    return resumed.stage_manifest().select(
        "normal_form", "table_name", "n_rows", "finished_in_run"
    )


def normalize_from_discovered_dependencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive a 3NF schema for the orders from the data alone and return the table manifest."""
    orders_df = CAFE_ORDERS.read(spark, data_dir)
    return normalize_undeclared(
        orders_df, output or new_scratch_path(spark, "discovered")
    )


def _normalize(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    target: Target,
    output: Output | str | None,
    on_violation: OnViolation = "report",
) -> Normalization:
    output = output or new_scratch_path(spark, dataset.name)
    return normalize(
        dataset.read(spark, data_dir), dataset.declared, target, output, on_violation
    )


def _normalize_files(
    spark: SparkSession,
    data_dir: str,
    archive: CsvArchive,
    target: Target,
    output: str | None,
) -> Normalization:
    return normalize_csv(
        spark,
        archive.unpack(spark, data_dir),
        archive.content.declared,
        target,
        output or new_scratch_path(spark, archive.content.name),
        schema=archive.content.schema,
        on_violation="report",
    )
