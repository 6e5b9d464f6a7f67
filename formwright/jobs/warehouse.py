"""Publish, update and query normalized tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from formwright.jobs.datasets import (
    CAFE_ORDERS,
    COURSE_BOOKS,
    DELIVERIES,
    ENROLMENT_CHANGES,
    ENROLMENT_FEED,
    ENROLMENTS,
    ORDER_FILES,
    build_3nf_tables,
)
from formwright.functions.sql import literal
from formwright.model import Columns, Relation, merged, shared
from formwright.operators.anomalies import copies_left_stale, facts_lost_by_deletion
from formwright.operators.ddl import (
    format_sql_script,
    create_statements,
    foreign_key_statements,
)
from formwright.operators.decompose import split_on_mvd
from formwright.operators.history import validity_periods
from formwright.operators.joins import join_on
from formwright.operators.lists import clean_cells
from formwright.operators.profiling import profile_schema
from formwright.operators.relational import (
    aggregate,
    diff_relations,
    drop_null_rows,
    extend,
    project,
    select,
    stack_tables,
    union_labelled,
)
from formwright.operators.surrogates import with_surrogate_keys
from formwright.parallel import run_concurrently
from formwright.plans.append import append_new_rows
from formwright.plans.export import export_load_files
from formwright.plans.merge import VersionedTables
from formwright.plans.migrate import migrate
from formwright.plans.normalize import normalize, rejected_records_table
from formwright.plans.stages import STATEMENTS_FILE
from formwright.sources import files
from formwright.sources.catalog import load_relations, save_relations
from formwright.sources.csv_scan import read_csv
from formwright.sources.scratch import new_scratch_path
from formwright.sources.store import TableStore

FOREIGN_KEYS_FILE = "foreign_keys.sql"

CONTACT_COLUMNS = {
    "contact_email": "supplier_contact.email",
    "contact_extension": "supplier_contact.extension",
}

# Delivery tables before the migration, each keyed by its first column.
LEGACY_DELIVERY_TABLES = {
    "delivery_id_main_relation": (
        (
            "delivery_id",
            "shop_id",
            "supplier_id",
            "ingredient",
            "quantity",
            "unit_price",
        )
    ),
    "shop_id_relation": ("shop_id", "shop_name", "town"),
    "town_relation": ("town", "district", "province"),
    "ingredient_relation": ("ingredient", "chilled"),
}


def publish_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str = "cafe",
) -> DataFrame:
    """Publish the 3NF order tables to the catalog and return a profile of the stored columns."""
    tables = build_3nf_tables(spark, data_dir, CAFE_ORDERS).tables
    save_relations(tables, database, output or new_scratch_path(spark, "catalog"))
    published = load_relations(spark, database, [table.name for table in tables])
    return profile_schema(published).selectExpr(
        "table_name",
        "column_name",
        "sql_type AS data_type",
        "is_key",
        "n_rows",
        "null_count",
    )


def create_table_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the DDL script for the normalized college database and return its statements."""
    [professor_mvd] = COURSE_BOOKS.declared.mvds
    tables = [
        *build_3nf_tables(spark, data_dir, ENROLMENTS).tables,
        *split_on_mvd(COURSE_BOOKS.relation(spark, data_dir), professor_mvd),
    ]
    statements = create_statements(tables)
    script = format_sql_script(row.ddl for row in statements.collect())
    files.write_text(
        spark,
        f"{output or new_scratch_path(spark, 'schema')}/{STATEMENTS_FILE}",
        script,
    )
    return statements


def create_foreign_key_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive foreign keys for the 3NF order tables and write the enforceable ones to a script."""
    foreign_keys = foreign_key_statements(
        build_3nf_tables(spark, data_dir, CAFE_ORDERS).tables
    )
    script = format_sql_script(
        row.ddl for row in foreign_keys.collect() if row.enforceable
    )
    files.write_text(
        spark,
        f"{output or new_scratch_path(spark, 'schema')}/{FOREIGN_KEYS_FILE}",
        script,
    )
    return foreign_keys


def export_database_load_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the 3NF delivery tables as CSV and standard SQL that a database can load unchanged.

    The export runs twice so that the record counts demonstrate it is idempotent.
    """

    def flatten_columns(columns: Columns) -> Columns:
        return merged(
            CONTACT_COLUMNS if name == "supplier_contact" else [name]
            for name in columns
        )

    flattened_df = select(
        extend(DELIVERIES.read(spark, data_dir), **CONTACT_COLUMNS),
        flatten_columns(DELIVERIES.columns),
    )
    fds = [(lhs, flatten_columns(rhs)) for lhs, rhs in DELIVERIES.declared.fds]
    schema = normalize(
        flattened_df, replace(DELIVERIES.declared, fds=fds), on_violation="trust"
    )
    output_dir = output or new_scratch_path(spark, "load-files")
    export_load_files(schema.tables, output_dir)
    return export_load_files(schema.tables, output_dir)


def migrate_normalized_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop one FD from the stored deliveries and add two; return rows with their table's action."""
    store = TableStore(spark, output or new_scratch_path(spark, "migrated"))
    if not store.tables:
        deliveries = DELIVERIES.read(spark, data_dir)
        layout = LEGACY_DELIVERY_TABLES.items()
        store.replace(
            Relation(name, project(deliveries, cols), cols[0]) for name, cols in layout
        )
    added_fds = [
        ("district", "province"),
        (["supplier_id", "ingredient"], "unit_price"),
    ]
    actions = migrate(store, added_fds, withdrawn=[("ingredient", "chilled")]).actions
    tables = [
        t.with_rows(extend(t.df, action=literal(actions[t.name])))
        for t in store.relations()
    ]
    columns = shared(DELIVERIES.columns, merged(LEGACY_DELIVERY_TABLES.values()))
    return stack_tables(tables, ["action", *columns])


def merge_enrolment_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the 3NF enrolment tables, initializing them if ``output`` is new.

    Returns the merged rows, each with the ``change_id`` that wrote it.
    """
    store = TableStore(spark, output or new_scratch_path(spark, "roll"))
    tables = VersionedTables(store, ENROLMENT_FEED.version)
    initial_tables = build_3nf_tables(spark, data_dir, ENROLMENTS).tables
    if not store.tables:
        tables.load(initial_tables)
    tables.merge(
        ENROLMENT_FEED.split(ENROLMENT_CHANGES.read(spark, data_dir), initial_tables)
    )
    return stack_tables(tables.relations(), [*ENROLMENTS.columns, "change_id"])


def append_order_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming order files to the keyed order tables and return row counts per table."""
    store = TableStore(spark, output or new_scratch_path(spark, "orders"))

    def initialize_store() -> None:
        if not store.tables:
            tables = build_3nf_tables(spark, data_dir, CAFE_ORDERS).base_pieces
            store.replace(table for table in tables if table.columns != table.key)

    _, scan = run_concurrently(
        spark,
        initialize_store,
        lambda: read_csv(
            spark, ORDER_FILES.unpack(spark, data_dir), CAFE_ORDERS.schema
        ),
    )
    return append_new_rows(
        store, clean_cells(scan.rows), [rejected_records_table(scan)]
    )


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment rows present only before ('left') or after ('right') the changes."""
    before = ENROLMENTS.read(spark, data_dir)
    after = ENROLMENT_FEED.apply(ENROLMENT_CHANGES.read(spark, data_dir), before)
    return diff_relations(before, after)


def find_deletion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the facts that the denormalized table would lose by deleting withdrawn enrolments."""
    withdrawals = ENROLMENT_CHANGES.read(spark, data_dir).filter("withdrawn")
    return facts_lost_by_deletion(
        ENROLMENTS.read(spark, data_dir),
        select(withdrawals, ENROLMENTS.declared.key),
        ENROLMENTS.declared.fds,
    )


def find_update_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the facts that the feed updated in some denormalized enrolment rows but not all."""
    changes = ENROLMENT_CHANGES.read(spark, data_dir)
    feed = ENROLMENT_FEED
    enrolments = feed.apply(changes, ENROLMENTS.read(spark, data_dir))
    upserts = changes.filter("NOT withdrawn")
    return copies_left_stale(enrolments, upserts, ENROLMENTS.declared.fds, feed.version)


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign course and textbook surrogate keys; return the link table joined to its lookups."""
    columns = ["course", "textbook"]
    store = TableStore(spark, output or new_scratch_path(spark, "surrogates"))
    store.replace(with_surrogate_keys(COURSE_BOOKS.read(spark, data_dir), columns))
    *lookups, link_table = store.relations()
    joined_df = link_table.df
    for lookup in lookups:
        joined_df = join_on(joined_df, lookup.df, lookup.key, "left")
    return select(joined_df, [*columns, *link_table.key])


def extract_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each unit price per supplier and ingredient."""
    periods = validity_periods(
        DELIVERIES.read(spark, data_dir),
        subject=["supplier_id", "ingredient"],
        value="unit_price",
        time="delivered_at",
        event_id="delivery_id",
    )
    return periods.withColumnRenamed("n_events", "n_deliveries")


def customer_allergens_from_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's orders that contain each allergen in a drink, a food, or either."""
    schema = build_3nf_tables(spark, data_dir, CAFE_ORDERS)

    def get_order_allergens(kind: str) -> DataFrame:
        join_key = f"{kind}_id"
        order_items = project(
            schema.table(f"order_id_{join_key}_relation").df, ["order_id", join_key]
        )
        allergens = schema.table(f"{kind}_allergen_relation").df.toDF(
            join_key, "allergen"
        )
        return join_on(
            order_items, allergens.filter("allergen <> 'NONE'"), [join_key]
        ).drop(join_key)

    order_allergens = aggregate(
        union_labelled(
            {kind: get_order_allergens(kind) for kind in ("drink", "food")}, "kind"
        ),
        ["order_id", "allergen"],
        in_drink="bool_or(kind = 'drink')",
        in_food="bool_or(kind = 'food')",
    )
    customers = project(
        schema.table("order_id_relation").df, ["order_id", "customer_id"]
    )
    return aggregate(
        join_on(order_allergens, drop_null_rows(customers), ["order_id"]),
        ["customer_id", "allergen"],
        drink_orders="count_if(in_drink)",
        food_orders="count_if(in_food)",
        n_orders="count(*)",
    )
