"""Validate proposed decompositions, discover lossless ones, and rejoin projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formwright.jobs.datasets import (
    CAFE_ORDERS,
    COURSE_BOOKS,
    DEAL_COLUMNS,
    DEAL_PAIRS,
    DELIVERIES,
    ENROLMENTS,
    MENU_OPTIONS,
    MILK_MVD,
    SUPPLY_DEALS,
    TUTORIALS,
)
from formwright.model import Dependency, Finding, Relation, without
from formwright.operators.conflicts import fd_violations
from formwright.operators.decompose import log_finding, split_on_jd
from formwright.operators.join_dependencies import find_join_dependencies
from formwright.operators.joins import natural_join
from formwright.operators.lists import clean_cells
from formwright.operators.lossless import (
    check_lossless,
    missing_combinations,
    measure_split,
    spurious_rows,
)
from formwright.operators.relational import (
    drop_null_rows,
    project,
    select,
    stack_tables,
    union_labelled,
)
from formwright.parallel import map_concurrently
from formwright.plans.normalize import write_findings
from formwright.sources.scratch import new_scratch_path
from formwright.sources.tables import Dataset

ENROLMENT_LINK_COLUMNS = ("student_id", "course", "professor")
TUTORIAL_PROJECTIONS = (
    ("tutor_id", "subject"),
    ("student_id", "tutor_id", "weekly_hours"),
)
ORDER_PROJECTIONS = (
    ("customer_id", "customer_name"),
    ("drink_id", "drink_name"),
    ("food_id", "food_name"),
    (
        "order_id",
        "order_date",
        "total_cost",
        "total_drink_cost",
        "total_food_cost",
        "customer_id",
    ),
    ("order_id", "drink_id", "drink_size", "drink_quantity", "milk"),
    ("order_id", "food_id", "food_quantity"),
    ("order_id", "drink_id", "food_id"),
)


def rejoin_normalized_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the denormalized orders from seven projections; the first three share no column."""
    orders = clean_cells(CAFE_ORDERS.read(spark, data_dir))
    rejoined = natural_join([project(orders, columns) for columns in ORDER_PROJECTIONS])
    return select(rejoined, without(orders.columns, CAFE_ORDERS.declared.lists))


def check_lossless_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spurious and missing rows after rejoining each of six proposed decompositions."""
    enrolments, tutorials, books, deals = (
        dataset.read(spark, data_dir)
        for dataset in (ENROLMENTS, TUTORIALS, COURSE_BOOKS, SUPPLY_DEALS)
    )
    non_null_projections = [
        drop_null_rows(project(tutorials, columns)) for columns in TUTORIAL_PROJECTIONS
    ]
    enrolment_projections = [
        *(fd.columns for fd in ENROLMENTS.declared.fds),
        ENROLMENT_LINK_COLUMNS,
    ]
    splits = {
        "enrolments_3nf": (enrolments, enrolment_projections),
        "tutorials_bcnf": (tutorials, TUTORIAL_PROJECTIONS),
        "tutorials_without_nulls": (tutorials, non_null_projections),
        "course_books_4nf": (books, [("course", "professor"), ("course", "textbook")]),
        "supply_deals_5nf": (deals, DEAL_PAIRS),
        "supply_deals_two_pairs": (
            deals,
            [pair for pair in DEAL_PAIRS if "supplier_id" in pair],
        ),
    }
    results = map_concurrently(
        spark, lambda split: check_lossless(*split), splits.values()
    )
    return union_labelled(dict(zip(splits, results)), "split_name")


def list_spurious_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spurious rows from splitting deliveries into column pairs and rejoining them."""
    return spurious_rows(
        select(DELIVERIES.read(spark, data_dir), DEAL_COLUMNS), DEAL_PAIRS
    )


def discover_join_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each two- and three-way join dependency candidate in deals, tutorials and menus."""

    def check_candidates(dataset: Dataset) -> tuple[str, DataFrame]:
        return dataset.name, find_join_dependencies(dataset.read(spark, data_dir))

    datasets = (SUPPLY_DEALS, TUTORIALS, MENU_OPTIONS)
    return union_labelled(dict(map_concurrently(spark, check_candidates, datasets)))


def split_on_declared_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split deals and deliveries into column pairs if lossless; otherwise report a finding."""
    findings: list[Finding] = []

    def split_dataset(dataset: Dataset) -> tuple[str, DataFrame]:
        triples = project(dataset.read(spark, data_dir), DEAL_COLUMNS)
        relation = Relation(dataset.name, triples, DEAL_COLUMNS)
        tables = split_on_jd(relation, DEAL_PAIRS, findings.append)
        return dataset.name, stack_tables(tables, DEAL_COLUMNS)

    results = dict(map_concurrently(spark, split_dataset, (SUPPLY_DEALS, DELIVERIES)))
    for finding in findings:
        log_finding(finding)
    write_findings(spark, output or new_scratch_path(spark, "splits"), findings)
    return union_labelled(results, "source")


def list_missing_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing menu rows that pair each milk of an offer with every size and syrup."""
    return missing_combinations(MENU_OPTIONS.read(spark, data_dir), MILK_MVD)


def size_lossy_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spurious rows per course caused by wrongly assuming each has one professor."""
    links = select(ENROLMENTS.read(spark, data_dir), ENROLMENT_LINK_COLUMNS)
    return measure_split(links, Dependency("course", "professor")).selectExpr(
        "course",
        "n_rest AS n_students",
        "n_right AS n_professors",
        "original_rows",
        "rejoined_rows",
        "spurious_rows",
    )


def check_lost_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with multiple tutors in a subject, which no single BCNF table can prevent."""
    tutorials = TUTORIALS.read(spark, data_dir)
    bookings = project(tutorials, ["student_id", "tutor_id"])
    subjects = project(tutorials, ["tutor_id", "subject"])
    tutor_fd = Dependency(TUTORIALS.declared.key, "tutor_id")
    violations = fd_violations(natural_join([bookings, subjects]), [tutor_fd])
    return violations.selectExpr(
        "student_id", "subject", "tutor_id", "n_variants AS n_tutors"
    )
