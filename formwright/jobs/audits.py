"""Validate the declared constraints of the raw tables and audit their normal forms."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from formwright.functions.sql import literal
from formwright.jobs.datasets import (
    CAFE_ORDERS,
    COURSE_BOOKS,
    DEAL_COLUMNS,
    DELIVERIES,
    ENROLMENTS,
    MENU_OPTIONS,
    SUPPLY_DEALS,
    TUTORIALS,
)
from formwright.operators import audits, validation
from formwright.operators.inclusion import check_foreign_key
from formwright.operators.relational import union_all, union_labelled
from formwright.parallel import map_concurrently
from formwright.sources.tables import Dataset


def check_functional_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the declared FDs of enrolments and deliveries, plus ``course -> professor``."""
    claims = {
        ENROLMENTS: [*ENROLMENTS.declared.fds, ("course", "professor")],
        DELIVERIES: DELIVERIES.declared.fds,
    }
    return _check_constraints(spark, data_dir, validation.check_fds, claims)


def check_multivalued_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing combinations required by MVDs on course books, menus and supply deals."""
    claims = {
        COURSE_BOOKS: COURSE_BOOKS.declared.mvds,
        MENU_OPTIONS: MENU_OPTIONS.declared.mvds,
        SUPPLY_DEALS: [("supplier_id", "ingredient")],
    }
    return _check_constraints(spark, data_dir, validation.check_mvds, claims)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the declared keys of four tables, plus two alternative keys."""
    claims = {
        CAFE_ORDERS: [CAFE_ORDERS.declared.key, ("order_id", "drink_id")],
        ENROLMENTS: [ENROLMENTS.declared.key],
        TUTORIALS: [TUTORIALS.declared.key, ("student_id", "tutor_id")],
        DELIVERIES: [DELIVERIES.declared.key],
    }
    return _check_constraints(spark, data_dir, validation.check_keys, claims)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference a missing student, course, drink or supply deal."""
    foreign_keys = [
        (TUTORIALS, ENROLMENTS, ["student_id"]),
        (ENROLMENTS, COURSE_BOOKS, ["course", "professor"]),
        (MENU_OPTIONS, CAFE_ORDERS, ["drink_id"]),
        (DELIVERIES, SUPPLY_DEALS, DEAL_COLUMNS),
    ]
    reports = []
    for child, parent, join_keys in foreign_keys:
        report_df = check_foreign_key(
            child.read(spark, data_dir), parent.read(spark, data_dir), join_keys
        )
        labels = (
            f"{literal(child.name)} AS child_table",
            f"{literal(parent.name)} AS parent_table",
        )
        reports.append(report_df.selectExpr(*labels, "*"))
    return union_all(reports)


def audit_2nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partial dependencies in orders and enrolments, and the redundancy each causes."""
    return union_all(
        audits.check_2nf(dataset.relation(spark, data_dir), dataset.declared.fds)
        for dataset in (CAFE_ORDERS, ENROLMENTS)
    )


def audit_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report any dependencies that violate 3NF in deliveries, enrolments and tutorials."""
    return union_all(
        audits.check_3nf(dataset.relation(spark, data_dir), dataset.declared.fds)
        for dataset in (DELIVERIES, ENROLMENTS, TUTORIALS)
    )


def audit_bcnf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-superkey determinants in tutorials; (student, tutor) is a second candidate key."""
    fds = [
        *TUTORIALS.declared.fds,
        (["student_id", "subject"], ["tutor_id", "weekly_hours"]),
        (["student_id", "tutor_id"], "weekly_hours"),
    ]
    return audits.check_bcnf(TUTORIALS.relation(spark, data_dir), fds)


def audit_4nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish MVDs that require decomposition from those that satisfy 4NF or do not hold."""
    claims = {
        COURSE_BOOKS: COURSE_BOOKS.declared.mvds,
        MENU_OPTIONS: MENU_OPTIONS.declared.mvds,
        SUPPLY_DEALS: [("shop_id", ["supplier_id", "ingredient"])],
        DELIVERIES: [("delivery_id", "ingredient")],
    }
    return union_all(
        audits.check_4nf(table.relation(spark, data_dir), mvds)
        for table, mvds in claims.items()
    )


def highest_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest normal form of six tables from declarations only, ignoring delivery lot codes."""

    def audit_dataset(dataset: Dataset) -> DataFrame:
        df = dataset.read(spark, data_dir)
        declarations = replace(dataset.declared, jds=dataset.declared.jds or ())
        if dataset is DELIVERIES:
            df = df.drop(*declarations.lists)
            declarations = replace(declarations, lists=())
        return audits.highest_normal_form(dataset.name, df, declarations)

    datasets = (
        CAFE_ORDERS,
        ENROLMENTS,
        DELIVERIES,
        TUTORIALS,
        COURSE_BOOKS,
        SUPPLY_DEALS,
    )
    return union_all(map_concurrently(spark, audit_dataset, datasets))


def _check_constraints(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, Sequence], DataFrame],
    claims: Mapping[Dataset, Sequence],
) -> DataFrame:
    return union_labelled(
        {
            table.name: check(table.read(spark, data_dir), constraints)
            for table, constraints in claims.items()
        }
    )
