"""Detect and repair data quality issues in the enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formwright.jobs.datasets import CAFE_ORDERS, ENROLMENTS, EXAM_SLOTS
from formwright.operators.conflicts import (
    conflict_clusters,
    conflicts_after_cleaning,
    fd_violations,
)
from formwright.operators.relational import union_labelled
from formwright.operators.repair import (
    fill_forced_nulls,
    mark_consistent_subset,
    repair_by_vote,
)
from formwright.operators.spellings import case_collisions
from formwright.parallel import map_concurrently

ENROLMENT_KEY = ENROLMENTS.declared.key
ENROLMENT_FDS = ENROLMENTS.declared.fds


def list_dependency_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting values for each violated enrolment dependency, for correction upstream."""
    return fd_violations(ENROLMENTS.read(spark, data_dir), ENROLMENT_FDS)


def cleaning_effect_on_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conflicts cleaning would resolve per dependent column of orders and enrolments."""
    reports = {
        dataset.name: conflicts_after_cleaning(
            dataset.read(spark, data_dir), dataset.declared.fds
        )
        for dataset in (CAFE_ORDERS, ENROLMENTS)
    }
    return union_labelled(reports)


def repair_by_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each dependent enrolment column to its determinant group's most frequent value."""
    return repair_by_vote(ENROLMENTS.read(spark, data_dir), ENROLMENT_FDS)


def fill_nulls_by_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill enrolment nulls whose values follow from other rows through functional dependencies.

    Fills are transitive: a filled professor also determines the email and room.
    """
    return fill_forced_nulls(
        ENROLMENTS.read(spark, data_dir), [(ENROLMENT_KEY, "professor"), *ENROLMENT_FDS]
    )


def cluster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conflicting enrolments into clusters that can be corrected independently."""
    enrolments_df = ENROLMENTS.read(spark, data_dir).filter("course IS NOT NULL")
    return conflict_clusters(enrolments_df, ENROLMENT_KEY, ENROLMENT_FDS)


def keep_consistent_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolments with ``kept`` flagging a subset that decomposes losslessly."""
    return mark_consistent_subset(
        ENROLMENTS.read(spark, data_dir), ENROLMENT_KEY, ENROLMENT_FDS
    )


def find_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exam slot and enrolment key values that would collide in a case-insensitive database."""
    keys_by_dataset = {
        EXAM_SLOTS: [EXAM_SLOTS.declared.key, "examiner"],
        ENROLMENTS: [ENROLMENT_KEY, "professor_email", ("first_name", "last_name")],
    }
    collision_dfs = map_concurrently(
        spark,
        lambda dataset: case_collisions(
            dataset.read(spark, data_dir), keys_by_dataset[dataset]
        ),
        keys_by_dataset,
    )
    return union_labelled(
        {dataset.name: df for dataset, df in zip(keys_by_dataset, collision_dfs)}
    )
