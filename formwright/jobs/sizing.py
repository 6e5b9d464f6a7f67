"""Profile raw tables and estimate sizes to choose types and decompositions before normalizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formwright.jobs.datasets import (
    CAFE_ORDERS,
    COURSE_BOOKS,
    DELIVERIES,
    ENROLMENTS,
    build_3nf_tables,
)
from formwright.operators import estimates, profiling
from formwright.operators.lists import clean_cells
from formwright.operators.relational import union_labelled


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order, book and delivery columns: type, nulls, max length and key membership."""
    tables = [
        dataset.relation(spark, data_dir)
        for dataset in (CAFE_ORDERS, COURSE_BOOKS, DELIVERIES)
    ]
    return profiling.profile_schema(tables).drop("n_rows")


def measure_redundancy_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rows and bytes that each decomposition of the cleaned orders would save."""
    orders_df = clean_cells(CAFE_ORDERS.read(spark, data_dir))
    return profiling.measure_savings(orders_df, CAFE_ORDERS.declared.fds)


def estimate_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count of each 3NF order table as a dry run."""
    planned_tables = build_3nf_tables(spark, data_dir, CAFE_ORDERS).base_pieces
    orders_df = clean_cells(CAFE_ORDERS.read(spark, data_dir))
    columns_by_table = {table.name: table.columns for table in planned_tables}
    return estimates.estimate_projection_sizes(orders_df, columns_by_table)


def estimate_dependency_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all pairs of order columns for likely dependencies, in one scan."""
    return estimates.estimate_pair_strengths(CAFE_ORDERS.read(spark, data_dir))


def estimate_heavy_determinants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customer, drink and food IDs appear in at least 1% of the order rows."""
    id_columns = ["customer_id", "drink_id", "food_id"]
    heavy_hitters_df = estimates.estimate_heavy_hitters(
        CAFE_ORDERS.read(spark, data_dir), id_columns, share=0.01
    )
    return heavy_hitters_df.withColumnRenamed("value", "id_value")


def estimate_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length percentiles per order and delivery column to refine the default width 255."""
    return union_labelled(
        {
            dataset.name: estimates.width_percentiles(dataset.read(spark, data_dir))
            for dataset in (CAFE_ORDERS, DELIVERIES)
        }
    )


def sample_determinant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 10% of the students, keeping all their rows, for trial checks."""
    return estimates.sample_groups(
        ENROLMENTS.read(spark, data_dir), "student_id", fraction=0.1
    )
