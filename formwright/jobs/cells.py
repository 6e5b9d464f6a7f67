"""Clean string columns, and detect, unnest and re-nest multivalued attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formwright.jobs.datasets import (
    CAFE_ORDERS,
    COURSE_BOOKS,
    DELIVERIES,
    ENROLMENTS,
    MENU_OPTIONS,
    SUPPLY_DEALS,
    TUTORIALS,
)
from formwright.operators import lists
from formwright.operators.relational import deduplicate, project, select, union_labelled


def clean_and_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip braces and padding from orders, then deduplicate, counting occurrences in ``copies``."""
    orders_df = CAFE_ORDERS.read(spark, data_dir)
    return deduplicate(lists.clean_cells(orders_df), count_as="copies")


def split_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delivery's handling instructions into one row each, with their positions."""
    handling_df = project(DELIVERIES.read(spark, data_dir), ["delivery_id", "handling"])
    return lists.unnest_in_order(handling_df, "handling", separator=";")


def extract_list_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract drink ingredients into a table keyed by the smaller of two candidate determinants."""
    column = "drink_ingredient"
    determinant = lists.find_determinant(
        column, [(["order_id", "drink_id"], column), ("drink_id", column)]
    )
    return lists.extract_multivalued(
        CAFE_ORDERS.read(spark, data_dir), column, determinant
    ).df


def renest_list_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per drink, with its ingredients and allergens formatted as lists for export."""
    orders_df = CAFE_ORDERS.read(spark, data_dir)
    columns = ("drink_ingredient", "drink_allergen")
    attribute_dfs = [
        lists.extract_multivalued(orders_df, column, "drink_id").df
        for column in columns
    ]
    return select(
        lists.renest(orders_df.select("drink_id"), attribute_dfs),
        ["drink_id"],
        **{
            column: f"concat('{{', array_join({column}, ', '), '}}')"
            for column in columns
        },
        n_ingredients="bigint(size(drink_ingredient))",
        n_allergens="bigint(size(drink_allergen))",
    )


def profile_multivalued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which order and delivery columns appear multivalued, and their maximum list length."""
    return union_labelled(
        {
            dataset.name: lists.profile_multivalued(dataset.read(spark, data_dir))
            for dataset in (CAFE_ORDERS, DELIVERIES)
        }
    )


def check_1nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw table is in 1NF and count its rows with non-atomic values."""
    datasets = (
        CAFE_ORDERS,
        ENROLMENTS,
        TUTORIALS,
        COURSE_BOOKS,
        MENU_OPTIONS,
        SUPPLY_DEALS,
        DELIVERIES,
    )
    return union_labelled(
        {
            dataset.name: lists.check_1nf(dataset.read(spark, data_dir))
            for dataset in datasets
        }
    )
