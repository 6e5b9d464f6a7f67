"""Detect, unnest and re-nest multi-valued columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType

from formwright.functions.sql import any_of, literal, quote
from formwright.functions.text import (
    clean_text,
    count_split_parts,
    pieces,
    split_values,
)
from formwright.model import (
    Columns,
    Dependencies,
    Relation,
    as_columns,
    as_fds,
    require_columns,
    shared,
    without,
)
from formwright.operators.profiling import column_report, text_columns
from formwright.operators.relational import (
    aggregate,
    drop_null_rows,
    extend,
    project,
    replace_columns,
    select,
    union_all,
)


def clean_cells(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Remove braces and trim Unicode whitespace in the string ``columns`` (default: all)."""
    string_cols = shared(text_columns(df), _resolve_columns(df, columns))
    return replace_columns(df, {name: clean_text(quote(name)) for name in string_cols})


def profile_multivalued(
    df: DataFrame, columns: Iterable[str] | None = None, separator: str = ","
) -> DataFrame:
    """Profile the element counts of each string or array column.

    Returns ``column_name, multivalued_cells, max_elements, is_multivalued``. Any separator marks a
    string column as multi-valued, even in free text. Duplicate rows are counted.
    """
    count_exprs = _element_counts(df, columns, separator)
    row_exprs = (
        {
            "column_name": literal(name),
            "multivalued_cells": f"count_if({quote(name)} > 1)",
            "max_elements": f"greatest(max({quote(name)}), 0)",
            "is_multivalued": (
                "true" if _is_array(df, name) else f"count_if({quote(name)} > 1) > 0"
            ),
        }
        for name in count_exprs
    )
    return column_report(
        select(df, **count_exprs),
        row_exprs,
        "column_name string, multivalued_cells bigint, max_elements int, is_multivalued boolean",
    )


def find_list_columns(
    df: DataFrame, columns: Iterable[str] | None = None, separator: str = ","
) -> Columns:
    """Return the multi-valued columns, based on a full scan."""
    multivalued_df = profile_multivalued(df, columns, separator).filter(
        "is_multivalued"
    )
    return shared(df.columns, (row.column_name for row in multivalued_df.collect()))


def check_1nf(
    df: DataFrame, columns: Iterable[str] | None = None, separator: str = ","
) -> DataFrame:
    """Check whether ``df`` is in first normal form.

    Returns one row: ``multivalued_columns``, ``multivalued_rows`` (including duplicates), ``is_1nf``.
    """
    selected_cols = _resolve_columns(df, columns)
    array_checks = [
        f"size({quote(name)}) > 1" for name in selected_cols if _is_array(df, name)
    ]
    string_checks = [
        f"contains({quote(name)}, {literal(separator)})"
        for name in shared(selected_cols, text_columns(df))
    ]
    count_exprs = [
        f"{len(array_checks)}L",
        *(f"least(count_if({check}), 1)" for check in string_checks),
    ]
    summary = select(
        df,
        multivalued_columns=" + ".join(count_exprs),
        multivalued_rows=f"count_if({any_of(array_checks + string_checks)})",
    )
    return extend(summary, is_1nf="multivalued_columns = 0")


def unnest(df: DataFrame, column: str, separator: str = ",") -> DataFrame:
    """Explode a string or array column into one row per element, replacing the original column.

    String elements are cleaned. Null values and null or empty elements produce no rows. Supports
    streaming DataFrames.
    """
    require_columns(df, [column])
    name = quote(column)
    data_type = df.schema[column].dataType
    if isinstance(data_type, StringType):
        elements = pieces(name, separator)
        element_type = data_type
    elif isinstance(data_type, ArrayType):
        elements = name
        element_type = data_type.elementType
    else:
        raise ValueError(
            f"{column} is {data_type.simpleString()}, neither text nor an array"
        )
    exploded_df = replace_columns(df, {column: f"explode({elements})"})
    if isinstance(element_type, StringType):
        return clean_cells(exploded_df, [column]).filter(f"{name} <> ''")
    if isinstance(element_type, ArrayType):
        return unnest(exploded_df, column)
    return drop_null_rows(exploded_df, [column])


def unnest_in_order(df: DataFrame, column: str, separator: str = ",") -> DataFrame:
    """Explode a string column into ``position`` (1-based, without gaps) and ``element``."""
    require_columns(df, [column])
    elements = split_values(quote(column), separator)
    exploded_df = df.selectExpr("*", f"posexplode({elements}) AS (_index, _element)")
    return select(
        exploded_df,
        without(df.columns, [column]),
        position="_index + 1",
        element="_element",
    )


def find_determinant(column: str, fds: Dependencies) -> Columns:
    """Return the shortest declared determinant of ``column``, breaking ties by declaration order."""
    candidates = [fd.lhs for fd in as_fds(fds) if column in fd.rhs]
    if not candidates:
        raise ValueError(
            f"no declared dependency says what the list column {column} belongs to"
        )
    return min(candidates, key=len)


def extract_multivalued(
    df: DataFrame, column: str, determinant: Iterable[str], separator: str = ","
) -> Relation:
    """Extract the distinct non-null (determinant, element) pairs into ``<column>_relation``.

    Rows are deduplicated first to avoid splitting the same list repeatedly.
    """
    columns = (*as_columns(determinant), column)
    distinct_df = drop_null_rows(project(df, columns))
    pairs = unnest(distinct_df, column, separator).distinct()
    return Relation(f"{column}_relation", pairs, columns, from_list=True)


def renest(parent_df: DataFrame, list_tables: Sequence[DataFrame]) -> DataFrame:
    """Collect each list table's elements into a sorted array per distinct row of ``parent_df``.

    Every list table has the parent columns and one element column. The tables are unioned rather
    than joined to avoid fan-out, so each group is only as large as its output row.
    """
    unioned_df = union_all([extend(parent_df.distinct(), _owner="true"), *list_tables])
    element_cols = without(unioned_df.columns, [*parent_df.columns, "_owner"])
    array_aggs = {
        name: f"sort_array(collect_set({quote(name)}))" for name in element_cols
    }
    nested_df = aggregate(
        unioned_df, parent_df.columns, _owner="max(_owner)", **array_aggs
    )
    return nested_df.filter("_owner").drop("_owner")


def _resolve_columns(df: DataFrame, columns: Iterable[str] | None) -> Columns:
    selected_cols = as_columns(df.columns if columns is None else columns)
    require_columns(df, selected_cols)
    return selected_cols


def _is_array(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def _element_counts(
    df: DataFrame, columns: Iterable[str] | None, separator: str
) -> dict[str, str]:
    string_cols = text_columns(df)
    return {
        name: (
            count_split_parts(quote(name), separator)
            if name in string_cols
            else f"size({quote(name)})"
        )
        for name in _resolve_columns(df, columns)
        if name in string_cols or _is_array(df, name)
    }
