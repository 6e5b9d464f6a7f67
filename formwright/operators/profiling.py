"""Exact column and table statistics: null counts, widths, row counts and redundancy."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DoubleType,
    StringType,
    StructField,
)

from formwright.functions.sql import array, as_text, literal, named_struct, quote
from formwright.model import Columns, Dependencies, Relation, resolve_fds, label, shared
from formwright.operators.relational import extend, select, union_all, union_labelled
from formwright.operators.tagging import aggregate_projections, expr_per_tag, sum_by_tag

DEFAULT_WIDTH = 255
FIXED_CELL_BYTES = 8


def text_columns(df: DataFrame) -> Columns:
    """Return the names of the top-level string columns."""
    return tuple(
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )


def longest(column: str) -> str:
    """Return a SQL aggregate for the maximum length of a string column, in code points."""
    return f"coalesce(max(length({quote(column)})), 0)"


def width_measures(df: DataFrame) -> dict[str, str]:
    """Map each string column to a SQL aggregate for its maximum length."""
    return {name: longest(name) for name in text_columns(df)}


def column_report(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], schema: str
) -> DataFrame:
    """Build a report from rows of SQL aggregates over ``df``, all computed in a single pass."""
    return df.selectExpr(
        f"inline(CAST({array(map(named_struct, row_exprs))} AS ARRAY<STRUCT<{schema}>>))"
    )


def profile_schema(relations: Sequence[Relation]) -> DataFrame:
    """Profile each column to help choose types and widths before creating tables.

    Returns ``table_name, column_name, position, sql_type, max_length, null_count, is_key,
    n_rows, fits_255``. Duplicate rows are counted; lengths are null for non-string columns.
    """

    def profile_relation(relation: Relation) -> DataFrame:
        string_cols = text_columns(relation.df)
        row_exprs = (
            {
                "column_name": literal(field.name),
                "position": literal(position),
                "sql_type": literal(field.dataType.simpleString()),
                "max_length": (
                    longest(field.name) if field.name in string_cols else "NULL"
                ),
                "null_count": f"count(*) - count({quote(field.name)})",
                "is_key": literal(field.name in relation.key),
                "n_rows": "count(*)",
            }
            for position, field in enumerate(relation.df.schema, start=1)
        )
        return column_report(
            relation.df,
            row_exprs,
            "column_name string, position int, sql_type string, max_length int, "
            "null_count bigint, is_key boolean, n_rows bigint",
        )

    profiles = union_labelled(
        {relation.name: profile_relation(relation) for relation in relations}
    )
    return extend(profiles, fits_255=f"max_length <= {DEFAULT_WIDTH}")


def count_rows(dfs: Sequence[DataFrame], /, **labels: Sequence[object]) -> DataFrame:
    """Return one row per DataFrame with its labels and ``n_rows``, including duplicates."""
    tagged_df = union_all(select(df, _tag=str(tag)) for tag, df in enumerate(dfs))
    return sum_by_tag(tagged_df, labels, n_rows="1")


def build_manifest(relations: Sequence[Relation]) -> DataFrame:
    """Return one row per table: ``table_name, column_names, key_columns, n_rows``."""
    return count_rows(
        [relation.df for relation in relations],
        table_name=[relation.name for relation in relations],
        column_names=[label(relation.columns) for relation in relations],
        key_columns=[label(relation.key) for relation in relations],
    )


def rows_as_text(relations: Sequence[Relation], order: Columns) -> DataFrame:
    """Format rows from tables of any schema as ``table_name, column_types, row_text`` for review.

    Columns follow the given ``order``. Nulls are rendered as NULL and doubles with six decimals.
    """

    def format_field(field: StructField) -> str:
        name = quote(field.name)
        is_double = isinstance(field.dataType, DoubleType)
        text = f"format_string('%.6f', {name})" if is_double else as_text(field)
        return f"IF({name} IS NULL, 'NULL', {text})"

    def format_rows(relation: Relation) -> DataFrame:
        fields = [relation.df.schema[name] for name in shared(order, relation.columns)]
        types = label(field.simpleString() for field in fields)
        row_text = f"array_join({array(map(format_field, fields))}, '|')"
        return select(relation.df, column_types=literal(types), row_text=row_text)

    return union_labelled(
        {relation.name: format_rows(relation) for relation in relations}
    )


def measure_savings(df: DataFrame, fds: Dependencies) -> DataFrame:
    """Estimate the storage saved by moving each dependency into its own table.

    Returns ``lhs, wide_rows, wide_bytes, split_rows, split_bytes, saved_bytes``. Compares the RHS
    columns across all rows of the denormalized table with the new table, which also stores the LHS.
    """
    fds = resolve_fds(df, fds)
    projection_counts = aggregate_projections(
        df, [fd.columns for fd in fds], _copies="count(*)"
    )

    def build_size_expr(columns: Columns) -> str:
        return " + ".join(["0L", *(_cell_bytes(df.schema[name]) for name in columns)])

    summary = sum_by_tag(
        projection_counts,
        {"lhs": [label(fd.lhs) for fd in fds]},
        wide_rows="_copies",
        wide_bytes=f"_copies * {expr_per_tag(build_size_expr(fd.rhs) for fd in fds)}",
        split_rows="1",
        split_bytes=expr_per_tag(build_size_expr(fd.columns) for fd in fds),
    )
    return extend(summary, saved_bytes="wide_bytes - split_bytes")


def _cell_bytes(field: StructField) -> str:
    """Return a SQL expression for a value's size in bytes.

    Nulls count as zero, strings and binaries use their byte length, and other atomic types have a
    fixed size. Complex types are measured as text.
    """
    name = quote(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        size = f"octet_length({name})"
    elif isinstance(field.dataType, AtomicType):
        size = str(FIXED_CELL_BYTES)
    else:
        size = f"octet_length({as_text(field)})"
    return f"IF({name} IS NULL, 0, {size})"
