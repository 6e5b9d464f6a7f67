"""Projections, unions and comparisons of tables as sets of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructType

from formwright.functions.sql import (
    alias_all,
    any_null,
    as_text,
    null_aware_hash,
    literal,
    quote_all,
)
from formwright.model import Relation, as_columns, require_columns, unused_name, without
from formwright.parallel import repartition_by_row


def select(df: DataFrame, columns: Iterable[str] = (), /, **exprs: str) -> DataFrame:
    """Select ``columns``, quoted to allow special characters, followed by the named SQL expressions."""
    return df.selectExpr(*quote_all(columns), *alias_all(exprs))


def extend(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Append the named SQL expressions as new columns."""
    return df.selectExpr("*", *alias_all(exprs))


def replace_columns(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions over the original row, preserving column order."""
    return df.selectExpr(
        *alias_all(dict(zip(df.columns, quote_all(df.columns))) | dict(replacements))
    )


def aggregate(df: DataFrame, keys: Iterable[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*quote_all(keys)).agg(*map(expr, alias_all(agg_exprs)))


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order and deduplicate. All decompositions build on this."""
    columns = as_columns(columns)
    require_columns(df, columns)
    return select(df, columns).distinct()


def project_away(
    df: DataFrame, drop_cols: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Drop ``drop_cols``, except those in ``keep``, and deduplicate the result."""
    return project(
        df, without(df.columns, without(as_columns(drop_cols), as_columns(keep)))
    )


def deduplicate(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Remove duplicate rows, optionally adding each row's occurrence count as ``count_as``."""
    partitioned_df = repartition_by_row(df)
    return (
        aggregate(partitioned_df, df.columns, **{count_as: "count(*)"})
        if count_as
        else partitioned_df.distinct()
    )


def select_from_distinct_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` from each distinct row of ``df``.

    If there are more than two other columns, they are shuffled as a 128-bit hash.
    """
    columns = as_columns(columns)
    require_columns(df, columns)
    other_fields = [df.schema[name] for name in without(df.columns, columns)]
    if len(other_fields) <= 2:
        return select(df.distinct(), columns)
    text_exprs = {
        f.name: as_text(f)
        for f in other_fields
        if not isinstance(f.dataType, AtomicType)
    }
    hash_exprs = {
        f"_digest_{seed}": null_aware_hash([f.name for f in other_fields], seed)
        for seed in (1, 2)
    }
    return select(
        select(replace_columns(df, text_exprs), columns, **hash_exprs).distinct(),
        columns,
    )


def drop_null_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all). NaN is not treated as null."""
    return df.where(
        f"NOT {any_null(df.columns if columns is None else as_columns(columns))}"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(
    dfs: Mapping[str, DataFrame], column: str = "table_name"
) -> DataFrame:
    """Apply ``union_all``, prepending a column with the key of each row's source DataFrame."""
    return union_all(
        df.selectExpr(*alias_all({column: literal(name)}), "*")
        for name, df in dfs.items()
    )


def stack_tables(relations: Iterable[Relation], columns: Iterable[str]) -> DataFrame:
    """Union the tables and select ``table_name`` and ``columns``, filling missing ones with null."""
    unioned_df = union_labelled({relation.name: relation.df for relation in relations})
    return select(unioned_df, ["table_name", *columns])


def diff_relations(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the symmetric difference of two tables as sets, with each row's source in ``side``.

    Columns are matched by name, and ``side`` becomes ``side_`` if that name is taken. Both
    directions are computed in a single shuffle.
    """
    if set(left.columns) != set(right.columns):
        raise ValueError(
            f"the tables differ in their columns: {left.columns}, {right.columns}"
        )
    unioned_df = union_all(
        [extend(left, _is_left="true"), extend(right, _is_left="false")]
    )
    flagged_df = aggregate(
        unioned_df,
        left.columns,
        _left="bool_or(_is_left)",
        _right="bool_or(NOT _is_left)",
    )
    unmatched_df = flagged_df.where("_left <> _right")
    side_col = unused_name("side", left.columns)
    return unmatched_df.selectExpr(
        f"IF(_left, 'left', 'right') AS {side_col}", *quote_all(left.columns)
    )


def summary_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local summary rows, one per table, column or dependency."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame, used to derive output schemas before any data arrives."""
    return summary_table(spark, [], schema)


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark`` using a union, which inherits the session of its first DataFrame."""
    return empty_table(spark, df.schema).union(df)
