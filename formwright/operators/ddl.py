"""Generate CREATE TABLE and foreign key DDL for normalized tables based on their data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from formwright.functions.sql import quote, quote_all
from formwright.model import Relation, label
from formwright.operators.inclusion import check_foreign_key, infer_foreign_keys
from formwright.operators.profiling import DEFAULT_WIDTH, width_measures
from formwright.operators.relational import select, summary_table
from formwright.operators.validation import primary_key_faults
from formwright.parallel import map_concurrently

Dialect = Literal["spark", "standard"]

# Maps Spark type names to their standard SQL equivalents where the names differ.
_STANDARD_TYPES = {
    "tinyint": "SMALLINT",
    "int": "INTEGER",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "string": "VARCHAR",
    "binary": "BLOB",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "timestamp_ntz": "TIMESTAMP",
}


def create_statement(
    relation: Relation, widths: Mapping[str, int], dialect: Dialect = "spark"
) -> str:
    """Build a CREATE TABLE statement, given the maximum length of each string column.

    The "spark" dialect uses Spark's quoting and type names and is intended as documentation. The
    "standard" dialect produces a single line of standard SQL to run on a relational database.
    """
    quote_name, format_type = (
        (quote, _spark_type)
        if dialect == "spark"
        else (_quote_identifier, _standard_type)
    )
    lines = []
    for field in relation.df.schema:
        if isinstance(field.dataType, StringType):
            width = max(widths.get(field.name, 0), DEFAULT_WIDTH)
            lines.append(f"{quote_name(field.name)} VARCHAR({width})")
        else:
            lines.append(f"{quote_name(field.name)} {format_type(field.dataType)}")
    if relation.key:
        lines.append(f"PRIMARY KEY ({', '.join(map(quote_name, relation.key))})")
    body = (
        "\n    " + ",\n    ".join(lines) + "\n"
        if dialect == "spark"
        else ", ".join(lines)
    )
    return f"CREATE TABLE {quote_name(relation.name)} ({body});"


def create_statements(
    relations: Sequence[Relation], dialect: Dialect = "spark"
) -> DataFrame:
    """Profile string column widths and return ``table_name, ddl`` in the order of ``relations``."""
    spark = relations[0].df.sparkSession

    def build_ddl_row(relation: Relation) -> tuple[str, str]:
        width_exprs = width_measures(relation.df)
        widths = (
            select(relation.df, **width_exprs).first().asDict() if width_exprs else {}
        )
        return relation.name, create_statement(relation, widths, dialect)

    rows = map_concurrently(spark, build_ddl_row, relations)
    return summary_table(spark, rows, "table_name string, ddl string")


def foreign_key_statements(relations: Sequence[Relation]) -> DataFrame:
    """Build foreign key DDL for normalized tables and check whether each constraint is enforceable.

    Returns ``child_table, parent_table, key_columns, orphan_rows, duplicate_parent_keys,
    null_parent_keys, enforceable, ddl``. A foreign key requires a valid primary key in the parent.
    A table that was split on a violated dependency or on a determinant with nulls lacks one.
    """
    spark = relations[0].df.sparkSession
    foreign_keys = infer_foreign_keys(relations)
    parents = list(dict.fromkeys(parent for _, parent in foreign_keys))
    key_checks = dict(
        zip(parents, map_concurrently(spark, primary_key_faults, parents))
    )

    def build_foreign_key_row(foreign_key: tuple[Relation, Relation]) -> tuple:
        child, parent = foreign_key
        n_orphans = (
            check_foreign_key(child.df, parent.df, parent.key).first().orphan_rows
        )
        violations = key_checks[parent]
        columns = ", ".join(quote_all(parent.key))
        ddl = (
            f"ALTER TABLE {quote(child.name)} ADD FOREIGN KEY ({columns}) "
            f"REFERENCES {quote(parent.name)} ({columns});"
        )
        enforceable = not n_orphans and not any(violations)
        return (
            child.name,
            parent.name,
            label(parent.key),
            n_orphans,
            *violations,
            enforceable,
            ddl,
        )

    return summary_table(
        spark,
        map_concurrently(spark, build_foreign_key_row, foreign_keys),
        "child_table string, parent_table string, key_columns string, orphan_rows bigint, "
        "duplicate_parent_keys bigint, null_parent_keys bigint, enforceable boolean, ddl string",
    )


def format_sql_script(statements: Iterable[str]) -> str:
    """Join statements into a SQL script, separated by blank lines."""
    return "\n\n".join(statements) + "\n"


def _spark_type(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_spark_type(data_type.elementType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{quote(field.name)}: {_spark_type(field.dataType)}" for field in data_type
        )
        return f"STRUCT<{', '.join(fields)}>"
    return data_type.simpleString().upper()


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _standard_type(data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"{_standard_type(data_type.elementType)} ARRAY"
    if isinstance(data_type, StructType):
        fields = (
            f"{_quote_identifier(field.name)} {_standard_type(field.dataType)}"
            for field in data_type
        )
        return f"ROW({', '.join(fields)})"
    return _STANDARD_TYPES.get(
        data_type.simpleString(), data_type.simpleString().upper()
    )
