"""Read raw CSV files into typed rows and rejected records, with optional schema inference.

The first record of each file is its header. Fields map to columns by position and are not trimmed;
missing trailing fields and null tokens become null. A record is rejected if it has more fields than
there are columns, or if a field cannot be parsed as its column's type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from formwright.functions.parsing import NULL_TOKENS, try_parse, nullify_tokens
from formwright.functions.sql import any_of, case_when, literal, quote
from formwright.functions.text import WHITE_SPACE, trim_whitespace
from formwright.model import require_distinct_names
from formwright.operators.relational import aggregate, extend, select
from formwright.sources.csv_records import (
    WHOLE_FILE_BYTES,
    parse_fields_sql,
    read_records,
)
from formwright.sources.scratch import materialize_with_metrics

# Tried in this order; a column that matches none falls back to string.
INFERRED_TYPES = (LongType(), DoubleType(), BooleanType())

_HEADER_NAMES_SQL = "IF(_is_header, _fields, array())"
_IS_ACCEPTED_SQL = "_status IN ('complete', 'short')"
_REJECT_REASONS_SQL = "('surplus_fields', 'bad_value')"


@dataclass(frozen=True)
class CsvScan:
    """The result of a single parsing pass over CSV files.

    ``located`` holds the accepted records with leading ``_file`` and ``_encoding`` columns.
    ``rejected`` holds the rejected records as ``file, reason, record``.
    """

    located: DataFrame
    rejected: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The accepted records, including duplicates."""
        return self.located.drop("_file", "_encoding")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> CsvScan:
    """Parse a CSV file or folder. Without a schema, names and types are inferred from all records,
    and a header that lists those names in a different order raises ``ValueError``.
    """
    records = read_records(spark, path, whole_file_bytes)
    if schema is None:
        return scan_records(
            records, infer_schema(records, null_tokens), null_tokens, in_order=True
        )
    return scan_records(records, schema, null_tokens)


def scan_records(
    records: DataFrame,
    schema: StructType | str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    in_order: bool = False,
) -> CsvScan:
    """Parse records and materialize the result, so downstream steps do not re-parse the text.

    Raises ``ValueError`` if a file's header has duplicate names after trimming or, when
    ``in_order`` is set, if a header name matches a schema column at a different position.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header = f"transform({_HEADER_NAMES_SQL}, name -> lower({trim_whitespace('name')}))"
    names = f"array_remove({header}, '')"
    header_checks = [(f"size(array_distinct({names})) < size({names})", "'collide'")]
    if in_order:
        schema_position = (
            f"array_position({literal([name.lower() for name in schema.names])}, name)"
        )
        misplaced = (
            f"filter({header}, (name, at) -> {schema_position} NOT IN (0, at + 1))"
        )
        header_checks.append((f"size({misplaced}) > 0", "'are in another order'"))
    typed_df = _apply_schema(
        records,
        schema,
        null_tokens,
        _fault=f"IF(_is_header, {case_when(header_checks)}, NULL)",
    )
    materialized_df, metrics = materialize_with_metrics(
        typed_df, fault="min(_fault || ' in the header of ' || _file)"
    )
    if metrics.get("fault"):
        raise ValueError(f"column names {metrics['fault']}")
    rejected_df = materialized_df.filter(f"_status IN {_REJECT_REASONS_SQL}")
    return CsvScan(
        located=materialized_df.filter(_IS_ACCEPTED_SQL).drop(
            "_status", "_rejected", "_fault"
        ),
        rejected=select(
            rejected_df, file="_file", reason="_status", record="_rejected"
        ),
    )


def build_ingestion_report(
    files: DataFrame,
    records: DataFrame,
    schema: StructType | str,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Count records by status for each ``_file`` in ``files``, including empty files.

    Returns ``file, encoding, padded_headers, n_records, surplus_records, bad_value_records,
    accepted_records, short_records``; short records also count as accepted.
    """
    padded_count = (
        f"size(filter({_HEADER_NAMES_SQL}, name -> name <> {trim_whitespace('name')}))"
    )
    typed_df = _apply_schema(records, schema, null_tokens, _padded=padded_count)
    status_df = select(typed_df, ["_file", "_encoding", "_status", "_padded"])
    report_df = aggregate(
        status_df.unionByName(select(files, ["_file"]), allowMissingColumns=True),
        ["_file"],
        encoding="IF(bool_or(_encoding <> 'UTF-8'), 'ISO-8859-1', 'UTF-8')",
        padded_headers="coalesce(sum(_padded), 0)",
        n_records="count_if(_status <> 'header')",
        surplus_records="count_if(_status = 'surplus_fields')",
        bad_value_records="count_if(_status = 'bad_value')",
        accepted_records=f"count_if({_IS_ACCEPTED_SQL})",
        short_records="count_if(_status = 'short')",
    )
    return report_df.withColumnRenamed("_file", "file")


def infer_column_types(
    records: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return ``position, column_name, null_count, value_count, inferred_type`` for each column.

    The inferred type is the first that parses every value, so one invalid value in any file rules
    a type out. Records with more fields than the widest header are excluded. If headers disagree,
    the most frequent name is used.
    """
    parse_counts = {
        data_type.simpleString(): f"count({try_parse('_value', data_type)})"
        for data_type in INFERRED_TYPES
    }
    counts_df, metrics = materialize_with_metrics(
        aggregate(
            _explode_fields(records, null_tokens),
            ["position", "_width", "_name"],
            _cells="count(*)",
            _values="count(_value)",
            **parse_counts,
        ),
        n_columns="max(IF(_name IS NULL, 0, _width))",
    )
    counts_df = counts_df.filter(f"_width <= {metrics.get('n_columns') or 0}")
    type_cases = [
        (f"sum({name}) = nullif(sum(_values), 0)", literal(name))
        for name in parse_counts
    ]
    columns_df = aggregate(
        counts_df,
        ["position"],
        column_name="min_by(_name, struct(-_cells, _name)) FILTER (WHERE _name IS NOT NULL)",
        value_count="sum(_values)",
        inferred_type=case_when(type_cases, otherwise="'string'"),
    )
    first_fields_df = counts_df.filter("position = 1 AND _name IS NULL")
    n_records = select(first_fields_df, n="coalesce(sum(_cells), 0)").scalar()
    null_count = (n_records - columns_df.value_count).alias("null_count")
    return columns_df.select(
        "position", "column_name", null_count, "value_count", "inferred_type"
    )


def infer_schema(
    records: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> StructType:
    """Build a schema from ``infer_column_types``. Unnamed columns are named by position."""
    columns = sorted(infer_column_types(records, null_tokens).collect())
    if not columns:
        raise ValueError("no file has a header, so there is no schema to infer")
    names = [column.column_name or f"column_{column.position}" for column in columns]
    require_distinct_names(names)
    fields = (
        f"{quote(name)} {column.inferred_type}" for name, column in zip(names, columns)
    )
    return StructType.fromDDL(", ".join(fields))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip Unicode whitespace from column names; raise ``ValueError`` if duplicates result."""
    names = [name.strip(WHITE_SPACE) for name in df.columns]
    require_distinct_names(names)
    return df.toDF(*names)


def _explode_fields(records: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
    """Return a row per field: record ``_width``, ``position``, and header ``_name`` or ``_value``."""
    split_df = extend(
        extend(records, _fields=parse_fields_sql("_record")), _width="size(_fields)"
    )
    return select(
        split_df.selectExpr(
            "_is_header", "_width", "posexplode_outer(_fields) AS (_index, _text)"
        ),
        ["_width"],
        position="_index + 1",
        _name=f"IF(_is_header, {trim_whitespace('_text')}, NULL)",
        _value=f"IF(_is_header, NULL, {nullify_tokens('_text', null_tokens)})",
    )


def _apply_schema(
    records: DataFrame,
    schema: StructType | str,
    null_tokens: Sequence[str],
    **extra_exprs: str,
) -> DataFrame:
    """Return ``_file, _encoding, _status, _rejected``, the typed columns and ``extra_exprs``.

    The extra expressions may reference ``_fields``. Fields are decoded in a loop, then all cast in
    the same projection as the extra expressions. Unrolling these steps would make the generated
    method too large for the JVM to compile.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    require_distinct_names([field.name for field in fields])
    split_df = extend(records, _fields=parse_fields_sql("_record"))
    nullified_df = extend(
        split_df,
        _texts=f"transform(_fields, text -> {nullify_tokens('text', null_tokens)})",
    )
    raw_exprs = {
        field.name: f"get(_texts, {position})" for position, field in enumerate(fields)
    }
    typed_exprs = {
        field.name: try_parse(raw_exprs[field.name], field.dataType) for field in fields
    }
    parse_failures = (
        f"{raw_exprs[field.name]} IS NOT NULL AND {typed_exprs[field.name]} IS NULL"
        for field in fields
        if not isinstance(field.dataType, StringType)
    )
    status = case_when(
        [
            ("_is_header", "'header'"),
            (f"size(_fields) > {len(fields)}", "'surplus_fields'"),
            (any_of(parse_failures), "'bad_value'"),
            (f"size(_fields) < {len(fields)}", "'short'"),
        ],
        otherwise="'complete'",
    )
    rejected = f"IF({status} IN {_REJECT_REASONS_SQL}, _record, NULL)"
    return select(
        nullified_df,
        ["_file", "_encoding"],
        _status=status,
        _rejected=rejected,
        **typed_exprs,
        **extra_exprs,
    )
