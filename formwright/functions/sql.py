"""Build SQL identifiers, literals and row-level expressions, safely quoting any column name."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

_NEEDS_ESCAPE = re.compile(r"[\\'$\x00-\x1f]")
_MICROSECOND_JSON = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def quote(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def literal(value: object) -> str:
    """Render ``None``, a boolean, number or string as a SQL literal, or a sequence as an array."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value).lower()
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return array(map(literal, value))


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def alias_all(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of output name to expression."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field name to expression."""
    pairs = (f"{literal(name)}, {expression}" for name, expression in fields.items())
    return f"named_struct({', '.join(pairs)})"


def struct_of(columns: Iterable[str]) -> str:
    """Pack the columns into a struct. Struct comparison is null-safe for each field."""
    return named_struct({name: quote(name) for name in columns})


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR, defaulting to false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND, defaulting to true if there are none."""
    return f"({' AND '.join(conditions) or 'true'})"


def any_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if any of the columns is null."""
    return any_of(f"{name} IS NULL" for name in quote_all(columns))


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, value)`` pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def null_aware_hash(columns: Iterable[str], seed: int = 0) -> str:
    """Build a 64-bit hash of the columns that, unlike plain ``xxhash64``, includes null positions."""
    hash_inputs = [
        str(seed),
        *(f"{name}, {name} IS NULL" for name in quote_all(columns)),
    ]
    return f"xxhash64({', '.join(hash_inputs)})"


def as_text(field: StructField) -> str:
    """Serialize a column of any type to strings that are equal if and only if the values are."""
    name = quote(field.name)
    if isinstance(
        field.dataType, (StringType, IntegralType, BooleanType, DateType, DecimalType)
    ):
        return f"CAST({name} AS STRING)"
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return f"CAST({name} + 0 AS STRING)"  # Adding zero normalizes -0.0 to 0.0.
    options = ", ".join(
        literal(text) for option in _MICROSECOND_JSON.items() for text in option
    )
    return f"IF({name} IS NULL, NULL, to_json(struct({name}), map({options})))"


def to_hashable(field: StructField) -> str:
    """Prepare a column for ``null_aware_hash``, which would otherwise ignore nested nulls."""
    return (
        quote(field.name) if isinstance(field.dataType, AtomicType) else as_text(field)
    )


def row_hash(schema: StructType, columns: Iterable[str]) -> str:
    """Like ``null_aware_hash``, for any column type. Two distinct rows collide with probability 2^-64."""
    hash_inputs = (
        f"{to_hashable(schema[name])}, {quote(name)} IS NULL" for name in columns
    )
    return f"xxhash64({', '.join(['0', *hash_inputs])})"
