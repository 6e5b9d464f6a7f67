"""SQL expression builders for null token handling and strict type parsing of CSV fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

from formwright.functions.sql import literal

# The strings that pandas treats as missing values by default.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A cast alone is too permissive: it trims whitespace, and parses 'F' as false and '1D' as 1.0.
_TYPE_PATTERNS = {
    IntegralType: r"\A[+-]?[0-9]++\z",
    FractionalType: r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    BooleanType: r"\A(?i:true|false)\z",
}


def nullify_tokens(text: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Replace ``text`` with null if it exactly matches one of ``null_tokens``."""
    if not null_tokens:
        return text
    length_check = (
        f"octet_length({text}) <= {max(len(token.encode()) for token in null_tokens)}"
    )
    return f"IF({length_check} AND {text} IN ({', '.join(map(literal, null_tokens))}), NULL, {text})"


def try_parse(text: str, data_type: DataType) -> str:
    """Parse ``text`` as ``data_type``, yielding null if its format is invalid."""
    if isinstance(data_type, StringType):
        return text
    cast_expr = f"try_cast({text} AS {data_type.simpleString()})"
    for base_type, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, base_type):
            return f"IF({text} RLIKE {literal(pattern)}, {cast_expr}, NULL)"
    return cast_expr
