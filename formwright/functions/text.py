"""Clean and split string values. Inputs and results are SQL expression strings."""

from __future__ import annotations

import re

from formwright.functions.sql import literal

# Unicode's White_Space characters, which end at U+3000, and the separators U+001C to U+001F.
# Spark's trim only removes ASCII spaces, but spreadsheets often pad with non-breaking spaces.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def clean_text(text: str) -> str:
    """Remove all curly braces from ``text``, then trim whitespace."""
    return trim_whitespace(f"replace(replace({text}, '{{'), '}}')")


def pieces(text: str, separator: str = ",") -> str:
    """Split ``text`` on a literal separator into an array of raw elements."""
    if not separator:
        raise ValueError("the separator must not be empty")
    return f"split({text}, {literal(re.escape(separator))})"


def count_split_parts(text: str, separator: str = ",") -> str:
    """Compute the size of ``pieces(text)`` without building the array."""
    removed_bytes = (
        f"octet_length({text}) - octet_length(replace({text}, {literal(separator)}))"
    )
    return f"CAST(({removed_bytes}) DIV {len(separator.encode())} + 1 AS INT)"


def split_values(text: str, separator: str = ",") -> str:
    """Split a delimited string into an array of cleaned, non-empty elements, preserving order."""
    return f"array_remove(transform({pieces(text, separator)}, x -> {clean_text('x')}), '')"
