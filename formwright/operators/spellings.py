"""Detect key values that a case-insensitive database would treat as duplicates."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from formwright.functions.sql import any_null, array, as_text
from formwright.model import as_columns, label, merged, require_columns
from formwright.operators.joins import join_on
from formwright.operators.relational import aggregate, select_from_distinct_rows, select
from formwright.operators.tagging import (
    TAG,
    aggregate_projections,
    constant_per_tag,
    expr_per_tag,
)
from formwright.sources.scratch import materialize


def case_collisions(df: DataFrame, keys: Iterable[Iterable[str]]) -> DataFrame:
    """Find the values of each key that differ only in case or Unicode normalization form.

    Uses Unicode canonical caseless matching, so sharp s (U+00DF) matches SS and a composed accent
    matches its decomposed form. Accents, whitespace and character width remain significant. Key
    values containing a null are excluded. Returns ``key_columns, key_text``, plus ``group_text``
    (the smallest matching string), ``n_spellings`` (the number of matching spellings) and
    ``n_rows`` (the number of distinct rows with exactly this value).
    """
    keys = [as_columns(key) for key in keys]
    require_columns(df, merged(keys))

    # Spark has no Unicode normalization or case folding. Only distinct non-ASCII strings are
    # processed in Python.
    @arrow_udf("array<string>")
    def casefold_keys(key_parts: pa.Array) -> pa.Array:
        encoded = key_parts.flatten().dictionary_encode()
        non_ascii = pc.invert(pc.string_is_ascii(encoded.dictionary))
        decomposed = (
            unicodedata.normalize("NFD", s.as_py())
            for s in encoded.dictionary.filter(non_ascii)
        )
        casefolded = pa.array(
            [unicodedata.normalize("NFD", s.casefold()) for s in decomposed], "string"
        )
        normalized = pc.replace_with_mask(
            pc.ascii_lower(encoded.dictionary), non_ascii, casefolded
        )
        offsets = pc.subtract(key_parts.offsets, key_parts.offsets[0])
        return pa.ListArray.from_arrays(offsets, normalized.take(encoded.indices))

    key_counts = aggregate_projections(
        select_from_distinct_rows(df, merged(keys)), keys, _rows="count(*)"
    )
    parts = expr_per_tag(
        array(as_text(df.schema[name]) for name in key) for key in keys
    )
    non_null = key_counts.filter(f"NOT {expr_per_tag(map(any_null, keys))}")
    spellings = select(
        non_null, [TAG, "_rows"], _text=f"array_join({parts}, '|')", _folded=parts
    )
    spellings = materialize(spellings.withColumn("_folded", casefold_keys("_folded")))

    groups = aggregate(
        spellings, [TAG, "_folded"], _first="min(_text)", _spellings="count(*)"
    )
    return select(
        join_on(spellings, groups.filter("_spellings > 1"), [TAG, "_folded"]),
        key_columns=constant_per_tag([label(key) for key in keys]),
        key_text="_text",
        group_text="_first",
        n_spellings="_spellings",
        n_rows="_rows",
    )
