"""Dictionary-encode values as integers for shuffle-heavy searches that only test equality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from formwright.functions.sql import quote
from formwright.model import unused_name
from formwright.operators.joins import join_on
from formwright.operators.relational import extend, project, replace_columns, select
from formwright.sources.scratch import materialize


def encode_columns(df: DataFrame) -> DataFrame:
    """Encode each column as bigint so that two codes are equal if and only if their values are."""
    id_col = unused_name("_code", df.columns)
    columns = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, IntegralType)
    ]

    def build_lookup(name: str) -> DataFrame:
        return materialize(
            extend(project(df, [name]), **{id_col: "monotonically_increasing_id()"})
        )

    encoded = df
    for name in columns:
        encoded = replace_columns(
            join_on(encoded, build_lookup(name), [name]), {name: id_col}
        ).drop(id_col)
    return select(
        encoded, **{name: f"CAST({quote(name)} AS BIGINT)" for name in df.columns}
    )
