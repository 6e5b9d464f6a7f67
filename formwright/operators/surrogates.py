"""Replace long natural keys with compact integer surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formwright.functions.sql import literal, quote
from formwright.model import Relation
from formwright.operators.joins import join_on
from formwright.operators.relational import (
    aggregate,
    drop_null_rows,
    extend,
    project,
    select,
)
from formwright.parallel import map_concurrently
from formwright.sources.scratch import materialize


def assign_surrogate_keys(df: DataFrame, column: str, key_name: str) -> DataFrame:
    """Assign consecutive keys from 1 to a column's distinct non-null values, in ascending order.

    Each task numbers one range partition. Only one summary row per shuffle partition is collected
    to the driver, to compute the partition offsets.
    """
    quoted_col = quote(column)
    values = drop_null_rows(project(df, [column]))
    ordered = values.repartitionByRange(quoted_col).sortWithinPartitions(quoted_col)
    indexed = materialize(
        extend(
            ordered,
            _range="spark_partition_id()",
            _place="monotonically_increasing_id()",
        )
    )
    stats = sorted(
        aggregate(indexed, ["_range"], size="count(*)", last="max(_place)").collect()
    )
    offsets, running_total = {0: 0}, 0
    for partition_id, row_count, max_id in stats:
        running_total += row_count
        offsets[partition_id] = running_total - max_id
    offset_array = literal(
        offsets.get(partition_id, 0) for partition_id in range(max(offsets) + 1)
    )
    return select(
        indexed, **{key_name: f"_place + {offset_array}[_range]", column: quoted_col}
    )


def with_surrogate_keys(df: DataFrame, columns: Sequence[str]) -> list[Relation]:
    """Build one ``<column>_lookup`` per column, then a link table of distinct key combinations.

    The ``<column>_key`` surrogate keys depend only on the set of values. Nulls get a null key.
    """
    keys = {column: f"{column}_key" for column in columns}
    lookups = map_concurrently(
        df.sparkSession,
        lambda name: Relation(
            f"{name}_lookup", assign_surrogate_keys(df, name, keys[name]), keys[name]
        ),
        columns,
    )
    link_df = project(df, columns)
    for column, lookup in zip(columns, lookups):
        link_df = join_on(link_df, lookup.df, [column], "left")
    link = Relation(
        "_".join([*columns, "link"]), select(link_df, keys.values()), keys.values()
    )
    return [*lookups, link]
