"""Validate declared foreign keys and discover candidates from inclusion dependencies."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, LongType, StringType

from formwright.functions.sql import any_null, as_text, literal
from formwright.model import Relation, as_columns, require_columns, without
from formwright.operators.relational import (
    aggregate,
    select_from_distinct_rows,
    extend,
    select,
    union_all,
)
from formwright.operators.tagging import TAG, constant_per_tag, expr_per_tag, tag_rows

KEY_TYPES = (LongType(), StringType())


def check_foreign_key(
    child: DataFrame, parent: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Check the referential integrity of the child's distinct rows.

    Returns one row: ``n_rows, null_rows, orphan_rows, orphan_keys, holds``. As in SQL, a row with a
    null in ``columns`` is not an orphan. The tables are unioned and aggregated by key to avoid a
    join.
    """
    columns = as_columns(columns)
    require_columns(child, columns)
    require_columns(parent, columns)
    unioned = select(
        select_from_distinct_rows(child, columns), columns, _is_child="true"
    ).union(select(parent, columns, _is_child="false"))
    keys = aggregate(
        unioned, columns, _rows="count_if(_is_child)", _alone="bool_and(_is_child)"
    )
    orphan_condition = f"_alone AND NOT {any_null(columns)}"
    summary = select(
        keys,
        n_rows="coalesce(sum(_rows), 0)",
        null_rows=f"coalesce(sum(_rows) FILTER (WHERE {any_null(columns)}), 0)",
        orphan_rows=f"coalesce(sum(_rows) FILTER (WHERE {orphan_condition}), 0)",
        orphan_keys=f"count_if({orphan_condition})",
    )
    return extend(summary, holds="orphan_rows = 0")


def infer_foreign_keys(
    relations: Sequence[Relation],
) -> list[tuple[Relation, Relation]]:
    """Return the ``(child, parent)`` foreign key pairs of a normalized schema.

    A child references a parent if it contains all of the parent's key columns. Transitive
    references and pairs of tables with the same key are excluded.
    """

    def references(child: Relation, parent: Relation) -> bool:
        return set(child.key) != set(parent.key) and not without(
            parent.key, child.columns
        )

    return [
        (child, parent)
        for child, parent in permutations(relations, 2)
        if references(child, parent)
        and not any(
            references(child, via) and set(parent.key) < set(via.key)
            for via in relations
        )
    ]


def find_inclusions(
    tables: Mapping[str, DataFrame], types: Iterable[DataType] = KEY_TYPES
) -> DataFrame:
    """Measure the containment of each column's distinct non-null values in other tables' columns.

    Returns, per ordered pair of same-type columns that share a value, ``child_table,
    child_column, parent_table, parent_column, child_values, shared_values, containment, included``.
    Values are grouped once into an inverted index from value to columns. Values with the same set
    of columns are counted together before exploding into column pairs.
    """
    types = list(types)
    table_names = []
    columns = []
    type_ids = []
    value_dfs = []
    for name, df in tables.items():
        fields = [field for field in df.schema if field.dataType in types]
        value_expr = expr_per_tag(map(as_text, fields))
        tagged = select(
            tag_rows(df, len(fields)), _value=value_expr, _tag=f"{TAG} + {len(columns)}"
        )
        value_dfs.append(tagged.filter("_value IS NOT NULL"))
        table_names += [name] * len(fields)
        columns += [field.name for field in fields]
        type_ids += [types.index(field.dataType) for field in fields]

    values = extend(union_all(value_dfs).distinct(), _kind=constant_per_tag(type_ids))
    inverted_index = aggregate(
        values, ["_kind", "_value"], _holders=f"sort_array(collect_list({TAG}))"
    )
    patterns = aggregate(inverted_index, ["_holders"], _values="count(*)")
    pairs = extend(
        extend(patterns, _child="explode(_holders)"), _parent="explode(_holders)"
    )
    overlaps = aggregate(pairs, ["_child", "_parent"], _shared="sum(_values)")
    # A column's overlap with itself is its distinct count.
    with_totals = extend(overlaps, _total="max(_shared) OVER (PARTITION BY _child)")
    return select(
        with_totals,
        child_table=f"{literal(table_names)}[_child]",
        child_column=f"{literal(columns)}[_child]",
        parent_table=f"{literal(table_names)}[_parent]",
        parent_column=f"{literal(columns)}[_parent]",
        child_values="_total",
        shared_values="_shared",
        containment="_shared / _total",
        included="_shared = _total",
    ).filter("child_table <> parent_table")
