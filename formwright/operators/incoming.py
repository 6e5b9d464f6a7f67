"""Compare an incoming batch with the stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from formwright.functions.sql import literal, quote
from formwright.model import (
    Dependencies,
    Relation,
    as_columns,
    as_fds,
    resolve_fds,
    label,
    merged,
    without,
)
from formwright.operators.conflicts import assign_fd_groups, fd_side_expressions
from formwright.operators.joins import join_on
from formwright.operators.relational import (
    aggregate,
    extend,
    project,
    select,
    union_all,
)
from formwright.operators.tagging import (
    TAG,
    aggregate_projections,
    constant_per_tag,
    struct_per_tag,
)
from formwright.sources.scratch import materialize


def prune_by_key_range(
    stored: Sequence[Relation], incoming: DataFrame
) -> list[Relation]:
    """Filter out stored rows whose leading integer key is outside the incoming batch's range.

    IDs tend to increase over time, so Parquet statistics let the scan skip most of a large table.
    """
    key_fields = [incoming.schema[relation.key[0]] for relation in stored]
    int_keys = [
        field.name for field in key_fields if isinstance(field.dataType, IntegralType)
    ]
    range_exprs = {
        name: f"array(min({quote(name)}), max({quote(name)}))" for name in int_keys
    }
    ranges = select(incoming, **range_exprs).first().asDict() if range_exprs else {}
    filters = {
        name: f"{quote(name)} IS NULL OR {quote(name)} BETWEEN {literal(low)} AND {literal(high)}"
        for name, (low, high) in ranges.items()
    }
    return [
        table.with_rows(table.df.filter(filters.get(table.key[0], "true")))
        for table in stored
    ]


def find_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming rows that are not in ``stored``.

    Spark can broadcast only the right side of an anti join. Running a semi join first lets a small
    batch be broadcast, which avoids shuffling the large table.
    """
    matches = join_on(stored, incoming, incoming.columns, "semi")
    return join_on(incoming, matches, incoming.columns, "anti")


def get_stored_fd_values(tables: Sequence[DataFrame], fds: Dependencies) -> DataFrame:
    """Return each dependency's distinct values from the first table that has all its columns."""
    fds, sources = as_fds(fds), []
    for tag, fd in enumerate(fds):
        matching_tables = [
            table for table in tables if not without(fd.columns, table.columns)
        ]
        if not matching_tables:
            raise ValueError(f"no known table holds all columns of {fd}")
        sources.append(select(matching_tables[0], fd.columns, _tag=str(tag)))
    return select(union_all(sources), **fd_side_expressions(fds)).distinct()


def classify_against_stored(
    incoming: DataFrame, fd_values: DataFrame, fds: Dependencies, keep: Iterable[str]
) -> DataFrame:
    """Classify incoming rows against the output of ``get_stored_fd_values``.

    Returns the ``keep`` columns, ``lhs`` and ``verdict`` for each incoming row and dependency. The
    verdict is 'new' if the LHS value is not stored, 'agrees' if it is stored with the same RHS
    value, and 'conflicts' otherwise.
    """
    fds, keep = resolve_fds(incoming, fds), as_columns(keep)
    tagged = assign_fd_groups(incoming, fds, keep)
    fd_values = join_on(fd_values, project(tagged, ["_group"]), ["_group"], "semi")
    tagged = join_on(
        tagged, extend(project(fd_values, ["_group"]), _seen="true"), ["_group"], "left"
    )
    tagged = join_on(
        tagged, extend(fd_values, _agrees="true"), fd_values.columns, "left"
    )
    return select(
        tagged,
        keep,
        lhs=constant_per_tag([label(fd.lhs) for fd in fds]),
        verdict="CASE WHEN _agrees THEN 'agrees' WHEN _seen THEN 'conflicts' ELSE 'new' END",
    )


def classify_insertions(stored: Sequence[Relation], incoming: DataFrame) -> DataFrame:
    """Project denormalized rows onto each stored table and give each distinct row a ``_verdict``.

    The tag is the table's index. A row is 'unchanged' if it is already stored, 'conflicting' if
    another stored or incoming row has the same key, and 'inserted' otherwise. Only stored rows
    whose key appears in ``incoming`` are compared.
    """
    column_sets = [relation.columns for relation in stored]
    key_expr = struct_per_tag([relation.key for relation in stored])
    staged = materialize(
        extend(aggregate_projections(incoming, column_sets), _key=key_expr)
    )
    pruned = prune_by_key_range(stored, incoming)
    existing = union_all(
        extend(table.df, _tag=str(tag)) for tag, table in enumerate(pruned)
    )
    existing = join_on(
        extend(existing, _key=key_expr), project(staged, ["_key"]), ["_key"], "semi"
    )

    unioned = union_all([extend(staged, _new="true"), extend(existing, _new="false")])
    deduplicated = materialize(
        aggregate(
            unioned,
            staged.columns,
            _offered="bool_or(_new)",
            _stored="bool_or(NOT _new)",
        )
    )
    conflicting_keys = aggregate(deduplicated, ["_key"], _claims="count(*)").filter(
        "_claims > 1"
    )
    return select(
        join_on(deduplicated.filter("_offered"), conflicting_keys, ["_key"], "left"),
        [TAG, *merged(column_sets)],
        _verdict="CASE WHEN _stored THEN 'unchanged' "
        "WHEN _claims > 1 THEN 'conflicting' ELSE 'inserted' END",
    )
