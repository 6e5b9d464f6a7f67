"""Detect update and deletion anomalies in a denormalized table that normalization would prevent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formwright.functions.sql import quote
from formwright.model import Dependencies, resolve_fds, label, merged, shared
from formwright.operators.changes import get_latest_records
from formwright.operators.conflicts import count_variants, assign_fd_groups
from formwright.operators.joins import join_on
from formwright.operators.relational import aggregate, extend, select
from formwright.operators.tagging import (
    TAG,
    aggregate_projections,
    constant_per_tag,
    expr_per_tag,
)


def copies_left_stale(
    df: DataFrame,
    changes_df: DataFrame,
    fds: Dependencies,
    version_columns: Sequence[str],
) -> DataFrame:
    """Find update anomalies: facts whose latest change was applied to only some of their rows.

    Returns ``lhs``, the latest values of the dependency columns, ``n_rows`` (distinct rows with
    that left-hand side value) and ``stale_rows`` (those that still have a different value). A fact
    that appears in no row, for example because the updated row was later deleted, is not reported.
    """
    fds = resolve_fds(df, fds)
    latest_df = get_latest_records(
        assign_fd_groups(changes_df, fds, keep=version_columns),
        [TAG, "_group"],
        version_columns,
    )
    variants_df = select(
        count_variants(df.distinct(), fds), ["_group", "_rows"], _held="_variant"
    )
    facts_df = aggregate(
        join_on(variants_df, latest_df, ["_group"]),
        [TAG, "_group", "_variant"],
        _all="sum(_rows)",
        _stale="sum(_rows) FILTER (WHERE _held <> _variant)",
    )
    exprs_per_fd = [
        {name: f"_group.{quote(name)}" for name in fd.lhs}
        | {name: f"_variant.{quote(name)}" for name in fd.rhs}
        for fd in fds
    ]
    columns = shared(df.columns, merged(exprs_per_fd))
    return select(
        facts_df.filter("_stale > 0 AND _stale < _all"),
        lhs=constant_per_tag([label(fd.lhs) for fd in fds]),
        **{
            name: expr_per_tag(exprs.get(name, "NULL") for exprs in exprs_per_fd)
            for name in columns
        },
        n_rows="_all",
        stale_rows="_stale",
    )


def facts_lost_by_deletion(
    df: DataFrame, deletes_df: DataFrame, fds: Dependencies
) -> DataFrame:
    """Find deletion anomalies: facts lost if the rows matching ``deletes_df`` are deleted.

    A fact is a combination of values for both sides of a dependency, which a normalized schema
    would retain. Returns ``lhs``, the values of the dependency columns, and ``deleted_rows`` (the
    number of rows that contained the fact).
    """
    fds = resolve_fds(df, fds)
    delete_markers_df = extend(deletes_df.distinct(), _doomed="true")
    flagged_df = join_on(df.distinct(), delete_markers_df, deletes_df.columns, "left")
    facts_df = aggregate_projections(
        flagged_df, [fd.columns for fd in fds], _rows="count(*)", _gone="count(_doomed)"
    )
    return select(
        facts_df.filter("_gone = _rows"),
        lhs=constant_per_tag([label(fd.lhs) for fd in fds]),
        **{name: quote(name) for name in shared(df.columns, facts_df.columns)},
        deleted_rows="_gone",
    )
