"""Apply a change data capture (CDC) feed to a keyed table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from formwright.functions.sql import quote, struct_of
from formwright.model import as_columns, merged, without
from formwright.operators.joins import join_on
from formwright.operators.relational import aggregate, project, select


def get_latest_records(
    changes: DataFrame, key: Iterable[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as determined by the ``version`` columns.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    key = as_columns(key)
    payload = merged([version, without(changes.columns, key)])
    latest = aggregate(changes, key, _newest=f"max({struct_of(payload)})")
    flattened = select(
        latest, key, **{name: f"_newest.{quote(name)}" for name in payload}
    )
    return select(flattened, changes.columns)


def apply_changes(
    df: DataFrame,
    changes: DataFrame,
    key: Iterable[str],
    version: Sequence[str],
    delete_col: str,
) -> DataFrame:
    """Apply the latest change for each key to ``df`` as an upsert or a delete.

    A change replaces or removes all existing rows with its key. ``delete_col`` names the boolean
    column of ``changes`` that marks deletes.
    """
    key = as_columns(key)
    unchanged = join_on(df, project(changes, key), key, "anti")
    upserts = get_latest_records(changes, key, version).filter(
        f"{quote(delete_col)} IS NOT TRUE"
    )
    return unchanged.unionByName(select(upserts, df.columns))
