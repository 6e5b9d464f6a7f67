"""Apply late, duplicate or out-of-order change records from a wide table to normalized tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from formwright.functions.sql import quote
from formwright.model import Columns, Relation
from formwright.operators.changes import apply_changes, get_latest_records
from formwright.operators.joins import join_on
from formwright.operators.relational import project, select, union_all
from formwright.sources.store import MAX_FOLDERS, TableStore

DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class ChangeFeedSpec:
    """Describes a change feed in which each record is a full row image of a wide table.

    ``key`` is the wide table's primary key. The record with the highest ``version`` values is the
    latest change, and the boolean column ``deleted`` flags deletes.
    """

    key: Columns
    version: Columns
    deleted: str

    def apply(self, changes: DataFrame, wide_df: DataFrame) -> DataFrame:
        """Return the wide table with the changes applied."""
        return apply_changes(wide_df, changes, self.key, self.version, self.deleted)

    def split(
        self, changes: DataFrame, relations: Sequence[Relation]
    ) -> list[Relation]:
        """Return the latest change per key for each table in ``relations``.

        Deletes apply only to the table that shares the wide table's key. The other tables keep
        their rows, since normalization is meant to prevent deletion anomalies.
        """
        is_delete = f"{quote(self.deleted)} IS TRUE"
        tables = []
        for table in relations:
            table_changes = (
                changes
                if set(table.key) == set(self.key)
                else changes.filter(f"NOT ({is_delete})")
            )
            projected_df = select(
                table_changes, table.columns + self.version, _deleted=is_delete
            )
            tables.append(
                table.with_rows(
                    get_latest_records(projected_df, table.key, self.version)
                )
            )
        return tables


class VersionedTables:
    """Stored tables in which the current row for each key is the one with the highest ``version``.

    Applying changes is therefore idempotent and order-independent. Rows flagged ``_deleted`` remain
    in the files as hidden tombstones, so an older change cannot restore a deleted key. Rows from
    the initial load have no version and are all retained until the first change to their key.
    """

    def __init__(self, store: TableStore, version: Sequence[str]):
        self._store = store
        self._version = version

    def load(self, relations: Sequence[Relation]) -> None:
        """Write the initial load."""
        self._store.replace(relations, loaded=True)

    def merge(self, changes: Sequence[Relation]) -> None:
        """Rewrite the tables with the changes applied, in a single commit."""
        self._store.update(rewritten=[self._merged(change) for change in changes])

    def upsert(self, changes: Sequence[Relation]) -> None:
        """Like ``merge``, but for frequent small batches with at most one row per key.

        Changes are appended, and a table is compacted only once its deltas are as large as its
        base data. The cost per batch thus scales with the batch size rather than the table size.
        """
        to_compact = [change for change in changes if self._is_rewrite_due(change)]
        self._store.update(
            appended=[change for change in changes if change not in to_compact],
            rewritten=[self._merged(change) for change in to_compact],
        )

    def read(self, name: str) -> Relation:
        """Return the current rows of a table, including their version columns."""
        stored = self._store.read(name)
        df = (
            self._resolved(stored)
            if len(self._store.tables[name].folders) > 1
            else stored.df
        )
        if DELETED_COLUMN in df.columns:
            df = df.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)
        return stored.with_rows(df)

    def relations(self) -> list[Relation]:
        return [self.read(name) for name in self._store.tables]

    def _merged(self, change: Relation) -> Relation:
        existing_dfs = (
            [self._store.read(change.name).df]
            if change.name in self._store.tables
            else []
        )
        return change.with_rows(
            self._resolved(change.with_rows(union_all([change.df, *existing_dfs])))
        )

    def _resolved(self, table: Relation) -> DataFrame:
        is_unversioned = f"{quote(self._version[0])} IS NULL"
        versioned_df = table.df.filter(f"NOT {is_unversioned}")
        latest_df = get_latest_records(versioned_df, table.key, self._version)
        if not self._store.notes.get("loaded"):
            return latest_df
        changed_keys = project(versioned_df, table.key)
        return latest_df.union(
            join_on(table.df.filter(is_unversioned), changed_keys, table.key, "anti")
        )

    def _is_rewrite_due(self, change: Relation) -> bool:
        table = self._store.tables.get(change.name)
        if table is None:
            return False
        if tuple(table.row_type.names) != change.columns:
            return True
        base_size, *delta_sizes = self._store.sizes(table)
        return sum(delta_sizes) >= base_size or len(delta_sizes) >= MAX_FOLDERS
