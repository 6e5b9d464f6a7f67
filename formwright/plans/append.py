"""Incrementally load denormalized rows into normalized tables without violating primary keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from formwright.model import Relation
from formwright.operators.incoming import classify_insertions, find_new_rows
from formwright.operators.relational import select, union_all
from formwright.operators.tagging import TAG, constant_per_tag, sum_by_tag, select_tag
from formwright.plans.normalize import QUARANTINE_FOLDER
from formwright.sources.scratch import materialize
from formwright.sources.store import TableStore

CONFLICTING_ROWS = "conflicting_rows"


def append_new_rows(
    store: TableStore, incoming: DataFrame, extra_rejected: Sequence[Relation] = ()
) -> DataFrame:
    """Append the ``incoming`` rows with new, non-conflicting keys to each table in ``store``.

    Existing rows are never updated, so the load is idempotent. Conflicting rows are quarantined in
    ``<store>/set_aside``, unless already present, before the tables are committed. Returns per
    table ``table_name, rows_before, unchanged_rows, conflicting_rows, inserted_rows, rows_after``.
    """
    existing = store.relations()
    table_names = [table.name for table in existing]
    classified = materialize(classify_insertions(existing, incoming))

    conflicting = classified.filter("_verdict = 'conflicting'")
    labeled = conflicting.selectExpr(
        f"{constant_per_tag(table_names)} AS table_name", "*"
    )
    rejected = [
        Relation(CONFLICTING_ROWS, labeled.drop(TAG, "_verdict"), ()),
        *extra_rejected,
    ]
    _quarantine_new_rows(
        TableStore(store.spark, f"{store.folder}/{QUARANTINE_FOLDER}"), rejected
    )

    inserted = classified.filter("_verdict = 'inserted'")
    appends = [
        table.with_rows(select_tag(inserted, tag, table.columns))
        for tag, table in enumerate(existing)
    ]
    store.update(appended=appends)
    store.compact()

    snapshots = [
        select(table.df, _tag=str(tag), _verdict=f"'{phase}'")
        for phase, tables in (("before", existing), ("after", store.relations()))
        for tag, table in enumerate(tables)
    ]
    return sum_by_tag(
        union_all([select(classified, [TAG, "_verdict"]), *snapshots]),
        {"table_name": table_names},
        rows_before="_verdict = 'before'",
        unchanged_rows="_verdict = 'unchanged'",
        conflicting_rows="_verdict = 'conflicting'",
        inserted_rows="_verdict = 'inserted'",
        rows_after="_verdict = 'after'",
    )


def _quarantine_new_rows(
    quarantine_store: TableStore, tables: Sequence[Relation]
) -> None:
    existing = {table.name: table.df for table in quarantine_store.relations()}
    appends = [
        t.with_rows(find_new_rows(t.df, existing[t.name])) if t.name in existing else t
        for t in tables
    ]
    quarantine_store.update(appended=appends)
