"""Migrate stored normalized tables when functional dependencies are added or withdrawn.

The wide source table is not needed, and unaffected tables are neither read nor written. All changes
are committed atomically, so a failed migration changes nothing and can be retried.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from formwright.model import (
    Dependencies,
    Dependency,
    Finding,
    Relation,
    as_fds,
    without,
)
from formwright.operators.ddl import format_sql_script, create_statement
from formwright.operators.decompose import key_after_move, log_finding
from formwright.operators.joins import join_on
from formwright.operators.relational import project, project_away
from formwright.operators.validation import check_fds
from formwright.parallel import map_concurrently
from formwright.plans.normalize import write_findings
from formwright.plans.stages import STATEMENTS_FILE
from formwright.sources import files
from formwright.sources.store import StoredTable, TableStore

Tables = dict[str, Relation]


@dataclass(frozen=True)
class MigrationResult:
    """Each final table's action ('created', 'rewritten' or 'kept') and each added FD's finding."""

    actions: dict[str, str]
    findings: list[Finding]


def migrate(
    store: TableStore, added: Dependencies = (), withdrawn: Dependencies = ()
) -> MigrationResult:
    """Denormalize withdrawn dependencies, and decompose tables on added dependencies that hold.

    An added dependency that the data violates is rejected and changes nothing. The natural join of
    all tables is preserved. DDL and findings are written alongside the tables. Rerunning the last
    migration writes no tables and returns the same result.
    """
    added = as_fds(added)
    withdrawn = as_fds(withdrawn)
    request = {"added": list(map(str, added)), "withdrawn": list(map(str, withdrawn))}
    if store.notes.get("migration", {}).get("request") != request:
        original = {table.name: table for table in store.relations()}
        tables, findings = dict(original), []
        for fd in withdrawn:
            _remove_dependency(tables, fd)
        for fd in added:
            findings.append(_add_dependency(tables, fd))

        def write_if_changed(table: Relation) -> StoredTable:
            is_unchanged = table is original.get(table.name)
            return store.tables[table.name] if is_unchanged else store.write(table)

        actions = {
            name: (
                ("kept" if table is original[name] else "rewritten")
                if name in original
                else "created"
            )
            for name, table in tables.items()
        }
        outcome = {
            "request": request,
            "actions": actions,
            "findings": list(map(asdict, findings)),
        }
        stored_tables = map_concurrently(store.spark, write_if_changed, tables.values())
        store.commit(stored_tables, **(store.notes | {"migration": outcome}))

    outcome = store.notes["migration"]
    result = MigrationResult(
        outcome["actions"], [Finding(**record) for record in outcome["findings"]]
    )
    statements = (
        create_statement(store.open(table), table.widths)
        for table in store.tables.values()
    )
    files.write_text(
        store.spark, f"{store.folder}/{STATEMENTS_FILE}", format_sql_script(statements)
    )
    write_findings(store.spark, store.folder, result.findings)
    return result


def _remove_dependency(tables: Tables, fd: Dependency) -> None:
    """Join the dependency's columns from their parent table, if any, into the child table."""
    parents = [
        table
        for table in _tables_with_columns(tables, fd.columns)
        if set(table.key) == set(fd.lhs)
    ]
    children = [
        table for table in _tables_with_columns(tables, fd.lhs) if table not in parents
    ]
    if not parents or not children:
        return
    parent, child = parents[0], children[0]
    # Other columns can stay in the parent only if each determinant maps to one dependent value.
    if without(parent.columns, fd.columns) and _check_dependency(parent, fd).holds:
        lookup_df = project(parent.df, fd.columns)
        tables[parent.name] = parent.with_rows(project_away(parent.df, fd.rhs))
    else:
        lookup_df = tables.pop(parent.name).df
    join_keys = [name for name in lookup_df.columns if name in child.columns]
    tables[child.name] = child.with_rows(join_on(child.df, lookup_df, join_keys))


def _add_dependency(tables: Tables, fd: Dependency) -> Finding:
    """Decompose the table containing ``fd`` if it holds there and is not implied by the key."""
    table = next(iter(_tables_with_columns(tables, fd.columns)), None)
    if table is None:
        raise ValueError(f"no stored table has all columns of {fd}")
    finding = _check_dependency(table, fd)
    name = "_".join([*fd.lhs, "relation"])
    log_finding(finding)
    if finding.holds and without(table.key, fd.lhs):
        while name in tables:
            name += "_1"
        tables[name] = Relation(name, project(table.df, fd.columns), fd.lhs)
        key = key_after_move(table.key, fd, [fd])
        tables[table.name] = Relation(table.name, project_away(table.df, fd.rhs), key)
    return finding


def _tables_with_columns(tables: Tables, columns: tuple[str, ...]) -> list[Relation]:
    return [
        t
        for t in tables.values()
        if not t.from_list and not without(columns, t.columns)
    ]


def _check_dependency(table: Relation, fd: Dependency) -> Finding:
    violations = check_fds(table.df, [fd]).first().violating_groups
    return Finding(table.name, "dependency", str(fd), violations)
