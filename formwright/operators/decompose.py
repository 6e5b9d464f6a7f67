"""Decompose tables from one normal form to the next.

Each step takes and returns named tables backed by lazy distinct projections. A table that needs no
decomposition is returned as the same object. Up to BCNF, decomposition depends only on the
declarations. The 4NF and 5NF steps first validate each split against all rows and pass their
findings to ``report``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import count

from formwright.implication import closure, is_superkey, project_dependencies, violates
from formwright.model import (
    Columns,
    Dependencies,
    Dependency,
    Finding,
    JoinDependency,
    MultivaluedDependency,
    NormalForm,
    Relation,
    as_columns,
    as_fds,
    as_jd,
    as_mvds,
    format_jd,
    merged,
    require_columns,
    shared,
    without,
)
from formwright.operators.audits import implied_by_key, would_violate_4nf
from formwright.operators.fifth_form import SplitSearch
from formwright.operators.lists import (
    clean_cells,
    find_determinant,
    extract_multivalued,
    find_list_columns,
)
from formwright.operators.lossless import check_lossless
from formwright.operators.profiling import text_columns
from formwright.operators.relational import project, project_away
from formwright.operators.tagging import collect_tag_sums
from formwright.operators.validation import (
    INCOMPLETE_GROUP_CONDITION,
    combination_counts,
)
from formwright.parallel import map_concurrently
from formwright.sources.scratch import materialize

BASE_TABLE = "BaseTable_1NF"

Report = Callable[[Finding], None]

logger = logging.getLogger(__name__)


def log_finding(finding: Finding) -> None:
    """Log a finding at INFO if the dependency holds, otherwise WARNING (the default ``report``)."""
    logger.log(logging.INFO if finding.holds else logging.WARNING, "%s", finding)


class SharedProjections:
    """Distinct projections of the input, materialized once and reused to derive multiple tables."""

    def __init__(self) -> None:
        self._stored: list[DataFrame] = []

    def store(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Eagerly materialize the distinct rows of ``columns`` and return the result."""
        projection = materialize(project(df, columns))
        self._stored.append(projection)
        return projection

    def cut(self, table: Relation) -> Relation:
        """Derive a fragment of the base table from a stored projection, if one has its columns."""
        for projection in self._stored:
            if not table.from_list and not without(table.columns, projection.columns):
                return table.with_rows(project(projection, table.columns))
        return table


def to_1nf(
    relation: Relation,
    fds: Dependencies,
    lists: Iterable[str] | None = None,
    separator: str = ",",
    verbatim: Iterable[str] = (),
    projections: SharedProjections | None = None,
) -> list[Relation]:
    """Return ``BaseTable_1NF`` followed by one ``<column>_relation`` per list column.

    A declared list column with no declared determinant is assumed to depend on the key. With
    ``lists=None``, list columns are auto-detected, and one without a determinant is rejected
    because it may be free text.

    A table without list columns keeps its rows unchanged. Lists stored as strings indicate a
    manually created export, so in that case braces and padding are stripped from all string
    columns outside ``verbatim``. If all lists are arrays, the other columns are left unchanged.

    With ``projections``, a partial key that determines multiple list columns is materialized once
    with all of them, along with the columns that will move to its table at 2NF.
    """
    df, fds = relation.df, as_fds(fds)
    cleanable_columns = without(df.columns, as_columns(verbatim))
    if lists is None:
        lists = find_list_columns(df, cleanable_columns, separator)
    else:
        lists = as_columns(lists)
        fds += (Dependency(relation.key, without(lists, merged(fd.rhs for fd in fds))),)
    require_columns(df, lists)
    if not lists:
        return [relation.renamed(BASE_TABLE)]
    if key_lists := shared(relation.key, lists):
        raise ValueError(
            f"key columns {list(key_lists)} hold lists; declare the real list columns"
        )

    atomic_fds = [fd for fd in fds if not shared(fd.lhs, lists)]
    if shared(lists, text_columns(df)):
        df = clean_cells(df, without(cleanable_columns, lists))
    determinants = {column: find_determinant(column, atomic_fds) for column in lists}

    def prepare_source(lhs: Columns) -> tuple[Columns, DataFrame]:
        list_columns = [column for column in lists if determinants[column] == lhs]
        non_unique = not is_superkey(lhs, relation.key, atomic_fds)
        if (
            projections
            and len(list_columns) > 1
            and non_unique
            and not without(lhs, relation.key)
        ):
            closure_columns = shared(
                without(df.columns, lists), closure(lhs, atomic_fds)
            )
            return lhs, projections.store(df, [*closure_columns, *list_columns])
        return lhs, df

    sources = dict(
        map_concurrently(
            df.sparkSession, prepare_source, dict.fromkeys(determinants.values())
        )
    )
    children = [
        extract_multivalued(sources[lhs], column, lhs, separator)
        for column, lhs in determinants.items()
    ]
    return [Relation(BASE_TABLE, project_away(df, lists), relation.key), *children]


def to_2nf(
    relations: Sequence[Relation],
    fds: Dependencies,
    projections: SharedProjections | None = None,
) -> list[Relation]:
    """Move columns that depend on part of the key, even transitively, into ``<part>_relation``.

    The base table is deduplicated and renamed to ``<key>_main_relation``. ``projections`` holds
    the projections that ``to_1nf`` materialized for it.
    """

    def to_main_relation(base: Relation) -> Relation:
        return Relation(_name(base.key, "main_relation"), base.df.distinct(), base.key)

    inputs = [
        to_main_relation(table) if table.name == BASE_TABLE else table
        for table in relations
    ]
    tables = _apply_fds(inputs, as_fds(fds), NormalForm.SECOND)
    return [projections.cut(table) for table in tables] if projections else tables


def to_3nf(relations: Sequence[Relation], fds: Dependencies) -> list[Relation]:
    """Move non-key columns that depend on a non-superkey into ``<determinant>_relation``."""
    return _apply_fds(relations, as_fds(fds), NormalForm.THIRD)


def to_bcnf(relations: Sequence[Relation], fds: Dependencies) -> list[Relation]:
    """Split on every determinant that is not a superkey, even if key columns move.

    Produces ``<determinant>_BCNF_relation`` and ``<old key>_final_relation``. The decomposition is
    lossless but not always dependency-preserving: a dependency's columns may end up in different
    tables.
    """
    return _apply_fds(relations, as_fds(fds), NormalForm.BOYCE_CODD)


def split_on_mvd(
    relation: Relation, mvd: Dependency, fds: Dependencies = ()
) -> list[Relation]:
    """Split into ``<lhs>_4NF_relation`` and ``<key>_final_relation`` without validating ``mvd``."""
    fds = as_fds(fds)
    child = Relation(
        _name(mvd.lhs, "4NF_relation"),
        project(relation.df, mvd.columns),
        _minimal_key(mvd.columns, fds),
    )
    remainder = Relation(
        _name(relation.key, "final_relation"),
        project_away(relation.df, mvd.rhs),
        key_after_move(relation.key, mvd, fds),
    )
    return [child, remainder]


def to_4nf(
    relations: Sequence[Relation],
    mvds: Dependencies,
    fds: Dependencies = (),
    report: Report = log_finding,
) -> list[Relation]:
    """Split on the multi-valued dependencies that hold in the data, skipping those that do not."""
    mvds, fds = as_mvds(mvds), as_fds(fds)

    def split(relation: Relation, final_name: str) -> Iterator[Relation]:
        mvd = _first_holding(relation, _applicable_mvds(relation, mvds, fds), report)
        if mvd is None:
            yield relation
            return
        child, remainder = split_on_mvd(relation, mvd, fds)
        yield from split(child, child.name)
        yield from split(remainder.renamed(final_name), final_name)

    return _split_each(
        relations, lambda table: split(table, _name(table.key, "final_relation"))
    )


def split_on_jd(
    relation: Relation,
    components: Iterable[Iterable[str]],
    report: Report = log_finding,
) -> list[Relation]:
    """Return one ``<columns>_5NF_relation`` per component, or the input if the split is lossy."""
    jd = as_jd(components)
    spurious_rows = check_lossless(relation.df, jd).first().spurious_rows
    report(Finding(relation.name, "join dependency", format_jd(jd), spurious_rows))
    return [relation] if spurious_rows else _build_jd_components(relation, jd, ())


def to_5nf(
    relations: Sequence[Relation],
    jds: Iterable[Iterable[Iterable[str]]] | None = None,
    fds: Dependencies = (),
    report: Report = log_finding,
) -> list[Relation]:
    """Split on join dependencies that hold and are not implied by keys, until none remain.

    A declared dependency applies to tables that have exactly its columns. With ``jds=None``,
    dependencies are inferred from the current data and may hold only by coincidence. Raises
    ``SearchBudgetExceeded`` if the search cannot finish within its budget.
    """
    declared_jds, fds = [as_jd(jd) for jd in jds or ()], as_fds(fds)

    def split_on_declared(relation: Relation) -> list[Relation]:
        for jd in declared_jds:
            if set(merged(jd)) == set(relation.columns) and not implied_by_key(
                relation, jd, fds
            ):
                if len(fragments := split_on_jd(relation, jd, report)) > 1:
                    return [
                        part
                        for fragment in fragments
                        for part in split_on_declared(fragment)
                    ]
        return [relation]

    def split_on_inferred(relation: Relation) -> list[Relation]:
        if len(relation.columns) < 3:
            return [relation]
        if len(jd := SplitSearch(relation.df, relation.key).final_pieces()) == 1:
            return [relation]
        report(Finding(relation.name, "join dependency", format_jd(jd), 0))
        return _build_jd_components(relation, jd, fds)

    return _split_each(
        relations, split_on_inferred if jds is None else split_on_declared
    )


def _name(columns: Columns, suffix: str) -> str:
    return "_".join([*columns, suffix])


def _split_each(
    relations: Sequence[Relation], split: Callable[[Relation], Iterable[Relation]]
) -> list[Relation]:
    """Split each table, keeping existing names and adding a numeric suffix on name collisions."""
    if not relations:
        return []
    splits = map_concurrently(
        relations[0].df.sparkSession, lambda table: list(split(table)), relations
    )
    used_names = {relation.name.lower() for relation in relations}
    result = []
    for relation, fragments in zip(relations, splits):
        for fragment in fragments:
            name = fragment.name
            if not (fragment is fragments[-1] and name == relation.name):
                name = _reserve_unique_name(name, used_names)
            if fragment is not relation:
                fragment = replace(fragment, name=name, from_list=relation.from_list)
            result.append(fragment)
    return result


def _reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    candidates = (
        f"{base_name}_{suffix}" if suffix else base_name for suffix in count()
    )
    name = next(name for name in candidates if name.lower() not in used_names)
    used_names.add(name.lower())
    return name


def _apply_fds(
    relations: Sequence[Relation], fds: Sequence[Dependency], form: NormalForm
) -> list[Relation]:
    is_bcnf = form is NormalForm.BOYCE_CODD

    def split(relation: Relation, remainder_name: str) -> Iterator[Relation]:
        columns, key = relation.columns, relation.key
        while fd := _next_violation(columns, key, fds, form):
            name = _name(fd.lhs, "BCNF_relation" if is_bcnf else "relation")
            yield from split(
                Relation(name, project(relation.df, fd.columns), fd.lhs), name
            )
            columns = without(columns, fd.rhs)
            key = key_after_move(key, fd, fds)
        if columns == relation.columns:
            yield relation
        else:
            yield Relation(remainder_name, project(relation.df, columns), key)

    def get_remainder_name(table: Relation) -> str:
        return _name(table.key, "final_relation") if is_bcnf else table.name

    return _split_each(relations, lambda table: split(table, get_remainder_name(table)))


def _next_violation(
    columns: Columns, key: Columns, fds: Sequence[Dependency], form: NormalForm
) -> Dependency | None:
    """Return the next dependency to split on, with all movable columns in its closure as the RHS.

    Prefers the smallest determinant, but defers a split that would separate the columns of another
    violating determinant.
    """
    movable = columns if form is NormalForm.BOYCE_CODD else without(columns, key)
    left_sides = dict.fromkeys(fd.lhs for fd in project_dependencies(fds, columns))
    determinants = dict.fromkeys(_minimal_key(lhs, fds) for lhs in left_sides)
    splits = [
        Dependency(lhs, shared(movable, closure(lhs, fds))) for lhs in determinants
    ]
    splits = [fd for fd in splits if violates(form, fd, key, fds)]

    def breaks_other_determinant(fd: Dependency) -> bool:
        return any(
            shared(other.lhs, fd.rhs) and without(other.lhs, fd.columns)
            for other in splits
        )

    return min(
        splits, key=lambda fd: (breaks_other_determinant(fd), len(fd.lhs)), default=None
    )


def _minimal_key(columns: Columns, fds: Sequence[Dependency]) -> Columns:
    """Drop each column that the remaining columns determine, working from last to first."""
    for name in reversed(columns):
        if name in closure(without(columns, [name]), fds):
            columns = without(columns, [name])
    return columns


def key_after_move(
    key: Columns, dependency: Dependency, fds: Sequence[Dependency]
) -> Columns:
    """Return the remaining table's key, replacing any moved key columns with their determinant."""
    if not shared(key, dependency.rhs):
        return key
    return _minimal_key(merged([without(key, dependency.rhs), dependency.lhs]), fds)


def _applicable_mvds(
    relation: Relation, mvds: Sequence[MultivaluedDependency], fds: Sequence[Dependency]
) -> list[MultivaluedDependency]:
    """Return the declared MVDs that could split this table, projected onto its columns."""
    columns = relation.columns
    projected_mvds = dict.fromkeys(
        MultivaluedDependency(mvd.lhs, shared(mvd.rhs, columns))
        for mvd in mvds
        if not without(mvd.lhs, columns) and not without(columns, mvd.among or columns)
    )
    return [mvd for mvd in projected_mvds if would_violate_4nf(relation, mvd, fds)]


def _first_holding(
    relation: Relation, mvds: Sequence[MultivaluedDependency], report: Report
) -> MultivaluedDependency | None:
    """Validate all MVDs in a single scan and return the first that holds, or ``None``.

    Failures are reported only if none holds, because a failing MVD may still hold after a split.
    """
    if not mvds:
        return None
    groups = combination_counts(relation.df, mvds)
    violations = dict(
        zip(mvds, collect_tag_sums(groups, len(mvds), INCOMPLETE_GROUP_CONDITION))
    )
    valid_mvd = next((mvd for mvd in mvds if not violations[mvd]), None)
    for mvd in [valid_mvd] if valid_mvd else mvds:
        report(
            Finding(relation.name, "multi-valued dependency", str(mvd), violations[mvd])
        )
    return valid_mvd


def _build_jd_components(
    relation: Relation, jd: JoinDependency, fds: Sequence[Dependency]
) -> list[Relation]:
    fragments = []
    for component in jd:
        columns = shared(relation.columns, component)
        key = (
            _minimal_key(columns, fds)
            if without(relation.key, columns)
            else relation.key
        )
        fragments.append(
            Relation(_name(columns, "5NF_relation"), project(relation.df, columns), key)
        )
    return fragments
