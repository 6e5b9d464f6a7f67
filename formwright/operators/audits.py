"""Audit a table against the normal forms and report supporting metrics from its data.

The audits share one schema: ``table_name, lhs, rhs, holds, n_groups, redundant_rows, violates``.
``redundant_rows`` measures the redundancy that decomposition would remove: the table's distinct
rows minus the distinct rows of the dependency's columns. Superkeys are derived only from the
declarations, because a column that is unique in the current data is not necessarily a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from formwright.implication import is_superkey, violates
from formwright.model import (
    Declarations,
    Dependencies,
    Dependency,
    JoinDependency,
    MultivaluedDependency,
    NormalForm,
    Relation,
    resolve_fds,
    merged,
    resolve_mvds,
)
from formwright.operators.fifth_form import SplitSearch
from formwright.operators.lists import check_1nf
from formwright.operators.lossless import check_lossless
from formwright.operators.relational import (
    select_from_distinct_rows,
    select,
    summary_table,
)
from formwright.operators.tagging import sum_by_tag
from formwright.operators.validation import (
    INCOMPLETE_GROUP_CONDITION,
    combination_counts,
    group_sizes,
    side_labels,
)
from formwright.parallel import run_concurrently


def check_2nf(relation: Relation, fds: Dependencies) -> DataFrame:
    """Check for 2NF violations: a proper subset of the key determines a non-key column."""
    return _audit_fds(relation, fds, NormalForm.SECOND)


def check_3nf(relation: Relation, fds: Dependencies) -> DataFrame:
    """Check for 3NF violations: a non-superkey determines a non-key column."""
    return _audit_fds(relation, fds, NormalForm.THIRD)


def check_bcnf(relation: Relation, fds: Dependencies) -> DataFrame:
    """Check for BCNF violations: a dependency's determinant is not a superkey."""
    return _audit_fds(relation, fds, NormalForm.BOYCE_CODD)


def check_4nf(
    relation: Relation, mvds: Dependencies, fds: Dependencies = ()
) -> DataFrame:
    """Check for 4NF violations: a non-trivial MVD holds and its determinant is not a superkey."""
    mvds, fds = resolve_mvds(relation.df, mvds), resolve_fds(relation.df, fds)
    labels = _report_labels(relation, mvds) | {
        "_harmful": [would_violate_4nf(relation, mvd, fds) for mvd in mvds]
    }
    summary = sum_by_tag(
        combination_counts(relation.df, mvds),
        labels,
        n_groups="1",
        redundant_rows="_rows - _rights",
        _broken=INCOMPLETE_GROUP_CONDITION,
    )
    return _build_audit_report(summary, violates="_harmful AND _broken = 0")


def would_violate_4nf(
    relation: Relation, mvd: MultivaluedDependency, fds: Sequence[Dependency]
) -> bool:
    """Return whether ``mvd`` violates 4NF, assuming that it holds."""
    is_trivial = not mvd.rhs or not mvd.rest(relation.columns)
    return not is_trivial and not is_superkey(mvd.lhs, relation.key, fds)


def implied_by_key(
    relation: Relation, jd: JoinDependency, fds: Sequence[Dependency]
) -> bool:
    """Return whether ``jd`` is implied by the keys and therefore does not violate 5NF.

    Merges components that share a superkey and checks whether one ends up with all columns
    (Fagin, "Normal forms and relational database operators", 1979).
    """
    for index, component in enumerate(jd):
        for other in jd[index + 1 :]:
            if is_superkey(set(component) & set(other), relation.key, fds):
                remaining = tuple(
                    columns for columns in jd if columns not in (component, other)
                )
                return implied_by_key(
                    relation, (merged([component, other]), *remaining), fds
                )
    return any(set(component) == set(merged(jd)) for component in jd)


def highest_normal_form(name: str, df: DataFrame, declared: Declarations) -> DataFrame:
    """Check every normal form and flag the highest one that the table satisfies.

    Returns one row per form: ``table_name, normal_form, violations, satisfied, is_highest``.
    Declared functional dependencies are assumed to hold; list columns, multi-valued dependencies
    and join dependencies count only if the data confirms them. The search for undeclared join
    dependencies stops at the first match.
    """
    declared.require_fit(df)
    relation = Relation(name, df, declared.key)
    fds = declared.fds
    count_fns = (_count_1nf_violations, _count_4nf_violations, _count_5nf_violations)
    n_1nf, n_4nf, n_5nf = run_concurrently(
        df.sparkSession,
        *(partial(count_fn, relation, declared) for count_fn in count_fns),
    )
    violation_counts = {
        NormalForm.FIRST: n_1nf,
        NormalForm.FOURTH: n_4nf,
        NormalForm.FIFTH: n_5nf,
    }

    rows, satisfied, highest = [], True, None
    for form in NormalForm:
        if form in violation_counts:
            violations = violation_counts[form]
        else:
            violations = sum(violates(form, fd, relation.key, fds) for fd in fds)
        satisfied = satisfied and violations == 0
        highest = form.label if satisfied else highest
        rows.append((name, form.label, violations, satisfied))
    return summary_table(
        df.sparkSession,
        [(*row, row[1] == highest) for row in rows],
        "table_name string, normal_form string, violations bigint, satisfied boolean, "
        "is_highest boolean",
    )


def _count_1nf_violations(relation: Relation, declared: Declarations) -> int:
    if declared.lists == ():
        return 0
    columns = declared.lists or [
        name for name in relation.columns if name not in declared.verbatim
    ]
    return (
        check_1nf(relation.df, columns, declared.separator).first().multivalued_columns
    )


def _count_4nf_violations(relation: Relation, declared: Declarations) -> int:
    if not declared.mvds:
        return 0
    audit = check_4nf(relation, declared.mvds, declared.fds)
    return sum(row.violates for row in audit.collect())


def _count_5nf_violations(relation: Relation, declared: Declarations) -> int:
    if declared.jds is None:
        return int(SplitSearch(relation.df, relation.key).needed_split() is not None)
    return sum(
        check_lossless(select(relation.df, merged(jd)), jd).first().lossless
        for jd in declared.jds
        if not implied_by_key(relation, jd, declared.fds)
    )


def _audit_fds(relation: Relation, fds: Dependencies, form: NormalForm) -> DataFrame:
    fds = resolve_fds(relation.df, fds)
    groups = group_sizes(
        select_from_distinct_rows(relation.df, merged(fd.columns for fd in fds)), fds
    )
    labels = _report_labels(relation, fds) | {
        "_harmful": [violates(form, fd, relation.key, fds) for fd in fds]
    }
    summary = sum_by_tag(
        groups,
        labels,
        n_groups="1",
        redundant_rows="_rows - _variants",
        _broken="_variants > 1",
    )
    return _build_audit_report(summary, violates="_harmful")


def _report_labels(
    relation: Relation, dependencies: Sequence[Dependency]
) -> dict[str, list]:
    return {"table_name": [relation.name] * len(dependencies)} | side_labels(
        dependencies
    )


def _build_audit_report(summary: DataFrame, violates: str) -> DataFrame:
    return select(
        summary,
        ["table_name", "lhs", "rhs"],
        holds="_broken = 0",
        n_groups="n_groups",
        redundant_rows="redundant_rows",
        violates=violates,
    )
