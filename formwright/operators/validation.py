"""Validate keys and dependencies against all rows, using exact checks and no joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from formwright.functions.sql import any_null, row_hash
from formwright.implication import closure
from formwright.model import (
    Dependencies,
    Dependency,
    Finding,
    MultivaluedDependency,
    Relation,
    as_columns,
    resolve_fds,
    label,
    merged,
    resolve_mvds,
    require_columns,
    without,
)
from formwright.operators.relational import (
    aggregate,
    select_from_distinct_rows,
    extend,
    select,
    union_all,
)
from formwright.operators.tagging import (
    aggregate_projections,
    aggregate_tagged,
    distinct_counts,
    expr_per_tag,
    collect_tag_sums,
    sum_by_tag,
)


def side_labels(dependencies: Sequence[Dependency]) -> dict[str, list[str]]:
    """Return the ``lhs`` and ``rhs`` labels for a report with one row per dependency."""
    return {
        "lhs": [label(dependency.lhs) for dependency in dependencies],
        "rhs": [label(dependency.rhs) for dependency in dependencies],
    }


def group_sizes(df: DataFrame, fds: Sequence[Dependency]) -> DataFrame:
    """Count distinct RHS values and rows per dependency (the tag) and LHS value.

    Returns the LHS columns, ``_variants``, ``_rows`` and ``_most``, the row count of the most
    frequent variant. Row counts include duplicates.
    """
    return summarize_variants(
        aggregate_projections(df, [fd.columns for fd in fds], _rows="count(*)"), fds
    )


def summarize_variants(variants: DataFrame, fds: Sequence[Dependency]) -> DataFrame:
    """Compute ``group_sizes`` from tagged, distinct LHS/RHS pairs and their ``_rows`` counts."""
    groupings = [fd.lhs for fd in fds]
    return aggregate_tagged(
        variants,
        groupings,
        _variants="count(*)",
        _most="max(_rows)",
        _rows="sum(_rows)",
    )


def check_fds(df: DataFrame, fds: Dependencies) -> DataFrame:
    """Check each functional dependency and return ``lhs, rhs, n_groups, violating_groups, holds``.

    Rows are grouped by LHS value. A group with more than one distinct RHS value is a violation.
    """
    fds = resolve_fds(df, fds)
    groups = group_sizes(df, fds)
    summary = sum_by_tag(
        groups, side_labels(fds), n_groups="1", violating_groups="_variants > 1"
    )
    return extend(summary, holds="violating_groups = 0")


def check_keys(df: DataFrame, column_sets: Iterable[Iterable[str]]) -> DataFrame:
    """Check whether each column set uniquely identifies the table's distinct rows.

    Returns ``key_columns, n_rows, distinct_keys, duplicate_keys, null_key_rows, is_superkey``.
    Nulls are allowed in a superkey here, but a database would reject them in a primary key.
    """
    keys = [as_columns(columns) for columns in column_sets]
    require_columns(df, merged(keys))
    summary = sum_by_tag(
        aggregate_projections(
            select_from_distinct_rows(df, merged(keys)), keys, _rows="count(*)"
        ),
        {"key_columns": [label(key) for key in keys]},
        n_rows="_rows",
        distinct_keys="1",
        duplicate_keys="_rows > 1",
        null_key_rows=expr_per_tag(f"IF({any_null(key)}, _rows, 0)" for key in keys),
    )
    return extend(summary, is_superkey="duplicate_keys = 0")


def validate(
    relation: Relation, fds: Dependencies = (), projections: Sequence[DataFrame] = ()
) -> list[Finding]:
    """Validate the key and the dependencies, and return a finding for each, in order.

    A group violates a rule if its minimum and maximum RHS hashes differ. Each rule therefore reads
    only its own columns and shuffles only its LHS values, and exact duplicates are not violations.

    ``projections`` are stored projections of the table. They contain the same violations in fewer
    rows, so each rule is checked on the narrowest one that has its columns. A key implied by the
    dependencies is checked only if a dependency it relies on fails.
    """
    fds, key = resolve_fds(relation.df, fds), Dependency(relation.key, relation.columns)
    tables = [
        *sorted(projections, key=lambda projection: len(projection.columns)),
        relation.df,
    ]

    def flag_violating_groups(tag: int, rule: Dependency) -> DataFrame:
        df = next(table for table in tables if not without(rule.columns, table.columns))
        rhs_hash = row_hash(df.schema, rule.rhs)
        flagged = aggregate(df, rule.lhs, _broken=f"min({rhs_hash}) <> max({rhs_hash})")
        return select(flagged, ["_broken"], _tag=str(tag))

    def count_violations(rules: Sequence[Dependency]) -> dict[Dependency, int]:
        if not rules:
            return {}
        tagged = union_all(
            flag_violating_groups(tag, rule) for tag, rule in enumerate(rules)
        )
        return dict(zip(rules, collect_tag_sums(tagged, len(rules), "_broken")))

    def is_key_implied(rules: Sequence[Dependency]) -> bool:
        return not without(key.rhs, closure(key.lhs, rules))

    violations = count_violations(fds if is_key_implied(fds) else [key, *fds])
    if key not in violations and not is_key_implied(
        [fd for fd in fds if not violations[fd]]
    ):
        violations |= count_violations([key])
    return [
        Finding(relation.name, "key", label(relation.key), violations.get(key, 0)),
        *(Finding(relation.name, "dependency", str(fd), violations[fd]) for fd in fds),
    ]


def verify_unique_key(relation: Relation) -> Finding:
    """Check key uniqueness. Identical rows count as duplicates, and null is treated as a value."""
    counts = aggregate(relation.df, relation.key, _rows="count(*)")
    return Finding(
        relation.name, "key", label(relation.key), counts.filter("_rows > 1").count()
    )


def primary_key_faults(relation: Relation) -> tuple[int, int]:
    """Count primary key violations: duplicate key values and rows with a null key."""
    counts = aggregate(relation.df, relation.key, _rows="count(*)")
    null_count_expr = f"coalesce(sum(IF({any_null(relation.key)}, _rows, 0)), 0)"
    return tuple(counts.selectExpr("count_if(_rows > 1)", null_count_expr).first())


def combination_counts(
    df: DataFrame, mvds: Sequence[MultivaluedDependency]
) -> DataFrame:
    """Compute distinct counts per dependency (the tag) and LHS value.

    ``_rights`` counts RHS values, ``_rests`` values of the remaining columns, and ``_rows`` rows.
    """
    remaining_cols = [mvd.rest(df.columns) for mvd in mvds]
    return distinct_counts(
        df,
        [mvd.lhs for mvd in mvds],
        _rights=[mvd.rhs for mvd in mvds],
        _rests=remaining_cols,
        _rows=[mvd.rhs + cols for mvd, cols in zip(mvds, remaining_cols)],
    )


# True for a combination_counts row with missing combinations, even if the product overflows BIGINT.
INCOMPLETE_GROUP_CONDITION = "NOT (try_multiply(_rights, _rests) <=> _rows)"


def check_mvds(df: DataFrame, mvds: Dependencies) -> DataFrame:
    """Check each multivalued dependency.

    Returns ``lhs, rhs, n_groups, violating_groups, missing_rows, holds``. A group is complete if it
    contains the Cartesian product of its RHS values and the values of its remaining columns.
    """
    mvds = resolve_mvds(df, mvds)
    summary = sum_by_tag(
        combination_counts(df, mvds),
        side_labels(mvds),
        n_groups="1",
        violating_groups=INCOMPLETE_GROUP_CONDITION,
        missing_rows="_rights * _rests - _rows",
    )
    return extend(summary, holds="violating_groups = 0")


def check_fd_per_group(
    df: DataFrame, fd: Dependency, group_cols: Iterable[str]
) -> DataFrame:
    """Check a dependency separately for each value of ``group_cols`` to find where it holds.

    Returns the grouping columns and ``n_rows, n_groups, tested_groups, violating_groups, verdict``.
    Only LHS values with multiple rows test the dependency; without any, the verdict is 'untested'.
    """
    [fd] = resolve_fds(df, [fd])
    group_cols = as_columns(group_cols)
    rows = select_from_distinct_rows(df, group_cols + fd.columns)
    summary = aggregate(
        group_sizes(rows, [Dependency(group_cols + fd.lhs, fd.rhs)]),
        group_cols,
        n_rows="sum(_rows)",
        n_groups="count(*)",
        tested_groups="count_if(_rows > 1)",
        violating_groups="count_if(_variants > 1)",
    )
    return extend(
        summary,
        verdict="CASE WHEN violating_groups > 0 THEN 'fails' "
        "WHEN tested_groups = 0 THEN 'untested' ELSE 'holds' END",
    )
