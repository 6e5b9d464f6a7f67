"""Repair dependency violations by updating values or quarantining rows.

Each strategy first aggregates the table down to the affected groups, which are usually few, and
joins only those back to the rows. New column names get an extra underscore if already in use.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from formwright.functions.sql import (
    all_of,
    null_aware_hash,
    case_when,
    literal,
    quote,
    quote_all,
)
from formwright.model import (
    Columns,
    Dependencies,
    Dependency,
    as_columns,
    resolve_fds,
    label,
    merged,
    split_by_rhs_column,
    require_columns,
    shared,
    unused_name,
)
from formwright.operators.conflicts import count_variants, assign_fd_groups
from formwright.operators.joins import join_on
from formwright.operators.relational import (
    aggregate,
    extend,
    project,
    replace_columns,
    select,
    union_all,
)
from formwright.operators.tagging import TAG, expr_per_tag
from formwright.sources.scratch import materialize, materialize_with_metrics

KEY_REASON = "key"


def repair_by_vote(df: DataFrame, fds: Dependencies) -> DataFrame:
    """Set each RHS column to the most frequent non-null value among its group's distinct rows.

    Ties go to the smallest value. Rows with a null in the LHS are left unchanged. All frequencies
    are computed before any repair is applied. Returns the deduplicated, repaired rows.
    """
    rules = split_by_rhs_column(resolve_fds(df, fds))
    if not rules:
        return df.distinct()
    groups = aggregate(
        _variants(df.distinct(), rules),
        [TAG, "_group"],
        _winner="min_by(_variant, struct(-_rows, _variant)) FILTER (WHERE _known)",
        _variants="count(*)",
    )
    repairs = materialize(groups.filter("_variants > 1"))
    return _apply_repairs(df, rules, repairs, only_nulls=False).distinct()


def fill_forced_nulls(df: DataFrame, fds: Dependencies) -> DataFrame:
    """Fill nulls in groups with exactly one distinct non-null value, repeating until convergence.

    Each iteration runs on the output of the previous one. Filling a null can move its row into a
    new group, so the next iteration re-evaluates the dependencies that use a filled column.
    Returns the deduplicated rows.
    """
    rules = split_by_rhs_column(resolve_fds(df, fds))
    pending = rules
    while pending:
        groups = aggregate(
            _variants(df, pending),
            [TAG, "_group"],
            _winner="max(_variant) FILTER (WHERE _known)",
            _forced="count(*) = 2 AND count_if(_known) = 1",
        )
        repairs, metrics = materialize_with_metrics(
            groups.filter("_forced"), tags=f"collect_set({TAG})"
        )
        active_rules = [pending[tag] for tag in metrics.get("tags") or []]
        if not active_rules:
            break
        df = _apply_repairs(df, pending, repairs, only_nulls=True)
        pending = [
            rule
            for rule in rules
            if any(
                other != rule and shared(other.rhs, rule.columns)
                for other in active_rules
            )
        ]
        if pending:
            df = materialize(df)
    return df.distinct()


def flag_conflicting_rows(
    df: DataFrame, key: Iterable[str], fds: Dependencies
) -> DataFrame:
    """Return the distinct rows with a quarantine ``reason``, which is null for valid rows.

    A row passes a dependency if it has its group's most frequent RHS value; on a tie, the whole
    group fails. The reason is the LHS of the first dependency the row fails, or 'key' if other
    remaining rows share its key. Rows without a reason satisfy the key and all dependencies.
    """
    fds, key = resolve_fds(df, fds), as_columns(key)
    require_columns(df, key)
    rows, cases = df.distinct(), []
    if fds:
        top_variants = materialize(_most_frequent_variants(rows, fds))
    for tag, fd in enumerate(fds):
        expected_rhs = select(
            top_variants.filter(f"{TAG} = {tag}"),
            **_lhs_expressions(fd.lhs),
            **{f"_tied_{tag}": "_tied", f"_winner_{tag}": "_winner"},
        )
        rows = join_on(rows, expected_rhs, fd.lhs, "left")
        match_expr = all_of(
            f"{name} <=> _winner_{tag}.{name}" for name in quote_all(fd.rhs)
        )
        conflict_expr = f"_tied_{tag} IS NOT NULL AND (_tied_{tag} OR NOT {match_expr})"
        cases.append((conflict_expr, literal(label(fd.lhs))))
    flagged = materialize(
        select(rows, df.columns, _reason=f"CAST({case_when(cases)} AS STRING)")
    )

    key_counts = aggregate(flagged.filter("_reason IS NULL"), key, _claims="count(*)")
    joined = join_on(flagged, key_counts.filter("_claims > 1"), key, "left")
    reason_expr = f"coalesce(_reason, IF(_claims > 1, {literal(KEY_REASON)}, NULL))"
    return select(
        joined, df.columns, **{unused_name("reason", df.columns): reason_expr}
    )


def mark_consistent_subset(
    df: DataFrame, key: Iterable[str], fds: Dependencies
) -> DataFrame:
    """Return the distinct rows with a ``kept`` flag marking a maximal conflict-free subset.

    Each iteration selects one variant per conflicting group. Rows selected in all their groups are
    kept, rows that conflict with them are dropped, and the rest carry over. The first iteration
    selects the most frequent variant to retain more rows. Later ones select a row by hash, which
    converges in O(log n) iterations (Luby, "A simple parallel algorithm for the maximal
    independent set problem", 1986). Pairs of conflicting rows are never enumerated.
    """
    rows = materialize(extend(df.distinct(), _row="monotonically_increasing_id()"))
    rules = resolve_fds(rows, [*fds, (as_columns(key), "_row")])
    pending = assign_fd_groups(
        extend(rows, _hash=null_aware_hash(df.columns)), rules, ["_row", "_hash"]
    )
    dropped: list[DataFrame] = []
    while (
        preferred := _select_preferred_variants(pending, step=len(dropped))
    ) is not None:
        votes = extend(
            join_on(pending, preferred, ["_group"]), _wins="_variant = _backed"
        )
        votes_by_row = aggregate(
            votes,
            ["_row", "_hash"],
            _kept="bool_and(_wins)",
            _votes="collect_list(struct(_group, _variant, _wins))",  # One entry per dependency.
        )
        votes = materialize(votes_by_row).selectExpr(
            "_row", "_hash", "_kept", "inline(_votes)"
        )
        resolved_groups = project(votes.filter("_kept"), ["_group"])
        rejected = join_on(
            votes.filter("NOT _wins"), resolved_groups, ["_group"], "semi"
        )
        dropped.append(materialize(project(rejected, ["_row"])))
        remaining = votes.filter("NOT _kept").drop("_kept", "_wins")
        pending = join_on(remaining, dropped[-1], ["_row"], "anti")

    kept_col = unused_name("kept", df.columns)
    if not dropped:
        return select(rows, df.columns, **{kept_col: "true"})
    flagged = join_on(
        rows, extend(union_all(dropped), _dropped="true"), ["_row"], "left"
    )
    return select(flagged, df.columns, **{kept_col: "_dropped IS NULL"})


def _select_preferred_variants(pending: DataFrame, step: int) -> DataFrame | None:
    """Select this iteration's variant for each conflicting group; ``None`` if none conflict."""
    priority = f"min(xxhash64(_hash, {step}))"
    variants = aggregate(
        pending, ["_group", "_variant"], _rows="count(*)", _draw=priority
    )
    order_by = "_draw, _variant" if step else "-_rows, _draw, _variant"
    groups = aggregate(
        variants,
        ["_group"],
        _backed=f"min_by(_variant, struct({order_by}))",
        _variants="count(*)",
    )
    preferred, metrics = materialize_with_metrics(
        groups.filter("_variants > 1"), groups="count(*)"
    )
    return preferred if metrics.get("groups") else None


def _variants(df: DataFrame, rules: Sequence[Dependency]) -> DataFrame:
    """Count rows per group and RHS value, flagging non-nulls. Each rule has one RHS column."""
    not_null = expr_per_tag(
        f"_variant.{quote(rule.rhs[0])} IS NOT NULL" for rule in rules
    )
    return extend(count_variants(df, rules, null_groups=False), _known=not_null)


def _most_frequent_variants(df: DataFrame, fds: Sequence[Dependency]) -> DataFrame:
    """Return each conflicting group's most frequent variant and whether it is tied."""
    groups = aggregate(
        count_variants(df, fds),
        [TAG, "_group"],
        _winner="min_by(_variant, struct(-_rows, _variant))",
        _rival="max_by(_variant, struct(_rows, _variant))",
        _variants="count(*)",
    )
    conflicting = groups.filter("_variants > 1")
    return select(conflicting, [TAG, "_group", "_winner"], _tied="_winner <> _rival")


def _lhs_expressions(lhs: Columns) -> dict[str, str]:
    return {name: f"_group.{quote(name)}" for name in lhs}


def _apply_repairs(
    df: DataFrame, rules: Sequence[Dependency], repairs: DataFrame, only_nulls: bool
) -> DataFrame:
    """Update each group's rows with its ``_winner`` value, using one join per distinct LHS.

    If several rules provide a value for the same cell, the first one declared takes precedence.
    """
    joined = df
    for lhs in dict.fromkeys(rule.lhs for rule in rules):
        tags = [tag for tag, rule in enumerate(rules) if rule.lhs == lhs]
        lhs_repairs = repairs.filter(f"array_contains({literal(tags)}, {TAG})")
        aggs = {
            f"_offer_{tag}": f"max(_winner.{quote(rules[tag].rhs[0])})" for tag in tags
        }
        lookup = aggregate(
            select(lhs_repairs, ["_winner"], **_lhs_expressions(lhs)), lhs, **aggs
        )
        joined = join_on(joined, lookup, lhs, "left")

    replacements = {}
    for name in merged(rule.rhs for rule in rules):
        repair_cols = [
            f"_offer_{tag}" for tag, rule in enumerate(rules) if name in rule.rhs
        ]
        candidates = (
            [quote(name), *repair_cols] if only_nulls else [*repair_cols, quote(name)]
        )
        replacements[name] = f"coalesce({', '.join(candidates)})"
    return select(replace_columns(joined, replacements), df.columns)
