"""Discover the candidate keys and functional dependencies (FDs) of a table from its data.

Testing all 2^n column sets is infeasible at scale. Instead, the search uses agree sets: the columns
on which two rows match. An agree set invalidates every FD from its columns to any other column.
Each pass validates only the minimal candidates that no known agree set invalidates, and collects
new agree sets from those that fail, until all candidates hold. The results are exact (Papenbrock
and Naumann, "A hybrid approach to functional dependency discovery", 2016). Only column sets are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame

from formwright.functions.sql import array, quote, struct_of
from formwright.model import (
    Columns,
    Dependencies,
    Dependency,
    resolve_fds,
    label,
    require_comparable,
    shared,
)
from formwright.operators.joins import join_on
from formwright.operators.relational import aggregate, extend, select, summary_table
from formwright.operators.rule_counts import RuleCounter, Score, unique_hashes
from formwright.operators.tagging import (
    TAG,
    aggregate_projections,
    aggregate_tagged,
    retag,
    tag_rows,
    sum_by_tag,
)
from formwright.operators.validation import side_labels, summarize_variants
from formwright.sources.scratch import materialize, materialize_with_metrics

ColumnSet = frozenset[str]

# Maximum agree sets collected per failed candidate. Later passes find any others that are needed.
_COUNTEREXAMPLES_PER_PASS = 256


def find_minimal_fds(df: DataFrame) -> DataFrame:
    """Return all minimal FDs that hold exactly, as ``lhs`` (sorted names), ``rhs``, ``lhs_size``.

    A constant column is determined by the empty set.
    """
    require_comparable(df)
    columns = tuple(df.columns)
    distinct_df = materialize(
        extend(df.distinct(), _row="monotonically_increasing_id()")
    )
    fds = _candidate_fds(find_agree_sets(distinct_df, columns), ColumnSet(columns))
    records = [
        (label(sorted(lhs)), name, len(lhs)) for lhs, rhs in fds.items() for name in rhs
    ]
    return summary_table(
        df.sparkSession, sorted(records), "lhs string, rhs string, lhs_size int"
    )


def find_agree_sets(df: DataFrame, columns: Columns) -> set[ColumnSet]:
    """Return enough agree sets to invalidate every FD that does not hold.

    ``df`` must be deduplicated and materialized, with a unique ``_row`` ID.
    """
    return _refine_agree_sets(
        df, columns, partial(_candidate_fds, columns=ColumnSet(columns))
    )


def find_candidate_keys(df: DataFrame) -> DataFrame:
    """Find all minimal non-empty column sets that uniquely identify the distinct rows.

    Returns ``key_columns`` (sorted names), ``n_columns`` and ``has_nulls``.
    """
    require_comparable(df)
    columns = ColumnSet(df.columns)

    def generate_candidates(agreements: set[ColumnSet]) -> dict[ColumnSet, ColumnSet]:
        diff_sets = [columns, *(columns - agree_set for agree_set in agreements)]
        return dict.fromkeys(minimal_hitting_sets(diff_sets), columns)

    distinct_df, null_counts = materialize_with_metrics(
        extend(df.distinct(), _row="monotonically_increasing_id()"),
        **{name: f"count_if({quote(name)} IS NULL)" for name in df.columns},
    )
    records = [
        (label(sorted(key)), len(key), any(null_counts.get(name) for name in key))
        for key in generate_candidates(
            _refine_agree_sets(distinct_df, tuple(df.columns), generate_candidates)
        )
    ]
    schema = "key_columns string, n_columns int, has_nulls boolean"
    return summary_table(df.sparkSession, sorted(records), schema)


def find_approximate_fds(df: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Find all minimal FDs that hold after removing up to a ``tolerance`` share of distinct rows.

    Returns ``lhs`` (sorted names), ``rhs, lhs_size, rows_to_remove, n_groups`` and ``tested_rows``,
    the number of rows with a non-unique LHS value. A single row pair cannot invalidate an
    approximate FD, but a failed LHS prunes all its subsets. Each pass therefore scores the minimal
    untested LHS candidates, and the maximal ones that contain no known valid LHS.
    """
    require_comparable(df)
    columns = ColumnSet(df.columns)
    max_error = Fraction(str(tolerance))
    counter = RuleCounter(unique_hashes(materialize(df.distinct())))
    scores_by_rhs: dict[str, dict[ColumnSet, Score | None]] = {
        name: {} for name in df.columns
    }

    def get_minimal_lhs_sets(name: str) -> Sequence[ColumnSet]:
        failed = [lhs for lhs, score in scores_by_rhs[name].items() if score is None]
        return minimal_hitting_sets(columns - lhs - {name} for lhs in failed)

    def get_untested_lhs_sets(name: str) -> set[ColumnSet]:
        minimal = set(get_minimal_lhs_sets(name)) - scores_by_rhs[name].keys()
        valid = set(get_minimal_lhs_sets(name)) - minimal
        maximal = {
            columns - excluded - {name} for excluded in minimal_hitting_sets(valid)
        }
        supersets = {lhs for lhs in maximal if any(subset < lhs for subset in minimal)}
        return minimal | (supersets - scores_by_rhs[name].keys())

    with counter.keeping_sorts():
        while candidates := [
            Dependency(shared(df.columns, lhs), name)
            for name in df.columns
            for lhs in get_untested_lhs_sets(name)
        ]:
            scores = counter.scores(
                candidates, max_removed=int(max_error * counter.n_rows)
            )
            for fd in candidates:
                scores_by_rhs[fd.rhs[0]][ColumnSet(fd.lhs)] = scores.get(fd)

    records = [
        (label(sorted(lhs)), name, len(lhs), *scores_by_rhs[name][lhs][3:])
        for name in df.columns
        for lhs in get_minimal_lhs_sets(name)
    ]
    count_fields = "rows_to_remove bigint, n_groups bigint, tested_rows bigint"
    return summary_table(
        df.sparkSession,
        records,
        f"lhs string, rhs string, lhs_size int, {count_fields}",
    )


def score_column_pairs(df: DataFrame) -> DataFrame:
    """Score how closely ``lhs -> rhs`` holds for each ordered pair of columns.

    Returns ``lhs, rhs, n_rows, n_groups, rows_to_remove, confidence``. ``rows_to_remove`` is the
    minimum number of distinct rows to remove for the FD to hold. Both directions of a pair reuse
    the same counts of value combinations.
    """
    return score_fds(df.distinct(), permutations(df.columns, 2))


def score_fds(df: DataFrame, fds: Dependencies) -> DataFrame:
    """Compute the ``score_column_pairs`` metrics for the given FDs, counting duplicate rows."""
    fds = resolve_fds(df, fds)
    summary = sum_by_tag(
        _compute_group_sizes(df, fds),
        side_labels(fds),
        n_rows="_rows",
        n_groups="1",
        rows_to_remove="_rows - _most",
    )
    return extend(
        summary, confidence="1 - coalesce(try_divide(rows_to_remove, n_rows), 0D)"
    )


def _compute_group_sizes(df: DataFrame, fds: Sequence[Dependency]) -> DataFrame:
    """Compute LHS group sizes, sharing value counts between FDs on the same columns."""
    column_sets = list(dict.fromkeys(shared(df.columns, fd.columns) for fd in fds))
    counts = aggregate_projections(df, column_sets, _rows="count(*)")
    return summarize_variants(
        retag(counts, column_sets, [fd.columns for fd in fds]), fds
    )


def _candidate_fds(
    agreements: set[ColumnSet], columns: ColumnSet
) -> dict[ColumnSet, ColumnSet]:
    candidates: dict[ColumnSet, ColumnSet] = {}
    for name in columns:
        diff_sets = [
            columns - agree_set - {name}
            for agree_set in agreements
            if name not in agree_set
        ]
        for lhs in minimal_hitting_sets(diff_sets):
            candidates[lhs] = candidates.get(lhs, ColumnSet()) | {name}
    return candidates


def _refine_agree_sets(
    df: DataFrame,
    columns: Columns,
    generate_candidates: Callable[[set[ColumnSet]], dict[ColumnSet, ColumnSet]],
) -> set[ColumnSet]:
    """Collect agree sets from failed candidates until all remaining candidates are validated."""
    agreements: set[ColumnSet] = set()
    valid: dict[ColumnSet, ColumnSet] = {}
    while True:
        candidates = generate_candidates(agreements)
        untested = {
            lhs: rhs
            for lhs, rhs in candidates.items()
            if not rhs <= valid.get(lhs, lhs)
        }
        if not untested:
            return agreements
        counterexamples = _find_counterexamples(df, columns, untested)
        for lhs, rhs in untested.items():
            if lhs in counterexamples:
                agreements |= counterexamples[lhs]
            else:
                valid[lhs] = valid.get(lhs, lhs) | rhs


def _find_counterexamples(
    df: DataFrame, columns: Columns, candidates: Mapping[ColumnSet, ColumnSet]
) -> dict[ColumnSet, set[ColumnSet]]:
    """Map the LHS of each failed candidate to agree sets of row pairs that violate it."""
    lhs_columns = [shared(columns, lhs) for lhs in candidates]
    projections = [shared(columns, lhs | rhs) for lhs, rhs in candidates.items()]
    variants = tag_rows(df, len(candidates))
    if any(projection != columns for projection in projections):
        variants = aggregate_tagged(variants, projections, _row="min(_row)")
    groups = aggregate_tagged(
        variants, lhs_columns, _one="min(_row)", _other="max(_row)"
    )

    pairs = select(groups.filter("_one < _other"), [TAG, "_one", "_other"])
    row_struct = struct_of(columns)
    for side in ("_one", "_other"):
        pairs = join_on(
            pairs, select(df, **{side: "_row", f"{side}_cells": row_struct}), [side]
        )
    match_expr = array(
        f"_one_cells.{name} <=> _other_cells.{name}" for name in map(quote, columns)
    )
    patterns = select(pairs, [TAG], _agreed=match_expr).distinct()
    largest_per_bucket = aggregate(
        extend(patterns, _lot=f"pmod(xxhash64(_agreed), {_COUNTEREXAMPLES_PER_PASS})"),
        [TAG, "_lot"],
        _agreed="max_by(_agreed, size(array_remove(_agreed, false)))",
    )
    lhs_by_tag, counterexamples = list(candidates), {}
    for tag, _, flags in largest_per_bucket.collect():
        agree_set = ColumnSet(name for name, flag in zip(columns, flags) if flag)
        counterexamples.setdefault(lhs_by_tag[tag], set()).add(agree_set)
    return counterexamples


def minimal_hitting_sets(sets: Iterable[ColumnSet]) -> Sequence[ColumnSet]:
    """Return the minimal column sets that intersect every set in ``sets``."""
    hitting_sets = [ColumnSet()]
    for target in sorted(set(sets), key=lambda names: (len(names), sorted(names))):
        valid = [s for s in hitting_sets if s & target]
        extended = [
            s | {name}
            for s in hitting_sets
            if not s & target
            for name in sorted(target)
        ]
        hitting_sets = valid + [
            new for new in extended if not any(s <= new for s in valid)
        ]
    return hitting_sets
