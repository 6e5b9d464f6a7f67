"""Find the lossless decompositions that 5NF requires, for any number of columns and components.

A decomposition (split) is *required* unless two of its components share a superkey. Adding columns
to a component never makes a decomposition lossy, so it is enough to test the maximal required
decompositions, which follow from the table's keys. A table without a key has just one, in which
each component omits a different column. Binary decompositions are tried first, because they can be
validated from counts without a join.

A lossless decomposition stays lossless when the rows are filtered by the values of a column.
Testing one such sample (trial) per column conclusively rejects most candidates, and the rest are
validated on the full table. Only the integer-encoded distinct rows and the samples are persisted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import compress, count
from math import prod

from pyspark.sql import DataFrame

from formwright.functions.sql import null_aware_hash, literal
from formwright.model import (
    Columns,
    JoinDependency,
    MultivaluedDependency,
    label,
    shared,
    without,
)
from formwright.operators.codes import encode_columns
from formwright.operators.discovery import (
    ColumnSet,
    find_agree_sets,
    minimal_hitting_sets,
)
from formwright.operators.estimates import sample_groups
from formwright.operators.joins import LOW_CARDINALITY_LIMIT, join_size
from formwright.operators.relational import extend, project, select, union_all
from formwright.operators.tagging import collect_tag_sums
from formwright.operators.validation import (
    INCOMPLETE_GROUP_CONDITION,
    combination_counts,
)
from formwright.parallel import map_concurrently
from formwright.sources.scratch import materialize, observe_metrics, short_lived_tables

TRIAL_ROWS = 2_000
# A fixed-size sample would reject fewer candidates as the table grows.
MIN_TRIAL_SHARE = 0.01
MAX_JOINS = 2_000

_TRIAL = "_trial"

Components = frozenset[ColumnSet]


class SearchBudgetExceeded(RuntimeError):
    """Raised when the search exhausts its join budget before determining if the table is in 5NF."""


class SplitSearch:
    """Search for the required decompositions of ``df`` and its projections.

    With a declared single-column ``key``, only binary decompositions can remove redundancy, so no
    others are tried (Darwen, Date and Fagin, "A normal form for preventing redundant tuples in
    relational databases", 2012). Exceeding ``max_joins`` raises ``SearchBudgetExceeded``.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Columns = (),
        trial_rows: int = TRIAL_ROWS,
        max_joins: int = MAX_JOINS,
    ):
        self._columns = tuple(df.columns)
        self._key = ColumnSet(key)
        cardinality_exprs = {
            name: f"approx_count_distinct({null_aware_hash([name])})"
            for name in df.columns
        }
        with short_lived_tables(df.sparkSession):
            # A single-column key leaves few candidates to validate, so encoding is not worthwhile.
            source_df = df if len(key) == 1 else encode_columns(df)
            rows = extend(source_df.distinct(), _row="monotonically_increasing_id()")
            rows, get_metrics = observe_metrics(
                rows, {"_row": "count(*)"} | cardinality_exprs
            )
            self._rows = materialize(rows, lasting=True)
            self._variety = get_metrics()
        self._agreements = find_agree_sets(self._rows, self._columns)
        share = max(trial_rows / max(self._variety.get("_row", 0), 1), MIN_TRIAL_SHARE)
        self._trials = self._draw_trials(share) if share <= 0.1 else None
        self._joins_left = count(max_joins, -1)

    def needed_split(self, columns: Columns | None = None) -> JoinDependency | None:
        """Return a required decomposition of the table or a projection, or ``None`` if in 5NF.

        Binary decompositions are preferred.
        """
        columns = tuple(columns or self._columns)
        column_set = ColumnSet(columns)
        non_keys = _maximal_sets(
            s & column_set for s in self._agreements if not column_set <= s
        )
        if len(columns) < 3 or not any(non_keys):
            return None
        if mvd := self._split_in_two(columns, non_keys):
            return self._ordered(
                [ColumnSet(mvd.columns), column_set - ColumnSet(mvd.rhs)]
            )

        keys = minimal_hitting_sets(column_set - non_key for non_key in non_keys)
        if len(self._key) == 1 and self._key in keys:
            return None
        for components in _narrow_components(
            Components(column_set - {name} for name in column_set), keys, set()
        ):
            if len(components) > 2 and self._is_split(columns, components):
                return self._ordered(components)
        return None

    def final_pieces(self) -> JoinDependency:
        """Return a 5NF decomposition with no redundant components, or the whole table if in 5NF."""
        final, seen, level = set(), set(), [self._columns]
        while level:
            splits = map_concurrently(self._rows.sparkSession, self.needed_split, level)
            final |= {
                ColumnSet(component)
                for component, split in zip(level, splits)
                if not split
            }
            seen.update(level)
            level = sorted(
                {component for split in splits for component in split or ()} - seen
            )

        def is_redundant(component: Columns, on_trial: bool = False) -> bool:
            others = final - {ColumnSet(component)}
            is_subsumed = any(other.issuperset(component) for other in others)
            return is_subsumed or self._is_split(
                self._columns, _maximal_sets(others), on_trial
            )

        # A component that is not redundant now cannot become redundant after others are removed.
        components = sorted(self._ordered(final), key=len)[::-1]
        maybe_redundant = map_concurrently(
            self._rows.sparkSession, partial(is_redundant, on_trial=True), components
        )
        for component in compress(components, maybe_redundant):
            if is_redundant(component):
                final.remove(ColumnSet(component))
        return self._ordered(final)

    def _split_in_two(
        self, columns: Columns, non_keys: Components
    ) -> MultivaluedDependency | None:
        """Find a multivalued dependency (MVD) that gives a required binary decomposition.

        One component is a non-key, and the other can be extended to omit just one of its columns.
        Starting there, shared columns are moved to either side as long as the MVD still holds.
        """
        candidates = [
            MultivaluedDependency(without(component, [name]), name)
            for component in self._ordered(non_keys)
            for name in component
        ]
        best_mvd = None
        while mvd := self._first_holding(columns, [c for c in candidates if c.lhs]):
            best_mvd, candidates = mvd, [
                MultivaluedDependency(without(mvd.lhs, [name]), mvd.rhs + moved)
                for name in mvd.lhs
                for moved in ((), (name,))
            ]
        return best_mvd

    def _first_holding(
        self, columns: Columns, mvds: Sequence[MultivaluedDependency]
    ) -> MultivaluedDependency | None:
        """Return the valid MVD with the shortest LHS, if any, breaking ties by column order."""

        def filter_valid(
            rows: DataFrame, candidates: list, group_cols: Columns = ()
        ) -> list:
            grouped_mvds = [
                MultivaluedDependency(group_cols + c.lhs, c.rhs) for c in candidates
            ]
            groups = combination_counts(
                select(rows, group_cols + columns), grouped_mvds
            )
            violation_counts = collect_tag_sums(
                groups, len(candidates), INCOMPLETE_GROUP_CONDITION
            )
            return [
                c for c, n_groups in zip(candidates, violation_counts) if not n_groups
            ]

        def is_functional(mvd: MultivaluedDependency) -> bool:
            agree_sets = [s for s in self._agreements if s.issuperset(mvd.lhs)]
            closure = ColumnSet(columns).intersection(*agree_sets)
            return closure.issuperset(mvd.rhs) or closure.issuperset(mvd.rest(columns))

        mvds = sorted(mvds, key=lambda mvd: (len(mvd.lhs), self._places(mvd.lhs)))
        if mvds and not is_functional(mvds[0]):
            if self._trials is None:
                mvds = filter_valid(self._rows, mvds)
            else:
                mvds = filter_valid(self._trials_of(columns), mvds, (_TRIAL,))
                mvds = (
                    mvd
                    for mvd in mvds
                    if is_functional(mvd) or filter_valid(self._rows, [mvd])
                )
        return next(iter(mvds), None)

    def _is_split(
        self, columns: Columns, components: Components, on_trial: bool = False
    ) -> bool:
        """Check that the components are a connected, lossless decomposition of ``columns``.

        With ``on_trial``, only the samples are checked, if the table is large enough to have any.
        """
        if _connected_columns(components) != ColumnSet(columns):
            return False
        if next(self._joins_left) <= 0:
            raise SearchBudgetExceeded(
                f"too many splits of {label(columns)} are left to test"
            )

        # Start the join with the highest-cardinality columns, so only the others cause fan-out.
        def get_cardinalities(component: Columns) -> list[int]:
            return sorted((self._variety[name] for name in component), reverse=True)

        join_order = sorted(
            self._ordered(components), key=get_cardinalities, reverse=True
        )
        has_low_fanout = (
            prod(get_cardinalities(without(columns, join_order[0])))
            <= LOW_CARDINALITY_LIMIT
        )

        def is_lossless(rows: DataFrame, group_cols: Columns = ()) -> bool:
            projections = [
                project(rows, component + group_cols) for component in join_order
            ]
            expected_size = select(
                project(rows, columns + group_cols), n_rows="count(*)"
            )
            sizes = (
                join_size(projections, from_first=has_low_fanout)
                .union(expected_size)
                .collect()
            )
            return sizes[0] == sizes[1]

        if self._trials is None:
            return is_lossless(self._rows)
        return is_lossless(self._trials_of(columns), (_TRIAL,)) and (
            on_trial or is_lossless(self._rows)
        )

    def _draw_trials(self, share: float) -> DataFrame:
        """Sample all rows for a ``share`` of each column's values; ``_trial`` is its index."""
        samples = (
            extend(sample_groups(self._rows, name, share), **{_TRIAL: f"{index}L"})
            for index, name in enumerate(self._columns)
        )
        return materialize(union_all(samples))

    def _trials_of(self, columns: Columns) -> DataFrame:
        """Return the samples drawn on ``columns``; others are not valid for this projection."""
        return self._trials.filter(
            f"array_contains({literal(self._places(columns))}, {_TRIAL})"
        )

    def _places(self, columns: Columns) -> list[int]:
        return [self._columns.index(name) for name in columns]

    def _ordered(self, components: Iterable[ColumnSet]) -> JoinDependency:
        return tuple(
            sorted((shared(self._columns, c) for c in components), key=self._places)
        )


def _maximal_sets(column_sets: Iterable[ColumnSet]) -> Components:
    column_sets = set(column_sets)
    return Components(
        s for s in column_sets if not any(s < other for other in column_sets)
    )


def _narrow_components(
    components: Components, keys: Sequence[ColumnSet], seen: set
) -> Iterator[Components]:
    """Yield each way to narrow ``components`` until no two share a key.

    One component retains the full key, and the others each drop one of its columns.
    """
    if components in seen:
        return
    seen.add(components)
    for key in keys:
        if (
            len(superkeys := sorted((c for c in components if key <= c), key=sorted))
            > 1
        ):
            reduced = {component - {name} for component in superkeys for name in key}
            for retained in superkeys:
                narrowed = _maximal_sets(
                    components.difference(superkeys) | reduced | {retained}
                )
                yield from _narrow_components(narrowed, keys, seen)
            return
    yield components


def _connected_columns(components: Components) -> ColumnSet:
    """Return the columns reachable from an arbitrary component through shared columns."""
    reachable = next(iter(components), ColumnSet())
    for _ in components:
        reachable = reachable.union(*(c for c in components if c & reachable))
    return reachable
