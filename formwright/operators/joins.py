"""Null-safe natural joins, ordered so that no intermediate result is larger than the output.

No broadcast hints are used. Spark broadcasts a side that is below its size threshold, and
otherwise adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from formwright.functions.sql import all_of, null_aware_hash, quote, quote_all
from formwright.model import Columns, merged, shared, without
from formwright.operators.relational import (
    aggregate,
    extend,
    project,
    select,
    union_all,
)
from formwright.parallel import map_concurrently
from formwright.sources.scratch import materialize

# Up to this cardinality, bitmaps have so few words that no join order causes a row explosion.
LOW_CARDINALITY_LIMIT = 1024


def join_on(
    left: DataFrame,
    right: DataFrame,
    columns: Iterable[str],
    how: str = "inner",
    turn: int = 0,
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join, keeping one copy of the join keys.

    Consecutive joins on the same keys reuse their partitioning, which prevents Spark's skew join
    optimization. Pass each a different ``turn`` so it gets its own shuffle and skew handling.
    """
    columns = list(columns)
    if not columns:
        raise ValueError(
            f"no shared column connects {left.columns} with {right.columns}"
        )
    # Spark sorts by a prefix of the first key. Structs have no sort prefix, so prepend their hash.
    struct_keys = [
        name
        for name in columns[:1]
        if isinstance(left.schema[name].dataType, StructType)
    ]
    conditions = [
        f"xxhash64(_left.{name}) = xxhash64(_right.{name})"
        for name in quote_all(struct_keys)
    ]
    conditions += [f"_left.{name} <=> _right.{name}" for name in quote_all(columns)]
    if turn:
        first_key = quote(columns[0])
        conditions.append(
            f"nvl2(_left.{first_key}, {turn}, 0) = nvl2(_right.{first_key}, {turn}, 0)"
        )
    joined = left.alias("_left").join(
        right.alias("_right"), expr(all_of(conditions)), how
    )
    if how in ("semi", "anti"):
        return joined
    right_cols = quote_all(without(right.columns, columns))
    return joined.selectExpr("_left.*", *(f"_right.{name}" for name in right_cols))


def natural_join(pieces: Sequence[DataFrame]) -> DataFrame:
    """Join the DataFrames, given in any order, on their shared column names.

    Raises ``ValueError`` instead of cross joining if shared columns do not connect them.
    """
    join_counters: dict[frozenset[str], Iterator[int]] = defaultdict(count)

    def join_ear(parent: DataFrame, ear: DataFrame) -> DataFrame:
        join_keys = shared(parent.columns, ear.columns)
        return join_on(
            parent, ear, join_keys, turn=next(join_counters[frozenset(join_keys)])
        )

    core = _reduce_ears(pieces, join_ear)
    return select(_join_core(core), merged(df.columns for df in pieces))


def join_size(pieces: Sequence[DataFrame], from_first: bool = False) -> DataFrame:
    """Return one row with the natural join's exact size as ``n_rows``, without building the join.

    Each component passes only a count per join key value to its parent, so a join of trillions of
    rows is counted in linear time (Yannakakis, "Algorithms for acyclic database schemes", 1981). A
    cycle of three components is counted with bitmaps; longer cycles have to be joined. Set
    ``from_first`` to join a cycle sequentially from its first component when the others are known
    to add only a few values.
    """
    join_keys = link_columns([df.columns for df in pieces])
    counts = [
        aggregate(df, keys, _weight="count(*)") for df, keys in zip(pieces, join_keys)
    ]
    return weighted_join_size(counts, from_first)


def weighted_join_size(
    counts: Sequence[DataFrame], from_first: bool = False
) -> DataFrame:
    """Compute ``join_size`` from each component's row count (``_weight``) per ``link_columns`` value."""

    def multiply_weights(parent: DataFrame, ear: DataFrame) -> DataFrame:
        columns = without(parent.columns, ["_weight"])
        join_keys = shared(columns, ear.columns)
        factors = _sum_weights_by(ear, join_keys).withColumnRenamed(
            "_weight", "_factor"
        )
        return select(
            join_on(parent, factors, join_keys), columns, _weight="_weight * _factor"
        )

    core = _reduce_ears(counts, multiply_weights)
    if len(core) == 3 and not from_first:
        return _triangle_join_size(core)
    weight_cols = [f"_weight_{i}" for i in range(len(core))]
    core = [
        df.withColumnRenamed("_weight", name) for df, name in zip(core, weight_cols)
    ]
    return select(
        _join_sequentially(core), n_rows=f"coalesce(sum({' * '.join(weight_cols)}), 0)"
    )


def link_columns(pieces: Sequence[Sequence[str]]) -> list[Columns]:
    """Return each component's join keys: the columns it shares with any other component."""
    occurrences = Counter(name for component in pieces for name in component)
    return [
        tuple(name for name in component if occurrences[name] > 1)
        for component in pieces
    ]


def _sum_weights_by(counts: DataFrame, columns: Columns) -> DataFrame:
    """Sum ``_weight`` by ``columns``, skipping the shuffle if there are no other columns."""
    if not without(counts.columns, [*columns, "_weight"]):
        return counts
    return aggregate(counts, columns, _weight="sum(_weight)")


def _triangle_join_size(counts: Sequence[DataFrame]) -> DataFrame:
    """Compute the join size of three weighted components that overlap pairwise.

    The lowest-cardinality vertex is encoded as bitmaps on its two adjacent sides, one per weight.
    Each row of the opposite side is then matched against 64 of those values at a time.
    """
    join_keys = link_columns([without(df.columns, ["_weight"]) for df in counts])
    vertices = [without(join_keys[i - 1], join_keys[i]) for i in range(3)]
    cardinalities = union_all(
        select(
            counts[i - 1],
            n_values=f"approx_count_distinct({null_aware_hash(cols)})",
            at=str(i),
        )
        for i, cols in enumerate(vertices)
    )
    n_values, index = min(cardinalities.collect())
    base, first, second = (
        _sum_weights_by(counts[index - i], join_keys[index - i]) for i in range(3)
    )
    vertex = vertices[index]
    value_ids = materialize(
        extend(project(first, vertex), _number="monotonically_increasing_id()")
    )

    def build_bitmaps(side: DataFrame, prefix: str) -> DataFrame:
        with_ids = extend(join_on(side, value_ids, vertex), _word="_number DIV 64")
        bitmap_agg = {f"{prefix}_bits": "bit_or(shiftleft(1L, int(_number % 64)))"}
        bitmaps = aggregate(
            with_ids, [*without(side.columns, vertex), "_word"], **bitmap_agg
        )
        return bitmaps.withColumnRenamed("_weight", f"{prefix}_weight")

    sides = [base, build_bitmaps(first, "_first"), build_bitmaps(second, "_second")]
    if n_values <= LOW_CARDINALITY_LIMIT:
        joined = _join_sequentially(sides)
    else:
        joined = _join_triangle(
            *map_concurrently(base.sparkSession, materialize, sides)
        )
    match_count = "_weight * _first_weight * _second_weight * bit_count(_first_bits & _second_bits)"
    return select(joined, n_rows=f"coalesce(sum({match_count}), 0)")


def _join_shared(left: DataFrame, right: DataFrame) -> DataFrame:
    return join_on(left, right, shared(left.columns, right.columns))


def _reduce_ears(
    pieces: Sequence[DataFrame], merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> list[DataFrame]:
    """Apply GYO reduction, merging each ear into its parent.

    An ear is a component whose join keys are all contained in one other component, its parent.
    Returns a single component, or the components that form cycles.
    """
    if not pieces:
        raise ValueError("a join needs at least one piece")
    for i, ear in enumerate(pieces):
        others = [*pieces[:i], *pieces[i + 1 :]]
        join_keys = set(shared(ear.columns, merged(other.columns for other in others)))
        for parent_index, candidate in enumerate(others):
            if join_keys.issubset(candidate.columns):
                others[parent_index] = merge(candidate, ear)
                return _reduce_ears(others, merge)
    return list(pieces)


def _join_core(pieces: Sequence[DataFrame]) -> DataFrame:
    return _join_triangle(*pieces) if len(pieces) == 3 else _join_sequentially(pieces)


def _join_sequentially(pieces: Sequence[DataFrame]) -> DataFrame:
    joined, *remaining = pieces
    while remaining:
        overlaps = [len(shared(joined.columns, df.columns)) for df in remaining]
        joined = _join_shared(joined, remaining.pop(overlaps.index(max(overlaps))))
    return joined


def _join_triangle(base: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """Join three components that overlap pairwise.

    Any fixed join order produces all pairs of a hot key's matches before the third component
    filters them. Instead, each base row is joined to the component where it has fewer matches and
    checked against the other (Chiba and Nishizeki, "Arboricity and subgraph listing algorithms",
    1985).
    """

    def add_match_count(
        df: DataFrame, component: DataFrame, count_col: str
    ) -> DataFrame:
        join_keys = shared(base.columns, component.columns)
        return join_on(
            df, aggregate(component, join_keys, **{count_col: "count(*)"}), join_keys
        )

    def join_via(
        expand_df: DataFrame, filter_df: DataFrame, condition: str
    ) -> DataFrame:
        # Consecutive joins must use different keys so that Spark can split skewed partitions.
        with_counts = add_match_count(
            add_match_count(base, expand_df, "_near"), filter_df, "_far"
        )
        return _join_shared(
            _join_shared(
                select(with_counts.filter(condition), base.columns), expand_df
            ),
            filter_df,
        )

    via_first = join_via(first, second, "_near <= _far")
    return via_first.unionByName(join_via(second, first, "_near < _far"))
