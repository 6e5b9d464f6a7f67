"""Cheap single-scan estimates from fixed-size sketches, used to plan exact computations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations_with_replacement, permutations
from math import ceil

from pyspark.sql import DataFrame

from formwright.functions.sql import array, null_aware_hash, literal, quote, quote_all
from formwright.model import Columns, as_columns, merged, require_columns
from formwright.operators.profiling import text_columns
from formwright.operators.relational import aggregate, extend, select
from formwright.operators.tagging import TAG, constant_per_tag, expr_per_tag, tag_rows
from formwright.parallel import spread

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

# Estimates that differ by less than this factor count as equal.
NEAR_EQUALITY_RATIO = 1.04

# A frequent-items sketch of this size has a count error of at most 0.04% of the rows.
TRACKED_VALUES = 10_000

# Roughly the square root of the task count of a very large scan, to balance the two merge levels.
TASKS_PER_MERGE = 512


class SizeEstimates:
    """Cached cardinality estimates per column set, initialized for full rows and each column."""

    def __init__(self, rows: DataFrame):
        self.n_rows = 0
        self._rows = rows
        self._known: dict[frozenset[str], int] = {}
        self.prepare([rows.columns, *([name] for name in rows.columns)])

    def __getitem__(self, columns: Iterable[str]) -> int:
        return self._known[frozenset(columns)]

    def prepare(self, column_sets: Iterable[Iterable[str]]) -> None:
        """Estimate the cardinality of any uncached column sets in a single scan."""
        if uncached := list(set(map(frozenset, column_sets)) - self._known.keys()):
            self.n_rows, sizes = _sketch_sizes(
                self._rows, list(map(sorted, uncached))
            ).first()
            self._known.update(zip(uncached, sizes))


def estimate_projection_sizes(
    df: DataFrame, tables: Mapping[str, Columns]
) -> DataFrame:
    """Return ``table_name``, exact ``input_rows`` and ``estimated_rows`` for each planned table."""
    require_columns(df, merged(tables.values()))
    return select(
        _explode_tags(_sketch_sizes(df, list(tables.values())), len(tables)),
        table_name=constant_per_tag(list(tables)),
        input_rows="_rows",
        estimated_rows=f"_sizes[{TAG}]",
    )


def estimate_pair_strengths(df: DataFrame) -> DataFrame:
    """Return ``lhs, rhs, lhs_values, pair_values, strength`` for each ordered pair of columns.

    ``lhs -> rhs`` holds if adding ``rhs`` does not increase the distinct count, so its estimated
    strength is near 1. Both directions of a pair share a sketch.
    """
    column_sets = [
        as_columns(pair) for pair in combinations_with_replacement(df.columns, 2)
    ]
    indices = {frozenset(columns): index for index, columns in enumerate(column_sets)}
    pairs = list(permutations(df.columns, 2))
    report = select(
        _explode_tags(_sketch_sizes(df, column_sets), len(pairs)),
        lhs=constant_per_tag([lhs for lhs, _ in pairs]),
        rhs=constant_per_tag([rhs for _, rhs in pairs]),
        lhs_values=f"_sizes[{constant_per_tag([indices[frozenset(pair[:1])] for pair in pairs])}]",
        pair_values=f"_sizes[{constant_per_tag([indices[frozenset(pair)] for pair in pairs])}]",
    )
    return extend(report, strength="least(try_divide(lhs_values, pair_values), 1D)")


def estimate_heavy_hitters(
    df: DataFrame, columns: Iterable[str], share: float = 0.01
) -> DataFrame:
    """Find the non-null values that occur in at least ``share`` of the rows, counting duplicates.

    Returns ``column_name, value, estimated_rows``. The threshold is 75% of ``share`` to allow for
    sketch error: every value at or above ``share`` is reported, and none below half of it.
    """
    columns = as_columns(columns)
    require_columns(df, columns)
    if not 0 < share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {share}")
    k = ceil(2 / share)
    max_tracked = max(TRACKED_VALUES, 50 * k)
    sketch_exprs = (
        f"approx_top_k_accumulate({quote(name)}, {max_tracked})" for name in columns
    )
    merge_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_tracked}), {k})"
    )
    top_k = _merge_in_two_levels(df, sketch_exprs, merge_expr)
    values = top_k.selectExpr(
        f"{constant_per_tag(columns)} AS column_name", "*", "inline(_merged)"
    )
    heavy_hitters = values.filter(
        f"item IS NOT NULL AND count >= {literal(0.75 * share)} * _rows"
    )
    return select(heavy_hitters, ["column_name"], value="item", estimated_rows="count")


def width_percentiles(
    df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return ``column_name, percentile, n_values, width`` for each text column and percentile.

    The widths are exact, since a histogram of string lengths is as compact as a sketch would be.
    """
    text_cols = text_columns(df)
    length_expr = expr_per_tag(f"length({quote(name)})" for name in text_cols)
    lengths = select(
        tag_rows(df, len(text_cols)), [TAG], _length=f"CAST({length_expr} AS INT)"
    )
    all_tags = df.sparkSession.range(len(text_cols), numPartitions=1)
    lengths = lengths.union(select(all_tags, _tag="CAST(id AS INT)", _length="NULL"))
    histogram = extend(
        aggregate(lengths, [TAG, "_length"], _values="count(_length)"),
        _up_to=f"sum(_values) OVER (PARTITION BY {TAG} ORDER BY _length)",
        _total=f"sum(_values) OVER (PARTITION BY {TAG})",
    )
    widths = aggregate(
        extend(histogram, percentile=f"explode({literal(percentiles)})"),
        [TAG, "percentile"],
        n_values="max(_total)",
        width="min(_length) FILTER (WHERE _up_to * 100 >= _total * percentile)",
    )
    report = extend(widths, column_name=constant_per_tag(text_cols))
    return select(report, ["column_name", "percentile", "n_values", "width"])


def sample_groups(
    df: DataFrame, determinant: Iterable[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of the determinant's values and return all their distinct rows.

    Row-level sampling would split groups and hide their conflicts. Sampling by a hash of the value
    is deterministic and selects the same groups in every table that has the determinant.
    """
    determinant = as_columns(determinant)
    require_columns(df, determinant)
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be between 0 and 1, not {fraction}")
    hash_expr = f"shiftrightunsigned({null_aware_hash(determinant, seed)}, 11)"
    return df.filter(f"{hash_expr} < {int(fraction * 2**53)}").distinct()


def _sketch_sizes(df: DataFrame, column_sets: Sequence[Columns]) -> DataFrame:
    """Return one row with the row count (``_rows``) and estimated cardinalities (``_sizes``).

    Each value is hashed once, regardless of how many column sets include its column.
    """
    hashed = select(
        df, **{name: null_aware_hash([name]) for name in merged(column_sets)}
    )
    if len(column_sets) > len(df.columns):
        hashed = spread(hashed)
    sketch_exprs = (
        f"hll_sketch_agg(xxhash64({', '.join(quote_all(columns))}), {SKETCH_BITS})"
        for columns in column_sets
    )
    sizes = _merge_in_two_levels(
        hashed, sketch_exprs, "hll_sketch_estimate(hll_union_agg(_sketch))"
    )
    sizes_by_tag = f"sort_array(collect_list(struct({TAG}, _merged)))._merged"
    return select(
        sizes,
        _rows="coalesce(max(_rows), 0)",
        _sizes=f"IF(count(*) > 0, {sizes_by_tag}, array_repeat(0L, {len(column_sets)}))",
    )


def _merge_in_two_levels(
    df: DataFrame, sketch_exprs: Iterable[str], merge_expr: str
) -> DataFrame:
    """Build sketches and merge them with a two-level tree aggregation.

    Returns one tagged row per sketch, with the input row count (``_rows``) and the result of
    ``merge_expr`` over ``_sketch`` (``_merged``). A global aggregate would send every partial
    sketch to a single task. Instead, adjacent partitions are merged first, and the final merge is
    distributed by sketch.
    """
    bucketed = extend(df, _team=f"spark_partition_id() DIV {TASKS_PER_MERGE}")
    partials = aggregate(
        bucketed, ["_team"], _rows="count(*)", _sketches=array(sketch_exprs)
    )
    unpivoted = partials.selectExpr(
        "_rows", f"posexplode(_sketches) AS ({TAG}, _sketch)"
    )
    return aggregate(unpivoted, [TAG], _rows="sum(_rows)", _merged=merge_expr)


def _explode_tags(summary: DataFrame, n_tags: int) -> DataFrame:
    return extend(summary, _tag=f"explode({literal(range(n_tags))})")
