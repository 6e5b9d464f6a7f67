"""Verify that a decomposition is lossless, or report its missing and spurious rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from formwright.functions.sql import all_of, null_aware_hash, struct_of
from formwright.model import Columns, Dependency, merged, resolve_mvds
from formwright.operators.joins import (
    join_on,
    join_size,
    link_columns,
    natural_join,
    weighted_join_size,
)
from formwright.operators.relational import (
    aggregate,
    diff_relations,
    extend,
    project,
    select,
    union_all,
)
from formwright.operators.tagging import distinct_counts, select_tag
from formwright.operators.validation import (
    INCOMPLETE_GROUP_CONDITION,
    combination_counts,
)
from formwright.sources.scratch import materialize

# Values per side of one tile of a group's Cartesian product, giving about a million rows per tile.
TILE_SIDE = 1000


def check_lossless(
    df: DataFrame, components: Sequence[DataFrame | Iterable[str]]
) -> DataFrame:
    """Return one row: ``original_rows, rejoined_rows, spurious_rows, missing_rows, lossless``.

    Each component is a DataFrame or a list of columns to project from ``df``. The join size is
    computed without building the join. An original row is recovered if it has a match in every
    component, which always holds for projections. If all components are column lists, ``df`` is
    scanned only once.
    """
    distinct_dfs = [
        (
            component.distinct()
            if isinstance(component, DataFrame)
            else project(df, component)
        )
        for component in components
    ]
    _require_column_coverage(df, distinct_dfs)

    if tables := [
        table
        for table, component in zip(distinct_dfs, components)
        if isinstance(component, DataFrame)
    ]:
        counts = [
            select(join_size(distinct_dfs), _rejoined="n_rows"),
            _flag_recovered_rows(df, tables),
        ]
    else:
        counts = _count_projections(
            df, [component.columns for component in distinct_dfs]
        )
    count_cols = ("_original", "_rejoined", "_recovered")
    totals = aggregate(
        union_all(counts),
        [],
        **{name: f"coalesce(sum({name}), 0)" for name in count_cols},
    )
    return select(
        totals,
        original_rows="_original",
        rejoined_rows="_rejoined",
        spurious_rows="_rejoined - _recovered",
        missing_rows="_original - _recovered",
        lossless="_rejoined = _recovered AND _original = _recovered",
    )


def verify_lossless_join(df: DataFrame, components: Sequence[DataFrame]) -> bool:
    """Join the components and compare the result with ``df`` row by row.

    Use this as the final check of a decomposition based on validated dependencies. Otherwise the
    join may be very large, so use ``check_lossless``.
    """
    _require_column_coverage(df, components)
    return diff_relations(df, natural_join(components)).count() == 0


def spurious_rows(df: DataFrame, components: Iterable[Iterable[str]]) -> DataFrame:
    """Return the rows that are in the join of the given projections but not in ``df``."""
    projections = [project(df, columns) for columns in components]
    _require_column_coverage(df, projections)
    return select(
        join_on(natural_join(projections), df.distinct(), df.columns, "anti"),
        df.columns,
    )


def measure_split(df: DataFrame, dependency: Dependency) -> DataFrame:
    """Measure, per LHS value, the effect of moving the RHS into its own table and rejoining.

    Returns the LHS columns, ``n_right`` and ``n_rest`` (distinct counts on each side of the
    split), ``original_rows``, ``rejoined_rows`` and ``spurious_rows``.
    """
    [mvd] = resolve_mvds(df, [dependency])
    return select(
        combination_counts(df, [mvd]),
        mvd.lhs,
        n_right="_rights",
        n_rest="_rests",
        original_rows="_rows",
        rejoined_rows="_rights * _rests",
        spurious_rows="_rights * _rests - _rows",
    )


def missing_combinations(
    df: DataFrame, dependency: Dependency, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return the rows that must be added for a multi-valued dependency to hold.

    Only incomplete groups are expanded, and each generated combination is either an input row or an
    output row. Large groups are salted into a grid of tiles to spread the work across tasks.
    """
    [mvd] = resolve_mvds(df, [dependency])
    rest_cols = mvd.rest(df.columns)
    columns = [name for name in df.columns if name in mvd.columns + rest_cols]
    grid_sizes = select(
        combination_counts(df, [mvd]).filter(INCOMPLETE_GROUP_CONDITION),
        mvd.lhs,
        _across=f"ceil(_rights / {tile_side})",
        _down=f"ceil(_rests / {tile_side})",
    )
    incomplete_df = materialize(join_on(select(df, columns), grid_sizes, mvd.lhs))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(side_cols: Columns, x: str, y: str) -> DataFrame:
        salted_df = extend(
            project(incomplete_df, [*mvd.lhs, *side_cols, "_across", "_down"]),
            _x=x,
            _y=y,
        )
        tiled_df = select(
            salted_df, mvd.lhs + side_cols, _tile=struct_of([*mvd.lhs, "_x", "_y"])
        )
        return tiled_df.repartition(n_partitions, "_tile")

    rhs_df = partition_by_tile(
        mvd.rhs, x=_hash_salt_expr(mvd.rhs, "_across"), y=_explode_salts_expr("_down")
    )
    rest_df = partition_by_tile(
        rest_cols,
        x=_explode_salts_expr("_across"),
        y=_hash_salt_expr(rest_cols, "_down"),
    )
    combinations = rhs_df.join(select(rest_df, [*rest_cols, "_tile"]), "_tile")
    return select(
        join_on(combinations, project(incomplete_df, columns), columns, "anti"), columns
    )


def _count_projections(
    df: DataFrame, components: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Count the distinct rows of the join and of ``df``, materializing only counts per join key."""
    groupings = [*link_columns(components), ()]
    counts = materialize(
        distinct_counts(df, groupings, _weight=[*components, df.columns])
    )
    *weights, total = (
        select_tag(counts, tag, [*keys, "_weight"])
        for tag, keys in enumerate(groupings)
    )
    return [
        select(weighted_join_size(weights), _rejoined="n_rows"),
        select(total, _original="_weight", _recovered="_weight"),
    ]


def _flag_recovered_rows(df: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Emit ``_original`` = 1 per distinct row, with ``_recovered`` = 1 if every table matches it."""
    flagged_df = df.distinct()
    flag_cols = [f"_held_{i}" for i in range(len(tables))]
    for table, flag_col in zip(tables, flag_cols):
        flagged_df = join_on(
            flagged_df, extend(table, **{flag_col: "true"}), table.columns, "left"
        )
    return select(
        flagged_df, _original="1L", _recovered=f"IF({all_of(flag_cols)}, 1L, 0L)"
    )


def _hash_salt_expr(columns: Columns, n_buckets: str) -> str:
    return f"pmod({null_aware_hash(columns)}, {n_buckets})"


def _explode_salts_expr(n_buckets: str) -> str:
    return f"explode(sequence(0L, {n_buckets} - 1))"


def _require_column_coverage(df: DataFrame, components: Sequence[DataFrame]) -> None:
    covered = merged(component.columns for component in components)
    if set(covered) != set(df.columns):
        raise ValueError(
            f"the pieces hold {list(covered)}, but the table has {df.columns}"
        )
