"""Report the spurious row count of each two- or three-way decomposition of a narrow table.

Each split of the columns into three non-empty blocks gives three components, the unions of two
blocks. Any two of these components, or all three, form a candidate. That covers every binary
decomposition and every cyclic three-way decomposition with no column common to all components.
Three to six columns give 4, 24, 100 and 360 candidates, each with a row in the report. To normalize
a table of any width without computing every candidate's join size, use ``fifth_form.SplitSearch``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame

from formwright.functions.sql import quote
from formwright.model import Columns, JoinDependency, format_jd, merged, shared, without
from formwright.operators.codes import encode_columns
from formwright.operators.joins import LOW_CARDINALITY_LIMIT, join_on, natural_join
from formwright.operators.relational import (
    aggregate,
    extend,
    select,
    summary_table,
    union_all,
)
from formwright.operators.tagging import (
    TAG,
    aggregate_projections,
    constant_per_tag,
    count_projected,
    expr_per_tag,
    retag,
    collect_tag_sums,
)
from formwright.parallel import run_concurrently
from formwright.sources.scratch import materialize, observe_metrics

# In a two-component candidate, the first block is the join key shared by both components.
Blocks = tuple[Columns, Columns, Columns]


def find_join_dependencies(df: DataFrame) -> DataFrame:
    """Evaluate every candidate join dependency.

    Returns ``components, n_components, spurious_rows, holds, implied_by_keys``. A candidate is
    implied by keys, and therefore harmless, if two of its components share a superkey.
    """
    report = []
    if len(df.columns) >= 3:
        projections = _Projections(df)
        binary_splits = projections.hinged_divisions()
        cycles = projections.divisions()
        pair_sizes = projections.pair_sizes(binary_splits)
        cycle_sizes = projections.cycle_sizes(cycles)
        candidates = [
            (projections.pieces(blocks)[:2], blocks[:1]) for blocks in binary_splits
        ]
        candidates += [(projections.pieces(blocks), blocks) for blocks in cycles]
        for (components, join_keys), size in zip(candidates, pair_sizes + cycle_sizes):
            spurious = size - projections.n_rows
            implied = projections.has_key(join_keys)
            report.append(
                (
                    format_jd(components),
                    len(components),
                    spurious,
                    spurious == 0,
                    implied,
                )
            )
    return summary_table(
        df.sparkSession,
        report,
        "components string, n_components int, spurious_rows bigint, holds boolean, "
        "implied_by_keys boolean",
    )


class _Projections:
    """All projections of a table, materialized once and used to compute candidate join sizes.

    Only the widest are computed from the source rows. Each narrower one is a join key by which the
    wider ones are grouped and counted. Each width is materialized as a separate table.
    """

    def __init__(self, df: DataFrame):
        self._columns = tuple(df.columns)
        widths = range(1, len(self._columns) + 1)
        self._sets = [
            columns for n in widths for columns in combinations(self._columns, n)
        ]
        self._by_width: dict[int, DataFrame] = {}
        self._sizes: dict[frozenset[str], int] = {}
        self._pair_sizes: dict[frozenset[Columns], int] = {}

        widest = [columns for columns in self._sets if len(columns) in widths[-2:]]
        self._store(
            widths[-2],
            aggregate_projections(materialize(encode_columns(df)), widest),
            widest,
            {},
        )
        for width in reversed(widths[:-2]):
            self._count_hinges(width)
        self.n_rows = self.size(self._columns)

    def size(self, columns: Iterable[str]) -> int:
        return self._sizes[frozenset(columns)]

    def hinged_divisions(self) -> list[Blocks]:
        """Return each split three times, once per block as the join key, shortest keys first."""
        splits = []
        for join_key in (
            subset for subset in self._sets if len(subset) <= len(self._columns) - 2
        ):
            first, *rest = without(self._columns, join_key)
            for selected in (
                subset for n in range(len(rest)) for subset in combinations(rest, n)
            ):
                splits.append((join_key, (first, *selected), without(rest, selected)))
        return splits

    def divisions(self) -> list[Blocks]:
        return [
            blocks
            for blocks in self.hinged_divisions()
            if self._columns[0] in blocks[0]
        ]

    def pieces(self, blocks: Blocks) -> JoinDependency:
        """Return the three components, starting with the two that contain the first block."""
        return tuple(
            shared(self._columns, left + right)
            for left, right in combinations(blocks, 2)
        )

    def has_key(self, blocks: Iterable[Columns]) -> bool:
        return any(self.size(block) == self.n_rows for block in blocks)

    def pair_sizes(self, splits: Sequence[Blocks]) -> list[int]:
        """Return, for each split, the join size of the two components that share its join key."""
        return [
            self._pair_sizes[frozenset(self.pieces(blocks)[:2])] for blocks in splits
        ]

    def cycle_sizes(self, splits: Sequence[Blocks]) -> list[int]:
        """Return, for each split, the join size of all three components.

        If two of them already join losslessly, the third filters out no rows and the join is skipped.
        """

        def has_lossless_pair(blocks: Blocks) -> bool:
            pairs = map(frozenset, combinations(self.pieces(blocks), 2))
            return any(self._pair_sizes[pair] == self.n_rows for pair in pairs)

        unresolved = [blocks for blocks in splits if not has_lossless_pair(blocks)]
        sizes = dict(zip(unresolved, self._join_cycles(unresolved)))
        return [sizes.get(blocks, self.n_rows) for blocks in splits]

    def _count_hinges(self, width: int) -> None:
        """Compute the projections of one width and, from counts alone, the size of each join on them.

        All counts for a join key value share a row. Keys of equal width have equally many counts.
        """
        splits_by_key: dict[Columns, list[Blocks]] = {}
        for blocks in self.hinged_divisions():
            if len(blocks[0]) == width:
                splits_by_key.setdefault(blocks[0], []).append(blocks)
        count_specs, products = {}, {}
        for i, splits in enumerate(zip(*splits_by_key.values())):
            _, count_specs[f"_ones_{i}"], count_specs[f"_others_{i}"] = zip(*splits)
            products |= dict.fromkeys(splits, f"_ones_{i} * _others_{i}")
        wider_df = self._rows(range(width + 1, len(self._columns)))
        counts_df = count_projected(
            wider_df, self._sets, list(splits_by_key), **count_specs
        )
        self._store(width, counts_df, list(splits_by_key), products)

    def _store(
        self,
        width: int,
        tagged_df: DataFrame,
        column_sets: Sequence[Columns],
        products: Mapping[Blocks, str],
    ) -> None:
        """Materialize the projections of one width from rows tagged by ``column_sets``.

        The same pass counts each column set's rows and sums each split's product over its join key.
        """
        metric_exprs = {
            f"rows_{tag}": f"count_if({TAG} = {tag})" for tag in range(len(column_sets))
        }
        for i, (blocks, product) in enumerate(products.items()):
            metric_exprs[f"joined_{i}"] = (
                f"sum(IF({TAG} = {column_sets.index(blocks[0])}, {product}, 0))"
            )
        observed_df, get_metrics = observe_metrics(tagged_df, metric_exprs)
        filtered_df = observed_df.filter(
            constant_per_tag([len(columns) == width for columns in column_sets])
        )
        tag_expr = constant_per_tag(
            [self._sets.index(columns) for columns in column_sets]
        )
        self._by_width[width] = materialize(
            select(filtered_df, self._columns, _tag=tag_expr)
        )

        metrics = get_metrics()
        for tag, columns in enumerate(column_sets):
            self._sizes[frozenset(columns)] = metrics.get(f"rows_{tag}") or 0
        for i, blocks in enumerate(products):
            self._pair_sizes[frozenset(self.pieces(blocks)[:2])] = (
                metrics.get(f"joined_{i}") or 0
            )

    def _rows(self, widths: Iterable[int]) -> DataFrame:
        """Return the projections of the given widths, tagged by their index in ``_sets``."""
        return union_all(self._by_width[width] for width in sorted(set(widths)))

    def _join_cycles(self, splits: Sequence[Blocks]) -> list[int]:
        """Compute the three-way join size of every split in a single batched join.

        The lowest-cardinality block is encoded as bitmaps, so 64 values are matched at a time.
        """
        if not splits:
            return []
        smallest, lefts, rights = zip(
            *(sorted(blocks, key=self.size) for blocks in splits)
        )
        bitmap_cols = _slot_columns("_few", smallest)
        left_cols = _slot_columns("_one", lefts)
        right_cols = _slot_columns("_other", rights)
        sorted_df = (
            self._piece(_few=smallest)
            .repartitionByRange(*bitmap_cols)
            .sortWithinPartitions(*bitmap_cols)
        )
        value_ids = materialize(
            extend(sorted_df, _number="monotonically_increasing_id()")
        )
        left_bitmaps, right_bitmaps = run_concurrently(
            value_ids.sparkSession,
            partial(
                _build_bitmaps,
                self._piece(_one=lefts, _few=smallest),
                left_cols,
                value_ids,
                "_ones",
            ),
            partial(
                _build_bitmaps,
                self._piece(_other=rights, _few=smallest),
                right_cols,
                value_ids,
                "_others",
            ),
        )
        pairs = self._piece(_one=lefts, _other=rights)
        if max(map(self.size, smallest)) <= LOW_CARDINALITY_LIMIT:
            joined = join_on(pairs, left_bitmaps, [*left_cols[1:], TAG])
            joined = join_on(joined, right_bitmaps, [*right_cols[1:], TAG, "_word"])
        else:
            joined = natural_join([materialize(pairs), left_bitmaps, right_bitmaps])
        return collect_tag_sums(joined, len(splits), "bit_count(_ones & _others)")

    def _piece(self, **blocks: Sequence[Columns]) -> DataFrame:
        """Return the named blocks' distinct values in their ``_slot_columns``, tagged by split."""
        target_sets = [merged(split_blocks) for split_blocks in zip(*blocks.values())]
        slot_exprs = {
            slot: expr_per_tag(
                quote(cols[i]) if i < len(cols) else "0L" for cols in column_sets
            )
            for name, column_sets in blocks.items()
            for i, slot in enumerate(_slot_columns(name, column_sets)[1:])
        }
        return select(
            retag(self._rows(map(len, target_sets)), self._sets, target_sets),
            [TAG],
            **slot_exprs,
        )


def _slot_columns(block: str, column_sets: Sequence[Columns]) -> Columns:
    """Return a block's generic column names: the tag, then one per column of the widest set."""
    return (TAG, *(f"{block}_{i}" for i in range(max(map(len, column_sets)))))


def _build_bitmaps(
    piece: DataFrame, block: Columns, numbers: DataFrame, name: str
) -> DataFrame:
    """Build bitmaps of the ``_few`` value IDs that occur with each ``block`` value, 64 bits per row."""
    with_ids = join_on(piece, numbers, shared(numbers.columns, piece.columns))
    bitmap_agg = {name: "bit_or(shiftleft(1L, int(_number % 64)))"}
    bitmaps = aggregate(
        extend(with_ids, _word="_number DIV 64"), [*block, "_word"], **bitmap_agg
    )
    return materialize(bitmaps)
