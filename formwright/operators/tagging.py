"""Aggregate over many column sets of a table in a single scan.

Each row is replicated once per column set, with the set's index in ``_tag``. A single aggregation
over the replicated rows then replaces one aggregation per set. Rows are partially aggregated before
the shuffle, so a heavily skewed value costs no more than any other.

In a tagged result, a column is null in rows whose column set does not include it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from formwright.functions.sql import case_when, literal, named_struct, quote
from formwright.model import Columns, merged
from formwright.operators.relational import aggregate, extend, select
from formwright.parallel import spread

TAG = "_tag"

# With at least this many tags, even a small table is worth repartitioning across all cores.
_MANY_TAGS = 20


def expr_per_tag(expressions: Iterable[str]) -> str:
    """Build SQL that evaluates the expression indexed by each row's tag."""
    return _build_tag_case(enumerate(expressions))


def constant_per_tag(values: Sequence[object]) -> str:
    """Build SQL that looks up the Python value indexed by each row's tag."""
    return f"{literal(values)}[{TAG}]" if values else "CAST(NULL AS STRING)"


def struct_per_tag(column_sets: Sequence[Columns]) -> str:
    """Build SQL for a struct of the row's tag and its columns, with one schema for all tags.

    The struct is deliberately nullable. A null-safe join on a nullable key reshuffles both sides,
    which adaptive query execution needs in order to split a skewed partition.
    """
    fields = {
        name: _build_tag_case(
            (tag, quote(name)) for tag, cols in enumerate(column_sets) if name in cols
        )
        for name in merged(column_sets)
    }
    return f"IF({TAG} < {len(column_sets)}, {named_struct({TAG: TAG} | fields)}, NULL)"


def tag_rows(df: DataFrame, n_tags: int) -> DataFrame:
    """Replicate each row once per tag."""
    rows = spread(df) if n_tags >= _MANY_TAGS else df
    return extend(rows, _tag=f"explode(CAST({literal(range(n_tags))} AS ARRAY<INT>))")


def retag(
    tagged: DataFrame, column_sets: Sequence[Columns], target_sets: Sequence[Columns]
) -> DataFrame:
    """Remap tags from ``column_sets`` to ``target_sets``, emitting each row once per match."""
    positions = defaultdict(list)
    for position, columns in enumerate(target_sets):
        positions[frozenset(columns)].append(position)
    new_tags = literal(positions[frozenset(columns)] for columns in column_sets)
    return select(
        tagged,
        [name for name in tagged.columns if name != TAG],
        _tag=f"explode(CAST({new_tags} AS ARRAY<ARRAY<INT>>)[{TAG}])",
    )


def select_tag(tagged: DataFrame, tag: int, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` from the rows with the given tag."""
    return select(tagged.filter(f"{TAG} = {tag}"), columns)


def aggregate_tagged(
    tagged: DataFrame, column_sets: Sequence[Columns], /, **measures: str
) -> DataFrame:
    """Group by each tag and its column set, and compute the named SQL aggregates.

    Columns of the same type share slots during grouping and shuffling, so a row is only as wide
    as the widest set, regardless of the total number of columns across the sets.
    """
    sources: dict[str, dict[int, str]] = defaultdict(dict)
    targets: dict[str, dict[int, str]] = defaultdict(dict)
    types = [field.dataType for field in tagged.schema]
    for tag, columns in enumerate(column_sets):
        slot_counts: Counter[int] = Counter()
        for name in columns:
            type_index = types.index(tagged.schema[name].dataType)
            slot_counts[type_index] += 1
            slot = f"_slot_{type_index}_{slot_counts[type_index]}"
            sources[slot][tag], targets[name][tag] = quote(name), slot

    packed = extend(
        tagged,
        **{slot: _build_tag_case(exprs.items()) for slot, exprs in sources.items()},
    )
    keys = [TAG, *sources]
    groups = (
        aggregate(packed, keys, **measures)
        if measures
        else select(packed, keys).distinct()
    )
    unpacked = {name: _build_tag_case(exprs.items()) for name, exprs in targets.items()}
    return select(groups, [TAG], **unpacked, **{name: quote(name) for name in measures})


def aggregate_projections(
    df: DataFrame, column_sets: Sequence[Columns], /, **measures: str
) -> DataFrame:
    """Return each projection's distinct rows, tagged, with aggregates over their source rows."""
    return aggregate_tagged(tag_rows(df, len(column_sets)), column_sets, **measures)


def distinct_counts(
    df: DataFrame, groupings: Sequence[Columns], /, **count_columns: Sequence[Columns]
) -> DataFrame:
    """Compute exact distinct counts for each grouping (the tag) and group.

    Each keyword names an output column and lists the columns to count, one set per grouping.
    A projection shared by several counts is deduplicated only once.
    """
    column_sets = list(dict.fromkeys(_required_projections(groupings, count_columns)))
    projections = aggregate_projections(df, column_sets)
    return count_projected(projections, column_sets, groupings, **count_columns)


def count_projected(
    projections: DataFrame,
    column_sets: Sequence[Columns],
    groupings: Sequence[Columns],
    /,
    **count_columns: Sequence[Columns],
) -> DataFrame:
    """Compute ``distinct_counts`` from existing projections tagged by ``column_sets``."""
    retagged = retag(
        projections, column_sets, _required_projections(groupings, count_columns)
    )
    n_tags = len(groupings)
    tagged = select(
        retagged,
        merged(groupings),
        _tag=f"{TAG} % {n_tags}",
        _count=f"{TAG} DIV {n_tags}",
    )
    counts = {
        name: f"count_if(_count = {position})"
        for position, name in enumerate(count_columns)
    }
    return aggregate_tagged(tagged, groupings, **counts)


def sum_by_tag(
    tagged: DataFrame, labels: Mapping[str, Sequence[object]], /, **expressions: str
) -> DataFrame:
    """Return one row per tag with its labels and the sum of each expression (true counts as 1).

    Sums are zero for tags with no rows.
    """
    n_tags = len(next(iter(labels.values())))
    tags = tagged.sparkSession.range(n_tags, numPartitions=1)
    zeros = select(tags, _tag="CAST(id AS INT)", **dict.fromkeys(expressions, "0L"))
    cast_exprs = {name: f"CAST({expr} AS BIGINT)" for name, expr in expressions.items()}
    sums = aggregate(
        select(tagged, [TAG], **cast_exprs).union(zeros),
        [TAG],
        **{name: f"sum({name})" for name in expressions},
    )
    label_exprs = {name: constant_per_tag(values) for name, values in labels.items()}
    return select(sums, **label_exprs, **{name: name for name in expressions})


def collect_tag_sums(tagged: DataFrame, n_tags: int, expression: str) -> list[int]:
    """Run ``sum_by_tag`` for one expression and collect the sums in tag order."""
    sums = sum_by_tag(tagged, {"position": range(n_tags)}, total=expression)
    return [row.total for row in sorted(sums.collect())]


def _build_tag_case(branches: Iterable[tuple[int, str]]) -> str:
    """Build a SQL CASE on the tag, defaulting to null. Identical expressions share a branch."""
    tags_by_expr = defaultdict(list)
    for tag, expression in branches:
        tags_by_expr[expression].append(str(tag))
    return case_when(
        (f"{TAG} IN ({', '.join(tags)})", expr) for expr, tags in tags_by_expr.items()
    )


def _required_projections(
    groupings: Sequence[Columns], count_columns: Mapping[str, Sequence[Columns]]
) -> list[Columns]:
    return [
        tuple(sorted({*group, *columns}))
        for column_sets in count_columns.values()
        for group, columns in zip(groupings, column_sets, strict=True)
    ]
