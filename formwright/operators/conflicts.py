"""Show where rows contradict functional dependencies, and how the contradictions hang together.

A group is the rows that share a dependency's left value, and its variants are their distinct right
sides. Groups are summarized by aggregation and joined back, never gathered in one task, because a
single one may hold much of the table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from formwright.functions.sql import (
    any_null,
    array,
    as_text,
    named_struct,
    quote,
    struct_of,
)
from formwright.functions.text import clean_text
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
)
from formwright.operators.components import connected_components
from formwright.operators.joins import join_on
from formwright.operators.profiling import text_columns
from formwright.operators.relational import (
    aggregate,
    extend,
    project,
    select,
    union_all,
)
from formwright.operators.tagging import (
    TAG,
    aggregate_tagged,
    constant_per_tag,
    expr_per_tag,
    struct_per_tag,
    tag_rows,
    sum_by_tag,
)
from formwright.sources.scratch import materialize


def assign_fd_groups(
    df: DataFrame, fds: Sequence[Dependency], keep: Iterable[str] = ()
) -> DataFrame:
    """Every row once per dependency: ``_tag``, ``keep``, its ``_group`` and its ``_variant``."""
    return select(tag_rows(df, len(fds)), [TAG, *keep], **fd_side_expressions(fds))


def count_variants(
    df: DataFrame, fds: Sequence[Dependency], null_groups: bool = True
) -> DataFrame:
    """The distinct ``memberships``, each with its ``_rows`` and the dependency's own columns.

    Without ``null_groups``, a left value that contains a null belongs to no group.
    """
    tagged = tag_rows(df, len(fds))
    if not null_groups:
        tagged = tagged.filter(f"NOT {expr_per_tag(any_null(fd.lhs) for fd in fds)}")
    variants = aggregate_tagged(tagged, [fd.columns for fd in fds], _rows="count(*)")
    return extend(variants, **fd_side_expressions(fds))


def fd_side_expressions(fds: Sequence[Dependency]) -> dict[str, str]:
    """SQL for the ``_group`` and the ``_variant`` of a row that is tagged by dependency."""
    return {
        "_group": struct_per_tag([fd.lhs for fd in fds]),
        "_variant": struct_per_tag([fd.rhs for fd in fds]),
    }


def fd_violations(df: DataFrame, fds: Dependencies) -> DataFrame:
    """One row per variant of every group that has several.

    Returns ``lhs``, the dependencies' columns (null unless the row's dependency has them),
    ``n_rows``, the distinct rows with this variant, and the group's ``n_variants``.
    """
    fds = resolve_fds(df, fds)
    variants = count_variants(df.distinct(), fds)
    # Counting by _rows keeps both sides of the join identical, so that their shuffle is shared.
    disputed = aggregate(variants, ["_group"], _variants="count_if(_rows > 0)")
    columns = shared(df.columns, merged(fd.columns for fd in fds))
    return select(
        join_on(variants, disputed.filter("_variants > 1"), ["_group"]),
        lhs=constant_per_tag([label(fd.lhs) for fd in fds]),
        **{name: quote(name) for name in columns},
        n_rows="_rows",
        n_variants="_variants",
    )


def conflicts_after_cleaning(df: DataFrame, fds: Dependencies) -> DataFrame:
    """Per right column, how many of its conflicts are only padding, braces or missing values.

    Returns ``column_name`` and the groups with several values as stored (``raw_conflicts``), after
    cleaning (``cleaned_conflicts``), and after also ignoring nulls (``real_conflicts``).
    """
    rules = split_by_rhs_column(resolve_fds(df, fds))
    if not rules:
        raise ValueError("there is no dependent column to examine")
    by_left: dict[Columns, dict[int, str]] = defaultdict(dict)
    for tag, rule in enumerate(rules):
        by_left[rule.lhs][tag] = rule.rhs[0]
    return sum_by_tag(
        union_all(
            _classify_conflicts(df, lhs, rights) for lhs, rights in by_left.items()
        ),
        {"column_name": [rule.rhs[0] for rule in rules]},
        raw_conflicts="_spellings OR _gaps",
        cleaned_conflicts="_values OR _gaps",
        real_conflicts="_values",
    )


def _classify_conflicts(
    df: DataFrame, lhs: Columns, rights: Mapping[int, str]
) -> DataFrame:
    """Per group and right column (the tag): several ``_spellings``, cleaned ``_values``, ``_gaps``.

    A group has several values if its least and greatest differ, so one row per group is enough for
    all its columns, however many variants they have.
    """
    verdicts = {}
    for tag, name in rights.items():
        raw = as_text(df.schema[name])
        clean = clean_text(raw) if name in text_columns(df) else raw
        kinds = {
            TAG: str(tag),
            "_spellings": f"NOT (min({raw}) <=> max({raw}))",
            "_values": f"NOT (min({clean}) <=> max({clean}))",
            "_gaps": f"count({raw}) NOT IN (0, count(*))",
        }
        verdicts[f"_verdict_{tag}"] = named_struct(kinds)
    groups = aggregate(df, lhs, **verdicts)
    return groups.selectExpr(f"inline({array(verdicts)})")


def conflict_clusters(
    df: DataFrame, entity: Iterable[str], fds: Dependencies
) -> DataFrame:
    """Cluster the entities that disputed groups tie together, through chains of any length.

    Returns one row per value of ``entity`` with a row in a disputed group: its columns, the
    cluster's smallest entity as ``cluster_<column>``, and ``cluster_size``. Left values with a null
    tie nothing. The graph links groups, not pairs of entities, so it is linear in the rows.
    """
    fds, entity = resolve_fds(df, fds), as_columns(entity)
    require_columns(df, entity)
    members = assign_fd_groups(
        extend(df, _entity=struct_of(entity)), fds, keep=["_entity"]
    )
    variants = count_variants(df, fds, null_groups=False)
    disputed = aggregate(variants, ["_group"], _variants="count(*)").filter(
        "_variants > 1"
    )
    disputed = materialize(
        select(disputed, ["_group"], dst="monotonically_increasing_id()")
    )

    ties = materialize(
        project(join_on(members, disputed, ["_group"]), ["_entity", "dst"])
    )
    anchors = aggregate(ties, ["_entity"], src="min(dst)")
    components = connected_components(
        project(join_on(ties, anchors, ["_entity"]), ["src", "dst"])
    )

    placed = join_on(anchors.withColumnRenamed("src", "node"), components, ["node"])
    clusters = aggregate(placed, ["component"], _first="min(_entity)", _size="count(*)")
    return select(
        join_on(placed, clusters, ["component"]),
        **{name: f"_entity.{quote(name)}" for name in entity},
        **{f"cluster_{name}": f"_first.{quote(name)}" for name in entity},
        cluster_size="_size",
    )
