"""Data model for user-declared table constraints and the relations produced by normalization."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

Columns = tuple[str, ...]
JoinDependency = tuple[Columns, ...]


def as_columns(names: str | Iterable[str]) -> Columns:
    """Convert one or more column names to a deduplicated tuple, preserving order."""
    return (names,) if isinstance(names, str) else tuple(dict.fromkeys(names))


def without(columns: Iterable[str], excluded: Iterable[str]) -> Columns:
    """Return the ``columns`` that are not in ``excluded``, preserving order."""
    excluded = set(excluded)
    return tuple(name for name in columns if name not in excluded)


def shared(columns: Iterable[str], other_columns: Iterable[str]) -> Columns:
    """Return the ``columns`` that are also in ``other_columns``, preserving order."""
    other_columns = set(other_columns)
    return tuple(name for name in columns if name in other_columns)


def merged(column_sets: Iterable[Iterable[str]]) -> Columns:
    """Return the union of the column sets, in order of first appearance."""
    return as_columns(name for columns in column_sets for name in columns)


def unused_name(candidate: str, columns: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it matches no existing column, ignoring case."""
    existing_names = {name.lower() for name in columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def label(columns: Iterable[str]) -> str:
    """Format a column list for reports."""
    return ",".join(columns)


class NormalForm(Enum):
    """The normal forms in ascending order; each one implies all lower ones."""

    FIRST = 1
    SECOND = 2
    THIRD = 3
    BOYCE_CODD = 3.5
    FOURTH = 4
    FIFTH = 5

    @property
    def label(self) -> str:
        return "BCNF" if self is NormalForm.BOYCE_CODD else f"{self.value}NF"

    @classmethod
    def of(cls, target: NormalForm | float | str) -> NormalForm:
        """Parse an enum member, a number such as ``3.5`` or a label such as ``"BCNF"``."""
        for form in cls:
            if target in (form, form.value) or str(target).upper() in (
                form.label,
                str(form.value),
            ):
                return form
        raise ValueError(
            f"unknown normal form {target!r}; choose 1, 2, 3, 3.5 (BCNF), 4 or 5"
        )

    def and_lower(self) -> list[NormalForm]:
        """Return the normal forms from 1NF up to and including this one."""
        return [form for form in NormalForm if form.value <= self.value]


@dataclass(frozen=True)
class Dependency:
    """A functional dependency ``lhs -> rhs``: rows that match on ``lhs`` also match on ``rhs``.

    A column listed on both sides is dropped from ``rhs``.
    """

    lhs: Columns
    rhs: Columns

    def __post_init__(self) -> None:
        object.__setattr__(self, "lhs", as_columns(self.lhs))
        object.__setattr__(self, "rhs", without(as_columns(self.rhs), self.lhs))

    def __iter__(self) -> Iterator[Columns]:
        return iter((self.lhs, self.rhs))

    def __str__(self) -> str:
        return f"{label(self.lhs)} -> {label(self.rhs)}"

    @property
    def columns(self) -> Columns:
        return self.lhs + self.rhs


@dataclass(frozen=True)
class MultivaluedDependency(Dependency):
    """``lhs ->> rhs``: for each ``lhs`` value, ``rhs`` is independent of the remaining columns.

    ``among`` restricts the dependency to a projection of the table, such as its key columns.
    """

    among: Columns = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        projection = (
            merged([as_columns(self.among), self.columns]) if self.among else ()
        )
        object.__setattr__(self, "among", projection)

    def __str__(self) -> str:
        return f"{label(self.lhs)} ->> {label(self.rhs)}"

    def rest(self, table_columns: Iterable[str]) -> Columns:
        """Return the columns that ``rhs`` is declared to be independent of."""
        return without(self.among or table_columns, self.columns)


Dependencies = Iterable[Dependency | tuple[Sequence[str], Sequence[str]]]


def as_fds(fds: Dependencies) -> tuple[Dependency, ...]:
    """Build functional dependencies from ``Dependency`` objects or ``(lhs, rhs)`` pairs."""
    return tuple(Dependency(*fd) for fd in fds)


def as_mvds(mvds: Dependencies) -> tuple[MultivaluedDependency, ...]:
    """Build multivalued dependencies from dependency objects or ``(lhs, rhs)`` pairs."""
    return tuple(
        mvd if isinstance(mvd, MultivaluedDependency) else MultivaluedDependency(*mvd)
        for mvd in mvds
    )


def as_jd(components: Iterable[Iterable[str]]) -> JoinDependency:
    """Build a join dependency from the column lists of its components."""
    return tuple(as_columns(component) for component in components)


def format_jd(components: JoinDependency) -> str:
    """Format a join dependency for reports, independent of component and column order."""
    return "|".join(sorted(label(sorted(component)) for component in components))


def split_by_rhs_column(fds: Iterable[Dependency]) -> list[Dependency]:
    """Split each dependency into one dependency per right-hand side column."""
    return [Dependency(fd.lhs, name) for fd in fds for name in fd.rhs]


@dataclass(frozen=True)
class Declarations:
    """User-declared constraints and options for one table. The data is not assumed to satisfy them.

    ``jds`` and ``lists`` are inferred from the data when ``None``; ``()`` means there are none.
    ``separator`` is the delimiter for list values, and ``verbatim`` lists string columns whose
    braces and padding must be preserved, such as JSON.
    """

    key: Columns
    fds: tuple[Dependency, ...] = ()
    mvds: tuple[MultivaluedDependency, ...] = ()
    jds: tuple[JoinDependency, ...] | None = None
    lists: Columns | None = None
    separator: str = ","
    verbatim: Columns = ()

    def __post_init__(self) -> None:
        fields = {
            "key": as_columns(self.key),
            "fds": as_fds(self.fds),
            "mvds": as_mvds(self.mvds),
            "jds": None if self.jds is None else tuple(map(as_jd, self.jds)),
            "lists": None if self.lists is None else as_columns(self.lists),
            "verbatim": as_columns(self.verbatim),
        }
        for name, value in fields.items():
            object.__setattr__(self, name, value)
        if not self.key:
            raise ValueError("the key needs at least one column")
        if not all(dependency.lhs for dependency in self.fds + self.mvds):
            raise ValueError("a declared dependency needs at least one left column")

    def require_fit(self, df: DataFrame) -> None:
        """Raise ``ValueError`` unless ``df`` can be normalized under these declarations."""
        require_comparable(df)
        column_sets = [self.key, self.lists or (), self.verbatim]
        column_sets += [dependency.columns for dependency in self.fds + self.mvds]
        column_sets += [mvd.among for mvd in self.mvds]
        column_sets += [merged(jd) for jd in self.jds or ()]
        require_columns(df, merged(column_sets))


@dataclass(frozen=True, eq=False)
class Relation:
    """A named table with its primary key. ``from_list`` marks a list table and its projections."""

    name: str
    df: DataFrame
    key: Columns
    from_list: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "key", as_columns(self.key))
        require_columns(self.df, self.key)

    @property
    def columns(self) -> Columns:
        return tuple(self.df.columns)

    def with_rows(self, df: DataFrame) -> Relation:
        return replace(self, df=df)

    def renamed(self, name: str) -> Relation:
        return self if name == self.name else replace(self, name=name)


@dataclass(frozen=True)
class Finding:
    """The result of validating one key or dependency against the data.

    ``violations`` is the number of violating groups, or of spurious rows for a join dependency.
    """

    table_name: str
    kind: str
    rule: str
    violations: int

    @property
    def holds(self) -> bool:
        return self.violations == 0

    def __str__(self) -> str:
        status = "holds" if self.holds else f"fails (violations: {self.violations})"
        return f"{self.table_name}: {self.kind} {self.rule} {status}"


class BrokenDeclarations(ValueError):
    """Raised when the data violates a declared key or dependency."""

    def __init__(self, findings: Iterable[Finding]):
        self.findings = [finding for finding in findings if not finding.holds]
        super().__init__("; ".join(map(str, self.findings)))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the named columns (case-sensitive)."""
    if missing_columns := without(names, df.columns):
        raise ValueError(
            f"unknown columns {list(missing_columns)}; the table has {df.columns}"
        )


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if two names match ignoring case, since Spark treats them as the same."""
    counts = Counter(name.lower() for name in names)
    if duplicates := [name for name in names if counts[name.lower()] > 1]:
        raise ValueError(f"names collide: {duplicates}")


def require_comparable(df: DataFrame) -> None:
    """Raise ``ValueError`` unless whole rows of ``df`` can be compared for equality."""
    require_distinct_names(df.columns)
    if map_columns := [
        field.name for field in df.schema if _contains_map(field.dataType)
    ]:
        raise ValueError(
            f"map columns cannot be compared: {map_columns}; use map_entries first"
        )


def resolve_fds(df: DataFrame, fds: Dependencies) -> tuple[Dependency, ...]:
    """Convert ``fds`` to dependency objects and validate that their columns exist in ``df``."""
    fds = as_fds(fds)
    require_columns(df, merged(fd.columns for fd in fds))
    return fds


def resolve_mvds(
    df: DataFrame, mvds: Dependencies
) -> tuple[MultivaluedDependency, ...]:
    """Convert ``mvds`` to dependency objects and validate that their columns exist in ``df``."""
    mvds = as_mvds(mvds)
    require_columns(df, merged(mvd.columns + mvd.among for mvd in mvds))
    return mvds


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    return isinstance(data_type, MapType)
