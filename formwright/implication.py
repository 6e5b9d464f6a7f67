"""Derive the logical implications of declared functional dependencies without reading any data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from formwright.model import (
    Columns,
    Dependency,
    NormalForm,
    merged,
    split_by_rhs_column,
    shared,
    without,
)


def closure(columns: Iterable[str], fds: Sequence[Dependency]) -> set[str]:
    """Return the attribute closure: ``columns`` and all they determine, directly or transitively."""
    determined = set(columns)
    while (
        new_columns := {
            name for fd in fds if determined.issuperset(fd.lhs) for name in fd.rhs
        }
        - determined
    ):
        determined |= new_columns
    return determined


def is_superkey(
    columns: Iterable[str], key: Columns, fds: Sequence[Dependency]
) -> bool:
    """Return whether ``columns`` contain or functionally determine the whole key."""
    return closure(columns, fds).issuperset(key)


def violates(
    form: NormalForm, fd: Dependency, key: Columns, fds: Sequence[Dependency]
) -> bool:
    """Return whether ``fd`` violates ``form`` (2NF, 3NF or BCNF) for a table with this key."""
    dependents = fd.rhs if form is NormalForm.BOYCE_CODD else without(fd.rhs, key)
    if not dependents:
        return False
    if form is NormalForm.SECOND:
        return set(fd.lhs) < set(key)
    return not is_superkey(fd.lhs, key, fds)


def project_dependencies(
    fds: Sequence[Dependency], columns: Sequence[str]
) -> list[Dependency]:
    """Project ``fds`` onto ``columns``, with one right-hand column per resulting dependency.

    Dropped columns are eliminated by resolution: dropping ``B`` from ``A -> B`` and ``B,C -> D``
    yields ``A,C -> D`` (Gottlob, "Computing covers for embedded functional dependencies", 1987).
    """
    cover = split_by_rhs_column(fds)
    ordered_columns = merged([columns, *(fd.columns for fd in fds)])
    for dropped_column in without(ordered_columns, columns):
        determinants = [dep.lhs for dep in cover if dropped_column in dep.rhs]
        outgoing_fds = [dep for dep in cover if dropped_column in dep.lhs]
        resolvents = [
            Dependency(
                shared(ordered_columns, lhs + without(outgoing.lhs, [dropped_column])),
                outgoing.rhs,
            )
            for lhs in determinants
            for outgoing in outgoing_fds
        ]
        retained_fds = [dep for dep in cover if dropped_column not in dep.columns]
        cover = retained_fds + [
            dep
            for dep in dict.fromkeys(resolvents)
            if dep.rhs and dep not in retained_fds
        ]
    return cover
