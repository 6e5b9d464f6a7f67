"""Normalization with data quality checks: lossless-join verification, validation or quarantine."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from formwright.functions.sql import literal
from formwright.model import (
    BrokenDeclarations,
    Declarations,
    NormalForm,
    Relation,
    label,
)
from formwright.operators.profiling import build_manifest
from formwright.operators.relational import extend, summary_table
from formwright.operators.repair import flag_conflicting_rows
from formwright.operators.validation import validate, verify_unique_key
from formwright.parallel import map_concurrently, run_concurrently
from formwright.plans.normalize import (
    Normalization,
    Target,
    normalize,
    set_aside,
    write_findings,
)
from formwright.plans.stages import Output
from formwright.sources.scratch import materialize
from formwright.sources.store import TableStore

QUARANTINE = "quarantine"
VALIDATION_REPORT = "validation_report"


@dataclass(frozen=True)
class QuarantineResult:
    """Verified normalized tables and the quarantined rows, each with its ``reason``."""

    normalization: Normalization
    quarantine: Relation


def normalize_and_verify(
    df: DataFrame,
    constraints: Declarations,
    folder: str,
    target: Target = NormalForm.THIRD,
) -> DataFrame:
    """Validate, decompose and write a table, then rejoin the output and compare it with the input.

    Returns the table manifest with a ``lossless`` column holding the result of that comparison.
    """
    result = normalize(
        df, constraints, target, _final_stage_output(folder), on_violation="stop"
    )
    return extend(build_manifest(result.tables), lossless=literal(result.is_lossless()))


def normalize_if_valid(
    tables: Mapping[str, DataFrame],
    declarations: Mapping[str, Declarations],
    folder: str,
    target: Target = NormalForm.THIRD,
) -> DataFrame:
    """Normalize each table that already satisfies its key and dependencies to ``<folder>/<name>``.

    All tables are validated before anything is written, and a rejected table does not block others.
    Writes and returns the report: ``table_name, kind, lhs, violating_groups, published``.
    """
    spark = next(iter(tables.values())).sparkSession

    def validate_table(name: str) -> list[tuple[str, str, str, int]]:
        constraints = declarations[name]
        findings = validate(
            Relation(name, tables[name], constraints.key), constraints.fds
        )
        determinants = [constraints.key, *(fd.lhs for fd in constraints.fds)]
        return [
            (name, finding.kind, label(lhs), finding.violations)
            for lhs, finding in zip(determinants, findings)
        ]

    def publish_table(name: str) -> None:
        output = _final_stage_output(f"{folder}/{name}")
        normalize(
            tables[name], declarations[name], target, output, on_violation="trust"
        )

    results = [
        row for rows in map_concurrently(spark, validate_table, tables) for row in rows
    ]
    rejected = {name for name, _, _, violating_groups in results if violating_groups}
    map_concurrently(
        spark, publish_table, [name for name in tables if name not in rejected]
    )
    report = summary_table(
        spark,
        [(*row, row[0] not in rejected) for row in results],
        "table_name string, kind string, lhs string, violating_groups bigint, published boolean",
    )
    store = TableStore(spark, folder, "csv")
    store.export(
        [Relation(VALIDATION_REPORT, report.coalesce(1), ("table_name", "kind", "lhs"))]
    )
    return store.read(VALIDATION_REPORT).df


def normalize_majority(
    df: DataFrame,
    constraints: Declarations,
    folder: str,
    target: Target = NormalForm.THIRD,
) -> QuarantineResult:
    """Normalize the rows that match their groups' most frequent values and quarantine the rest.

    The written tables are verified: every key must be unique, and joining them must reproduce
    exactly the valid rows.
    """
    spark = df.sparkSession
    constraints.require_fit(df)
    flagged = materialize(flag_conflicting_rows(df, constraints.key, constraints.fds))
    reason_col = flagged.columns[-1]
    valid_df = flagged.filter(f"{reason_col} IS NULL").drop(reason_col)
    quarantine = Relation(QUARANTINE, flagged.filter(f"{reason_col} IS NOT NULL"), ())
    result, store = run_concurrently(
        spark,
        partial(
            normalize,
            valid_df,
            constraints,
            target,
            _final_stage_output(folder),
            on_violation="trust",
        ),
        partial(set_aside, spark, folder, [quarantine]),
    )

    lossless, *findings = run_concurrently(
        spark,
        result.is_lossless,
        *(partial(verify_unique_key, table) for table in result.tables),
    )
    write_findings(spark, folder, result.findings + findings)
    if not all(finding.holds for finding in findings):
        raise BrokenDeclarations(findings)
    if not lossless:
        raise RuntimeError(
            f"the tables in {folder} do not rejoin to the rows that were kept"
        )
    return QuarantineResult(result, store.read(QUARANTINE))


def _final_stage_output(folder: str) -> Output:
    return Output(folder, file_format="parquet", every_stage=False)
