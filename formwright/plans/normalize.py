"""Normalize a wide table, or a folder of CSV files, up to a target normal form."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import chain
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formwright.model import (
    BrokenDeclarations,
    Declarations,
    Dependency,
    Finding,
    NormalForm,
    Relation,
    label,
    shared,
    without,
)
from formwright.operators import decompose
from formwright.operators.lossless import verify_lossless_join
from formwright.operators.profiling import count_rows
from formwright.operators.relational import (
    empty_table,
    bind_to_session,
    replace_columns,
)
from formwright.operators.validation import validate
from formwright.parallel import input_size_bytes
from formwright.plans.stages import Output, Stage, StageWriter
from formwright.session import session_for_text
from formwright.sources import files
from formwright.sources.csv_scan import CsvScan, read_csv
from formwright.sources.store import TableStore

FINDINGS_FILE = "findings.json"
QUARANTINE_FOLDER = "set_aside"
REJECTED_RECORDS = "rejected_records"

OnViolation = Literal["stop", "report", "trust"]
Target = NormalForm | float | str


@dataclass(frozen=True)
class Normalization:
    """The stages of a normalization, lowest form first, and its constraint validation results."""

    stages: list[Stage]
    validation: list[Finding]

    @property
    def tables(self) -> list[Relation]:
        """The tables in the target normal form."""
        return self.stages[-1].relations

    @property
    def base(self) -> Relation:
        """The input in 1NF, that is, without its list columns."""
        return self.stages[0].relations[0]

    @property
    def base_pieces(self) -> list[Relation]:
        """The final tables that join back into ``base``, which excludes the list tables."""
        return [table for table in self.tables if not table.from_list]

    @property
    def findings(self) -> list[Finding]:
        """The validation result for every key and dependency that was checked."""
        return self.validation + [
            finding for stage in self.stages for finding in stage.findings
        ]

    def table(self, name: str) -> Relation:
        return {table.name: table for table in self.tables}[name]

    def is_lossless(self) -> bool:
        """Check that joining the final tables reproduces ``base``."""
        return verify_lossless_join(
            self.base.df, [table.df for table in self.base_pieces]
        )

    def stage_manifest(self) -> DataFrame:
        """Return one row per stage and table, with sorted column lists and the stored row count.

        Columns: ``normal_form, table_name, column_names, key_columns, finished_in_run, n_rows``.
        """
        tables = [(stage, table) for stage in self.stages for table in stage.relations]
        return count_rows(
            [table.df for _, table in tables],
            normal_form=[stage.form.label for stage, _ in tables],
            table_name=[table.name for _, table in tables],
            column_names=[label(sorted(table.columns)) for _, table in tables],
            key_columns=[label(sorted(table.key)) for _, table in tables],
            finished_in_run=[stage.run for stage, _ in tables],
        )


def normalize(
    df: DataFrame,
    declared: Declarations,
    target: Target = NormalForm.THIRD,
    output: Output | str | None = None,
    on_violation: OnViolation = "stop",
) -> Normalization:
    """Decompose ``df`` up to the target normal form (1, 2, 3, 3.5 or "BCNF", 4, 5).

    Decomposing on a violated dependency is lossy, so the key and functional dependencies are
    validated for the 1NF base table. ``on_violation`` controls failure handling: "stop" raises
    ``BrokenDeclarations`` before any output is written. "report" keeps all conflicting rows, so it
    can validate after writing, against the smaller output tables. "trust" skips validation.

    Without ``output`` the tables are lazy. With it, they are written with their ``CREATE TABLE``
    statements and the findings, and the result reads them from the files. Most tables read their
    own columns from ``df``, so an input that is expensive to compute should be materialized first.
    """
    forms = NormalForm.of(target).and_lower()
    declared.require_fit(df)
    if on_violation not in get_args(OnViolation):
        raise ValueError(f"on_violation must be one of {get_args(OnViolation)}")
    output = Output(output) if isinstance(output, str) else output
    writer = output and StageWriter(df, output, f"{df.dtypes} {declared}", forms)

    source = Relation(decompose.BASE_TABLE, df, declared.key)
    projections = (
        decompose.SharedProjections() if writer and NormalForm.SECOND in forms else None
    )
    derived = _derive_stages(
        source, declared, forms, writer.completed() if writer else [], projections
    )
    first_stage = next(derived)
    base = first_stage.relations[0]
    derived = chain([first_stage], derived)
    if writer and on_violation == "report":
        stages = writer.write(derived)
        validation = _validate_base(base, declared, on_violation, stages[-1].relations)
    else:
        validation = _validate_base(base, declared, on_violation)
        stages = writer.write(derived) if writer else list(derived)

    result = Normalization(stages, validation)
    if output:
        write_findings(df.sparkSession, output.folder, result.findings)
    return result


def normalize_csv(
    spark: SparkSession,
    path: str,
    declared: Declarations,
    target: Target,
    output: Output | str,
    schema: StructType | str | None = None,
    on_violation: OnViolation = "stop",
) -> Normalization:
    """Run ``normalize`` on a CSV file or a folder of CSV files, in UTF-8 or ISO-8859-1.

    Column types are inferred unless ``schema`` is given. Rejected records are quarantined.
    Partitioning is tuned to the input size without changing the configuration of ``spark``.
    """
    target = NormalForm.of(target)
    if schema is not None:
        declared.require_fit(empty_table(spark, schema))
    output = Output(output) if isinstance(output, str) else output
    scan = read_csv(
        session_for_text(spark, input_size_bytes(spark, path)), path, schema
    )
    set_aside(spark, output.folder, [rejected_records_table(scan)])
    result = normalize(scan.rows, declared, target, output, on_violation)
    return replace(
        result, stages=[_bind_to_session(spark, stage) for stage in result.stages]
    )


def rejected_records_table(scan: CsvScan) -> Relation:
    """Return a scan's rejected records as a relation, with file paths reduced to base names."""
    rejected_df = replace_columns(
        scan.rejected, {"file": "substring_index(file, '/', -1)"}
    )
    return Relation(REJECTED_RECORDS, rejected_df, ())


def set_aside(
    spark: SparkSession, folder: str, relations: Sequence[Relation]
) -> TableStore:
    """Quarantine rows excluded from the tables under ``<folder>/set_aside`` for correction."""
    store = TableStore(spark, f"{folder}/{QUARANTINE_FOLDER}")
    store.export(relations)
    return store


def write_findings(
    spark: SparkSession, folder: str, findings: Sequence[Finding]
) -> None:
    """Save the verdicts as ``<folder>/findings.json``."""
    records = [asdict(finding) | {"holds": finding.holds} for finding in findings]
    files.write_text(spark, f"{folder}/{FINDINGS_FILE}", json.dumps(records, indent=1))


def _bind_to_session(spark: SparkSession, stage: Stage) -> Stage:
    tables = [
        table.with_rows(bind_to_session(spark, table.df)) for table in stage.relations
    ]
    return replace(stage, relations=tables)


def _derive_stages(
    source: Relation,
    declared: Declarations,
    forms: Sequence[NormalForm],
    completed: Sequence[Stage],
    projections: decompose.SharedProjections | None,
) -> Iterator[Stage]:
    """Yield the completed stages, then derive each remaining stage from the previous one."""
    yield from completed
    relations = completed[-1].relations if completed else [source]
    for form in forms[len(completed) :]:
        findings: list[Finding] = []
        relations = _decompose_to_form(
            form, relations, declared, findings.append, projections
        )
        for finding in findings:
            decompose.log_finding(finding)
        yield Stage(
            form, relations, sorted(findings, key=lambda finding: finding.table_name)
        )


def _decompose_to_form(
    form: NormalForm,
    relations: list[Relation],
    declared: Declarations,
    report: decompose.Report,
    projections: decompose.SharedProjections | None,
) -> list[Relation]:
    match form:
        case NormalForm.FIRST:
            [source] = relations
            return decompose.to_1nf(
                source,
                declared.fds,
                declared.lists,
                declared.separator,
                declared.verbatim,
                projections,
            )
        case NormalForm.SECOND:
            return decompose.to_2nf(relations, declared.fds, projections)
        case NormalForm.THIRD:
            return decompose.to_3nf(relations, declared.fds)
        case NormalForm.BOYCE_CODD:
            return decompose.to_bcnf(relations, declared.fds)
        case NormalForm.FOURTH:
            return decompose.to_4nf(relations, declared.mvds, declared.fds, report)
        case NormalForm.FIFTH:
            return decompose.to_5nf(relations, declared.jds, declared.fds, report)


def _validate_base(
    base: Relation,
    declared: Declarations,
    on_violation: OnViolation,
    written_tables: Sequence[Relation] = (),
) -> list[Finding]:
    """Validate the base table's key and functional dependencies.

    List columns are skipped: they are already in tables that allow multiple values per determinant.
    """
    if on_violation == "trust":
        return []
    base_fds = [
        Dependency(fd.lhs, shared(fd.rhs, base.columns))
        for fd in declared.fds
        if not without(fd.lhs, base.columns)
    ]
    # A table with the full key has as many rows as the base table, so reading it saves nothing.
    projections = [
        t.df for t in written_tables if not t.from_list and without(base.key, t.columns)
    ]
    findings = validate(base, [fd for fd in base_fds if fd.rhs], projections)
    if on_violation == "stop" and not all(finding.holds for finding in findings):
        raise BrokenDeclarations(findings)
    for finding in findings:
        decompose.log_finding(finding)
    return findings
