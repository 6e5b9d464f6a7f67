"""Checkpoint the tables of each normal form so that an interrupted run can be resumed.

``<folder>/<form>/`` is a ``TableStore`` with one folder per table and a ``create_tables.sql``.
A stage is complete once its store has committed tables. The store's ``notes`` metadata records the
stage's run number and findings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from formwright.functions.sql import null_aware_hash
from formwright.model import Finding, NormalForm, Relation
from formwright.operators.ddl import Dialect, format_sql_script, create_statement
from formwright.parallel import JobPool
from formwright.sources import files
from formwright.sources.store import StoredTable, TableStore

STATEMENTS_FILE = "create_tables.sql"


@dataclass(frozen=True)
class Stage:
    """The tables and findings for one normal form, and the number of the run that wrote them."""

    form: NormalForm
    relations: list[Relation]
    findings: list[Finding]
    run: int | None = None


@dataclass(frozen=True)
class Output:
    """Output location and write options for a normalization.

    ``every_stage=False`` writes only the target form. ``resume=True`` reuses stages completed by
    earlier runs of the same job on the same data. ``should_stop(form, table_name)`` is called
    before each table is written, for example to stop a run at its deadline. ``dialect`` is the SQL
    dialect of the ``CREATE TABLE`` statements.
    """

    folder: str
    file_format: str = "csv"
    every_stage: bool = True
    resume: bool = False
    should_stop: Callable[[NormalForm, str], bool] | None = None
    dialect: Dialect = "spark"

    def __post_init__(self) -> None:
        if self.resume and not self.every_stage:
            raise ValueError("a run can only be resumed from stages that are written")


class RunStopped(RuntimeError):
    """Raised when ``Output.should_stop`` stops a run. Completed stages are kept for resuming."""


class StageWriter:
    """Writes the stages of one run, identifying them by job signature and source checksum."""

    def __init__(
        self,
        source_df: DataFrame,
        output: Output,
        job: str,
        forms: Sequence[NormalForm],
    ):
        self._source = source_df
        self._spark = spark = source_df.sparkSession
        self._output = output
        self._forms = forms if output.every_stage else forms[-1:]
        self._stores = {
            form: TableStore(spark, f"{output.folder}/{form.label}", output.file_format)
            for form in self._forms
        }
        self._job = hashlib.sha256(job.encode()).hexdigest()
        self._run = len(files.list_names(spark, f"{output.folder}/_runs")) + 1

    def completed(self) -> list[Stage]:
        """Return the leading stages that can be reused from earlier runs."""
        stages: list[Stage] = []
        for form in self._forms if self._output.resume else ():
            store = self._stores[form]
            # A stage older than its upstream stage is stale: its inputs have since been replaced.
            if not store.tables or (stages and store.notes["run"] < stages[-1].run):
                break
            if store.notes["job"] != self._job:
                raise ValueError(
                    f"{store.folder} was written for other columns or declarations"
                )
            if store.notes["rows"] != self._checksum:
                raise ValueError(f"{store.folder} was written from other rows")
            findings = [Finding(**finding) for finding in store.notes["findings"]]
            stages.append(Stage(form, store.relations(), findings, store.notes["run"]))
        return stages

    def write(self, stages: Iterable[Stage]) -> list[Stage]:
        """Write pending stages as they arrive and return all stages, reading back those written.

        Tables of all stages are written concurrently, but stages are committed in order. A table
        that a stage leaves unchanged is copied from its first output rather than recomputed.
        """
        first_commits: dict[Relation, Future[Stage]] = {}
        commits: list[Future[Stage]] = []
        skipped: list[Stage] = []
        with JobPool(self._spark) as pool, JobPool(self._spark) as dependent_pool:
            checksum = pool.submit(lambda: self._output.every_stage and self._checksum)
            for stage in stages:
                if stage.run or stage.form not in self._forms:
                    skipped.append(stage)
                    continue
                if not commits:
                    files.write_text(
                        self._spark, f"{self._output.folder}/_runs/{self._run}", ""
                    )
                # Jobs that wait on an earlier step use a separate pool to avoid blocking writes.
                store, writes = self._stores[stage.form], []
                for table in stage.relations:
                    submit = (dependent_pool if table in first_commits else pool).submit
                    writes.append(
                        submit(
                            self._write,
                            store,
                            stage.form,
                            table,
                            first_commits.get(table),
                        )
                    )
                commit = dependent_pool.submit(
                    self._commit, store, stage, writes, commits[-1:], checksum
                )
                commits.append(commit)
                first_commits = dict.fromkeys(stage.relations, commit) | first_commits
        return skipped + [commit.result() for commit in commits]

    @cached_property
    def _checksum(self) -> str:
        """A checksum of the source rows, independent of row order and file layout."""
        checksum_expr = (
            f"sum(CAST({null_aware_hash(self._source.columns)} AS DECIMAL(38, 0)))"
        )
        return str(self._source.selectExpr(checksum_expr).first()[0])

    def _write(
        self,
        store: TableStore,
        form: NormalForm,
        relation: Relation,
        first_commit: Future[Stage] | None,
    ) -> StoredTable:
        if self._output.should_stop and self._output.should_stop(form, relation.name):
            raise RunStopped(f"stopped before writing {relation.name} of {form.label}")
        if first_commit:
            return store.copy(self._stores[first_commit.result().form], relation.name)
        return store.write(relation)

    def _commit(
        self,
        store: TableStore,
        stage: Stage,
        writes: Sequence[Future[StoredTable]],
        previous_commits: Sequence[Future[Stage]],
        checksum: Future[str],
    ) -> Stage:
        tables = [write.result() for write in writes]
        for commit in previous_commits:
            commit.result()
        statements = (
            create_statement(relation, table.widths, self._output.dialect)
            for relation, table in zip(stage.relations, tables)
        )
        files.write_text(
            self._spark,
            f"{store.folder}/{STATEMENTS_FILE}",
            format_sql_script(statements),
        )
        metadata = {"run": self._run, "job": self._job, "rows": checksum.result()}
        store.commit_export(
            tables, findings=list(map(asdict, stage.findings)), **metadata
        )
        return replace(stage, relations=store.relations(), run=self._run)
