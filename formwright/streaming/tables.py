"""Incrementally maintain normalized tables from file, row and change data streams."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegralType

from formwright.functions.sql import quote
from formwright.model import Declarations, NormalForm, Relation, as_columns
from formwright.operators.incoming import find_new_rows
from formwright.operators.lists import unnest
from formwright.operators.relational import drop_null_rows, empty_table, extend, select
from formwright.plans.merge import ChangeFeedSpec, VersionedTables
from formwright.plans.normalize import (
    REJECTED_RECORDS,
    normalize,
    rejected_records_table,
)
from formwright.sources import files
from formwright.sources.csv_records import read_batch_records
from formwright.sources.csv_scan import scan_records
from formwright.sources.formats import RANGE_COLUMN
from formwright.sources.store import TableStore
from formwright.streaming.runtime import make_idempotent_appender, checkpointed_writer

# Range numbers wrap at this limit, which caps the partition directory count even for sparse IDs.
MAX_RANGES = 1024


class CsvFolderTables:
    """Ingest a stream of CSV files into deduplicated 3NF tables, excluding list tables.

    ``declared`` must specify the list columns so that every micro-batch yields the same tables.
    Tables with an integer leading key column are partitioned into ranges of ``ids_per_range`` IDs.
    IDs tend to increase over time, so each batch is deduplicated against only a few partitions,
    and a late-arriving file adds only its own partitions to the scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schema: str,
        declared: Declarations,
        ids_per_range: int = 2**22,
    ):
        if declared.lists is None:
            raise ValueError(
                "a stream's list columns must be declared; () says there are none"
            )
        self._store = TableStore(spark, output_dir)
        self._schema = schema
        self._declared = declared
        self._ids_per_range = ids_per_range

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        """Return a writer for the ``binaryFile`` stream ``files_df``, e.g. from ``watch_files``."""
        append_batch = make_idempotent_appender(self._store, self._new_rows)
        return checkpointed_writer(files_df, self._store.folder).foreachBatch(
            append_batch
        )

    def relations(self) -> list[Relation]:
        if not self._store.tables:
            return self._split(empty_table(self._store.spark, self._schema))
        tables = [
            table for table in self._store.relations() if table.name != REJECTED_RECORDS
        ]
        return [table.with_rows(table.df.drop(RANGE_COLUMN)) for table in tables]

    def stored_near(self, wide_df: DataFrame) -> dict[str, DataFrame]:
        """Return each stored table, pruned to the range partitions that ``wide_df`` maps to."""
        tables = [
            table for table in self._store.relations() if table.name != REJECTED_RECORDS
        ]
        ranges_df = select(
            wide_df, **{t.name: f"collect_set({self._range_of(t)})" for t in tables}
        )
        return {
            table.name: table.df.filter(table.df[RANGE_COLUMN].isin(ranges)).drop(
                RANGE_COLUMN
            )
            for table, ranges in zip(tables, ranges_df.first())
        }

    def rejected(self) -> DataFrame:
        return self._store.read(REJECTED_RECORDS).df

    def _split(self, df: DataFrame) -> list[Relation]:
        return normalize(
            df, self._declared, NormalForm.THIRD, on_violation="trust"
        ).base_pieces

    def _new_rows(self, files_df: DataFrame) -> list[Relation]:
        scan = scan_records(read_batch_records(files_df), self._schema)
        tables = self._split(scan.rows)
        if self._store.tables:
            existing = self.stored_near(scan.rows)
            tables = [
                table.with_rows(find_new_rows(table.df, existing[table.name]))
                for table in tables
            ]
        partitioned = [
            t.with_rows(extend(t.df, **{RANGE_COLUMN: self._range_of(t)}))
            for t in tables
        ]
        return [*partitioned, rejected_records_table(scan)]

    def _range_of(self, table: Relation) -> str:
        key_field = table.df.schema[table.key[0]]
        id_expr = (
            quote(key_field.name)
            if isinstance(key_field.dataType, IntegralType)
            else "0"
        )
        return f"pmod(coalesce({id_expr}, 0) DIV {self._ids_per_range}, {MAX_RANGES})"


class ListTable:
    """Explode a list column into a 1NF table of deduplicated (determinant, element) pairs."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schema: str,
        column: str,
        determinant: Iterable[str],
    ):
        self._spark = spark
        self._folder = output_dir
        self._path = f"{output_dir}/{column}_relation"
        self._column = column
        self._columns = (*as_columns(determinant), column)
        self._nothing = self._pairs(empty_table(spark, schema))

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = checkpointed_writer(
            self._pairs(stream_df).dropDuplicates(), self._folder
        )
        return writer.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        if not files.exists(self._spark, self._path):
            return self._nothing
        return self._spark.read.schema(self._nothing.schema).parquet(self._path)

    def _pairs(self, df: DataFrame) -> DataFrame:
        return unnest(drop_null_rows(select(df, self._columns)), self._column)


class UpsertedTables:
    """Maintain the tables in ``layout`` by upserting from a wide table's change data feed."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        schema: str,
        layout: list[Relation],
        feed: ChangeFeedSpec,
    ):
        self._folder = output_dir
        self._tables = VersionedTables(TableStore(spark, output_dir), feed.version)
        self._no_changes = empty_table(spark, schema)
        self._layout = layout
        self._feed = feed

    def writer(self, changes_df: DataFrame) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            batch_df.persist()  # Cache the batch to avoid rereading the source for every table.
            try:
                self._tables.upsert(self._feed.split(batch_df, self._layout))
            finally:
                batch_df.unpersist()

        return checkpointed_writer(changes_df, self._folder).foreachBatch(upsert_batch)

    def relations(self) -> list[Relation]:
        """Return the current tables, including the version columns of each row's latest change."""
        return self._tables.relations() or self._feed.split(
            self._no_changes, self._layout
        )
