"""A file-based store of related tables with atomic multi-table commits.

Rows are always written to a new folder under ``<folder>/_parts/``. A versioned JSON manifest under
``<folder>/_commits/`` then lists the folders that make up each table, with its schema and key.
Readers use the latest commit, so a job that fails midway changes nothing, and a table can be
rewritten from its own data. An *export* also supports readers that do not use the commit log: it
moves each table to ``<folder>/<table>/``. Nothing is ever deleted; ``obsolete_folders`` lists the
folders that can be cleaned up.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from formwright.model import Relation, merged, without
from formwright.operators.profiling import width_measures
from formwright.parallel import map_concurrently
from formwright.sources import files
from formwright.sources.formats import (
    PART_COLUMN,
    copy_csv,
    is_csv_compatible,
    read_files,
    write_files,
)
from formwright.sources.scratch import observe_metrics

# Compaction threshold: above this many folders per table, listing costs more than rewriting some.
MAX_FOLDERS = 64

PARTS = "_parts"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in a commit manifest. ``folders`` are relative to the store root.

    ``widths`` holds the maximum value length of each string column.
    """

    name: str
    key: Sequence[str]
    from_list: bool
    schema: dict[str, Any]
    file_format: str
    folders: list[str]
    widths: dict[str, int] = field(default_factory=dict)

    @property
    def row_type(self) -> StructType:
        return StructType.fromJson(self.schema)

    def plus(self, other: StoredTable) -> StoredTable:
        """Return a copy with the folders of ``other`` appended. Schema and format must match."""
        expected = f"{self.row_type.simpleString()} as {self.file_format}"
        actual = f"{other.row_type.simpleString()} as {other.file_format}"
        if actual != expected:
            raise ValueError(
                f"cannot append {actual} to {self.name}, which is {expected}"
            )
        widths = dict(Counter(self.widths) | Counter(other.widths))
        return replace(self, folders=self.folders + other.folders, widths=widths)


class TableStore:
    """The tables under ``folder``, as of the latest commit when this object was created.

    Supports one writer at a time: a commit fails if another writer has committed in the meantime.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.file_format = file_format
        self.version = 0
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, Any] = {}
        names = files.list_names(spark, f"{self.folder}/_commits")
        if commits := [name for name in names if name.endswith(".json")]:
            manifest = json.loads(
                files.read_text(spark, f"{self.folder}/_commits/{commits[-1]}")
            )
            self.version = manifest["version"]
            self.tables = {
                table["name"]: StoredTable(**table) for table in manifest["tables"]
            }
            self.notes = manifest["notes"]

    def read(self, name: str) -> Relation:
        return self.open(self.tables[name])

    def relations(self) -> list[Relation]:
        return map_concurrently(self.spark, self.open, self.tables.values())

    def open(self, table: StoredTable) -> Relation:
        """Read a written table, whether or not it has been committed."""
        df = read_files(
            self.spark, self.paths(table), table.row_type, table.file_format
        )
        return Relation(table.name, df, table.key, table.from_list)

    def paths(self, table: StoredTable) -> list[str]:
        return [f"{self.folder}/{folder}" for folder in table.folders]

    def replace(self, relations: Iterable[Relation], **notes: Any) -> None:
        """Replace the entire contents of the store with these relations."""
        self.commit(map_concurrently(self.spark, self.write, relations), **notes)

    def export(self, relations: Iterable[Relation], **notes: Any) -> None:
        """Like ``replace``, but ``<folder>/<table>/`` holds exactly that table's files."""
        self.commit_export(map_concurrently(self.spark, self.write, relations), **notes)

    def update(
        self,
        appended: Sequence[Relation] = (),
        rewritten: Sequence[Relation] = (),
        **notes: Any,
    ) -> None:
        """Append to some tables and overwrite others in one commit, creating any that are new."""
        append_targets = {relation.name for relation in appended} & self.tables.keys()
        tables = dict(self.tables)
        for table in map_concurrently(self.spark, self.write, [*appended, *rewritten]):
            tables[table.name] = (
                tables[table.name].plus(table)
                if table.name in append_targets
                else table
            )
        self.commit(tables.values(), **(self.notes | notes))

    def write(self, relation: Relation) -> StoredTable:
        """Write a relation's files. They are invisible to readers until passed to ``commit``."""
        folder = self._new_part(relation.name)
        schema = relation.df.schema
        file_format = self.file_format
        if file_format == "csv" and not is_csv_compatible(schema):
            logger.warning(
                "CSV cannot hold the types of %s, so it is Parquet", relation.name
            )
            file_format = "parquet"
        observed_df, get_widths = observe_metrics(
            relation.df, width_measures(relation.df)
        )
        write_files(observed_df, f"{self.folder}/{folder}", file_format)
        return StoredTable(
            relation.name,
            relation.key,
            relation.from_list,
            schema.jsonValue(),
            file_format,
            [folder],
            get_widths(),
        )

    def copy(self, source: TableStore, name: str) -> StoredTable:
        """Like ``write``, for a table from another store. CSV-to-CSV copies skip parsing."""
        table = source.tables[name]
        folder = self._new_part(name)
        if not table.file_format == self.file_format == "csv":
            return self.write(source.open(table))
        copy_csv(self.spark, source.paths(table), f"{self.folder}/{folder}")
        return replace(table, folders=[folder])

    def commit(self, tables: Iterable[StoredTable], **notes: Any) -> None:
        """Commit written tables as the current snapshot. ``notes`` is metadata for later runs."""
        tables = list(tables)
        by_name = {table.name: table for table in tables}
        if len(by_name) < len(tables):
            raise ValueError(f"table names repeat: {[table.name for table in tables]}")
        version = self.version + 1
        manifest = {
            "version": version,
            "notes": notes,
            "tables": list(map(asdict, tables)),
        }
        staging_path = f"{self.folder}/_commits/{uuid.uuid4().hex}.draft"
        files.write_text(self.spark, staging_path, json.dumps(manifest, indent=1))
        files.publish(
            self.spark, staging_path, f"{self.folder}/_commits/{version:010d}.json"
        )
        self.version, self.tables, self.notes = version, by_name, notes

    def commit_export(self, tables: Sequence[StoredTable], **notes: Any) -> None:
        """Move newly written tables to their fixed export paths, then commit them.

        Tables from this store's previous export are archived under ``_parts``. Folders the store
        did not create are never modified. The store is committed as empty while folders are moved.
        """
        previous_names = self.notes.get("exported", [])
        names = [table.name for table in tables]
        for name in without(names, previous_names):
            if files.exists(self.spark, self._fixed_path(name)):
                raise FileExistsError(
                    f"{self._fixed_path(name)} is not from an earlier export"
                )
        self.commit([], exported=merged([previous_names, names]))
        for name in previous_names:
            if files.exists(self.spark, path := self._fixed_path(name)):
                files.publish(self.spark, path, f"{self.folder}/{self._new_part(name)}")
        for table in tables:
            files.publish(self.spark, *self.paths(table), self._fixed_path(table.name))
        exported_tables = [
            replace(table, folders=[_folder_name(table.name)]) for table in tables
        ]
        self.commit(exported_tables, exported=names, **notes)

    def sizes(self, table: StoredTable) -> list[int]:
        """Return the size in bytes of each of a table's folders."""
        return [files.size_in_bytes(self.spark, path) for path in self.paths(table)]

    def compact(self, max_folders: int = MAX_FOLDERS) -> None:
        """For each table above ``max_folders``, merge the smaller half of its folders into one."""
        for table in [
            table for table in self.tables.values() if len(table.folders) > max_folders
        ]:
            by_size = [
                folder for _, folder in sorted(zip(self.sizes(table), table.folders))
            ]
            half = len(by_size) // 2 + 1
            merged_part = self.write(self.open(replace(table, folders=by_size[:half])))
            compacted = replace(table, folders=by_size[half:]).plus(merged_part)
            self.commit((self.tables | {table.name: compacted}).values(), **self.notes)

    def obsolete_folders(self) -> list[str]:
        """List folders of the current tables that were superseded or never committed."""
        current_paths = {
            path for table in self.tables.values() for path in self.paths(table)
        }
        parents = [
            f"{self.folder}/{PARTS}/{_folder_name(name)}" for name in self.tables
        ]
        return [
            path
            for parent in parents
            for name in files.list_names(self.spark, parent)
            if (path := f"{parent}/{name}") not in current_paths
        ]

    def _fixed_path(self, name: str) -> str:
        return f"{self.folder}/{_folder_name(name)}"

    def _new_part(self, name: str) -> str:
        return f"{PARTS}/{_folder_name(name)}/{PART_COLUMN}=v{self.version + 1:05d}-{uuid.uuid4().hex[:8]}"


def _folder_name(table_name: str) -> str:
    """Escape a table name, derived from file headers, to prevent path traversal or hidden paths."""
    return re.sub("^_", "%5F", quote(table_name, safe="").replace(".", "%2E"))
