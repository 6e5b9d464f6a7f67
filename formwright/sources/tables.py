"""Parquet tables with a declared schema and declared dependencies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formwright.model import Columns, Declarations, Relation


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class Dataset:
    """A raw table's name, schema and owner-declared constraints."""

    name: str
    schema: str
    declared: Declarations

    @property
    def columns(self) -> Columns:
        return tuple(StructType.fromDDL(self.schema).names)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.name, self.schema)

    def relation(self, spark: SparkSession, data_dir: str) -> Relation:
        return Relation(self.name, self.read(spark, data_dir), self.declared.key)
