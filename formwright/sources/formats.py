"""Write and read table files so that values round-trip losslessly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, BinaryType, StructType

from formwright.session import clone_session
from formwright.sources import files

# A table whose last column is RANGE_COLUMN is partitioned by it to enable partition pruning.
# Its folders must then be siblings named "<PART_COLUMN>=..." to be read together.
RANGE_COLUMN = "_range"
PART_COLUMN = "_part"

# RFC 4180 with a header. Null is an empty field and an empty string is "", as databases expect.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark reads both an empty field and "" as null unless nullValue is set to a sentinel. This one
# starts with a Unicode noncharacter, which is reserved for such internal use.
_NULL_SENTINEL = chr(0xFDD0) + "NULL"

# If unset, charToEscapeQuoteEscaping defaults to U+0000, and the reader would drop that character.
_CSV_READ_OPTIONS = {
    "multiLine": True,
    "nullValue": _NULL_SENTINEL,
    "charToEscapeQuoteEscaping": '"',
}


def is_csv_compatible(schema: StructType) -> bool:
    """Return whether CSV can store every column without changing its type."""
    return all(
        isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, BinaryType)
        for field in schema
    )


def write_files(df: DataFrame, folder: str, file_format: str) -> None:
    """Write ``df`` into a folder that does not exist yet."""
    options = dict(_CSV_OPTIONS) if file_format == "csv" else {}
    if file_format == "csv" and len(df.columns) == 1:
        options["nullValue"] = (
            _NULL_SENTINEL  # A null row would be a blank line, skipped on read.
        )
    writer = df.write
    if RANGE_COLUMN in df.columns:
        writer = df.hint("rebalance", RANGE_COLUMN).write.partitionBy(RANGE_COLUMN)
    writer.save(folder, format=file_format, **options)


def copy_csv(spark: SparkSession, folders: Sequence[str], target: str) -> None:
    """Copy CSV output files line by line without parsing. Each task copies one whole file."""
    lines_df = _session_with_task_per_file(spark).read.text(list(folders), lineSep="\n")
    lines_df.write.text(target, lineSep="\n")
    # The text writer always uses the .txt extension, but other tools expect .csv.
    for path in spark.read.text(target).inputFiles():
        name = path.rpartition("/")[2]
        files.publish(
            spark, f"{target}/{name}", f"{target}/{name.replace('.txt', '.csv')}"
        )


def read_files(
    spark: SparkSession, folders: Sequence[str], schema: StructType, file_format: str
) -> DataFrame:
    """Read the rows that ``write_files`` wrote to these folders."""
    options = _CSV_OPTIONS | _CSV_READ_OPTIONS if file_format == "csv" else {}
    if RANGE_COLUMN in schema.names:
        options["basePath"] = folders[0].rpartition("/")[0]
    df = spark.read.load(list(folders), format=file_format, schema=schema, **options)
    return df.drop(PART_COLUMN) if RANGE_COLUMN in schema.names else df


@lru_cache(maxsize=4)
def _session_with_task_per_file(spark: SparkSession) -> SparkSession:
    """Return a clone of ``spark`` that neither splits files nor packs several into one task."""
    session = clone_session(spark)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", str(2**40))
    return session
