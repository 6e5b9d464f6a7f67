"""Unpack an archive table, which holds one received file per row, into a folder of files."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from formwright.functions.sql import literal
from formwright.sources import files

# Files are sent to Python in chunks of this size, limiting a 10,000-row Arrow batch to 5 MB.
CHUNK_BYTES = 512

_FILE_NAME_PATTERN = r"(-?[0-9]+)\.csv\z"


def file_id_sql(path_expr: str) -> str:
    """Build a SQL expression that extracts the ``file_id`` from an unpacked file's path."""
    name_expr = f"substring_index({path_expr}, '/', -1)"
    return f"CAST(regexp_extract({name_expr}, {literal(_FILE_NAME_PATTERN)}) AS BIGINT)"


def unpack_files(archive_df: DataFrame, folder: str, subfolder: str = "NULL") -> None:
    """Write each ``csv_bytes`` value to ``<folder>/<file_id>.csv``, on the executors.

    ``subfolder`` is a SQL expression for an optional subdirectory. Task retries are idempotent.
    """
    spark = archive_df.sparkSession
    files.make_folder(spark, folder)
    uri = quote(
        re.sub(r"^s3[an]:", "s3:", files.qualify_path(spark, folder)), safe=":/@"
    )

    def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        created_dirs = set()
        with ExitStack() as open_file:
            for batch in batches:
                for name, chunk in zip(batch["name"].to_pylist(), batch["chunk"]):
                    if name is not None:
                        open_file.close()
                        path = f"{root}/{name}"
                        if (parent := path.rpartition("/")[0]) not in created_dirs:
                            file_system.create_dir(parent)
                            created_dirs.add(parent)
                        stream = open_file.enter_context(
                            file_system.open_output_stream(path)
                        )
                    stream.write(chunk.as_py())
                yield pa.record_batch({"chunks": [len(batch)]})

    # A file's chunks are consecutive within a task, and only the first has the file name.
    name_expr = f"concat_ws('/', {subfolder}, concat(file_id, '.csv')) AS name"
    chunks = archive_df.selectExpr(
        name_expr, f"posexplode_outer({_chunks_sql('csv_bytes')}) AS (place, chunk)"
    )
    chunks = chunks.selectExpr("IF(place > 0, NULL, name) AS name", "chunk")
    chunk_counts = chunks.mapInArrow(write_chunks, "chunks bigint")
    chunk_counts.write.format("noop").mode("append").save()


def _chunks_sql(content_expr: str) -> str:
    """Build a SQL expression that splits binary content into one or more chunks.

    The outer ``transform`` reads the bytes once rather than once per chunk.
    """
    offsets_expr = f"sequence(1, greatest(length(whole), 1), {CHUNK_BYTES})"
    chunks_expr = (
        f"transform({offsets_expr}, start -> substring(whole, start, {CHUNK_BYTES}))"
    )
    return f"transform(array({content_expr}), whole -> {chunks_expr})[0]"
