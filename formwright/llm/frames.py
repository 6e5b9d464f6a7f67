"""Shared Spark helpers for the corpus operators: size-bounded batching, staging and sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from formwright.llm import arrays
from formwright.sources.scratch import materialize, observe_metrics

BATCH_BYTES = 2**20

# Per-row overhead added to the text size, so that batches of tiny texts have a bounded row count.
ROW_BYTES = 256

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

NewColumns = Sequence[pa.Array | np.ndarray | list]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes or list elements in ``column``.

    Rows are never split, so a task needs enough memory for the longest text, but not for a whole
    input batch.
    """
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        for row_slice in arrays.batch_slices(
            length_fn(values).fill_null(0).to_numpy() + ROW_BYTES, limit
        ):
            yield batch[row_slice]


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename the columns to ``c0``, ``c1``, ... to avoid duplicate names and special characters."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


class ColumnAppender:
    """Appends columns to record batches, dropping any existing columns with the same names."""

    def __init__(self, schema: StructType, added: str):
        added_schema = StructType.fromDDL(added)
        self._kept = [
            i
            for i, field in enumerate(schema)
            if field.name.lower() not in added_schema.names
        ]
        self._types = [to_arrow_type(field.dataType) for field in added_schema]
        fields = [*(schema[i] for i in self._kept), *added_schema]
        self.names = [field.name for field in fields]
        self.schema = StructType(
            [StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)]
        )

    def __call__(self, batch: pa.RecordBatch, added: NewColumns) -> pa.RecordBatch:
        existing_columns = [batch.column(i) for i in self._kept]
        new_columns = [
            pa.array(values, dtype)
            for values, dtype in zip(added, self._types, strict=True)
        ]
        return pa.record_batch([*existing_columns, *new_columns], self.schema.names)


def annotate(
    df: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], NewColumns],
    added: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns in the DDL string ``added``, computed from ``input_col``. No shuffle."""
    position = df.columns.index(input_col)
    appender = ColumnAppender(df.schema, added)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, position, batch_bytes):
            yield appender(batch, compute(batch.column(position)))

    return (
        with_positional_names(df)
        .mapInArrow(annotate_batches, appender.schema)
        .toDF(*appender.names)
    )


def row_key(docs: DataFrame) -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    return struct(
        docs["doc_id"].alias("doc_id"), xxhash64(docs["text"]).alias("text_hash")
    )


def pack_row(docs: DataFrame) -> DataFrame:
    """Keep ``text`` and nest the other columns in the struct ``row`` to avoid name collisions."""
    return docs.select("text", struct("*").withField("text", lit("")).alias("row"))


def unpack_row(df: DataFrame) -> DataFrame:
    """Restore the columns packed by ``pack_row``, using the current value of ``text``."""
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def stage(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files, and read it back.

    Also stage an aggregate before joining it back to its source rows. Spark can split a skewed join
    key only if both sides are shuffled for the join, and would otherwise reuse the aggregate's
    shuffle.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, lasting=lasting)


def stage_with_metrics(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``df`` and collect the named numeric aggregates, which are zero for empty input."""
    observed, get_metrics = observe_metrics(df, metrics)
    return stage(observed), {name: get_metrics().get(name) or 0 for name in metrics}


def sample_texts(docs: DataFrame, max_rows: int, max_bytes: int) -> pa.Array:
    """Sample distinct, untruncated texts in hash order, up to ``max_rows`` and ``max_bytes``."""
    hashed = docs.select(xxhash64("text").alias("draw"), "text")
    sizes = hashed.select("draw", octet_length("text").alias("size"))
    candidates = (
        sizes.where(col("size") <= max_bytes).distinct().orderBy("draw").limit(max_rows)
    )
    hashes, sizes = np.array(candidates.collect(), np.int64).reshape(-1, 2).T
    sampled_hashes = hashes[np.cumsum(sizes) <= max_bytes]
    if not len(sampled_hashes):
        return pa.array([], pa.string())
    sample = hashed.where(
        (col("draw") <= int(sampled_hashes[-1])) & (octet_length("text") <= max_bytes)
    )
    return sample.distinct().toArrow().sort_by("draw")["text"].combine_chunks()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous)
