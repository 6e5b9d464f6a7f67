"""Stage a corpus as blocks of a few megabytes so corpus-wide results can be joined by block id.

Some operators need a lookup for every word or byte. One Spark row per lookup would shuffle many
times the corpus size, so each block sends its requests as packed arrays and receives the replies as
messages (``notes``). Blocks are staged to shared storage first to keep their ids stable across task
retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from formwright.llm import arrays
from formwright.llm.frames import (
    ColumnAppender,
    NewColumns,
    with_positional_names,
    split_batches,
    stage_with_metrics,
)
from formwright.llm.text import Texts

BLOCK_BYTES = 4 * 2**20

MESSAGE_SCHEMA = "block long, bucket long, note binary"


@dataclass(frozen=True)
class Block:
    """A deserialized block within a task: its rows and the messages addressed to it."""

    number: int
    rows: pa.RecordBatch
    notes: pa.Table | None

    @property
    def texts(self) -> Texts:
        return Texts.of(self.rows["text"])

    def note(self, topic: str, dtype: type) -> np.ndarray:
        """Return the concatenated message payloads for ``topic``, ordered by source bucket."""
        messages = self.notes.filter(pc.equal(self.notes["topic"], topic)).sort_by(
            "bucket"
        )
        return arrays.from_binary_array(messages["note"], dtype)[0]


@dataclass(frozen=True)
class Blocks:
    """Staged blocks with their row schema, total text size in bytes and attached messages."""

    table: DataFrame
    schema: StructType
    n_bytes: int
    notes: DataFrame | None = None

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        """Pack consecutive rows into blocks without a shuffle. Requires a ``text`` column."""
        text_index = docs.columns.index("text")

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, text_index, block_bytes):
                n_bytes = len(Texts.of(batch.column(text_index)).data)
                yield pa.record_batch(
                    {"packed": [_serialize_batch(batch)], "n_bytes": [n_bytes]}
                )

        packed_df = with_positional_names(docs).mapInArrow(
            pack_blocks, "packed binary, n_bytes long"
        )
        blocks_df = packed_df.withColumn("block", monotonically_increasing_id())
        staged_df, metrics = stage_with_metrics(blocks_df, n_bytes="sum(n_bytes)")
        return cls(staged_df.select("block", "packed"), docs.schema, metrics["n_bytes"])

    def with_notes(self, topic: str, messages: DataFrame) -> Blocks:
        """Return a copy with ``messages`` (``MESSAGE_SCHEMA`` rows) appended under ``topic``."""
        messages = messages.withColumn("topic", lit(topic))
        return replace(
            self,
            notes=messages if self.notes is None else self.notes.unionByName(messages),
        )

    def map(
        self, func: Callable[[Block], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        column_names = self.schema.names

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, packed in zip(batch["block"], batch["packed"]):
                    block = Block(
                        block_id.as_py(), _deserialize_batch(packed, column_names), None
                    )
                    yield from func(block).to_batches()

        def map_cogrouped_block(row: pa.Table, messages: pa.Table) -> pa.Table:
            return func(
                Block(
                    row["block"][0].as_py(),
                    _deserialize_batch(row["packed"][0], column_names),
                    messages,
                )
            )

        if self.notes is None:
            return self.table.mapInArrow(map_blocks, schema)
        cogrouped = self.table.groupBy("block").cogroup(self.notes.groupBy("block"))
        return cogrouped.applyInArrow(map_cogrouped_block, schema)

    def annotate(
        self, compute: Callable[[Block], NewColumns], added_schema: str
    ) -> DataFrame:
        """Return all original rows with the computed columns declared in ``added_schema``."""
        appender = ColumnAppender(self.schema, added_schema)

        def annotate_block(block: Block) -> pa.Table:
            return pa.Table.from_batches([appender(block.rows, compute(block))])

        return self.map(annotate_block, appender.schema).toDF(*appender.names)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(
    packed: pa.BinaryScalar, column_names: list[str]
) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    with pa.ipc.open_stream(packed.as_buffer(), options=options) as reader:
        return reader.read_next_batch().rename_columns(column_names)
