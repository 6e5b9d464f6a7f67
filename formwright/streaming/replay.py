"""Replay stored data through a streaming job, for backfills or testing on historical data.

The data is moved into the job's input folder in several increments (waves). For each wave, the job
resumes from its checkpoint, processes the new data and stops, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from formwright.sources import files
from formwright.sources.archive import unpack_files
from formwright.sources.scratch import new_scratch_path
from formwright.streaming.runtime import run_available_now, session_settings

WAVES = 3

# Streaming deduplication shuffles all duplicates of a row to one task, so cap the batch size.
BYTES_PER_BATCH = 4 * 1024 * 1024 * 1024
INPUT_BYTES_PER_STATE_PARTITION = 64 * 1024 * 1024

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

Job = Callable[[DataFrame], DataStreamWriter]


def watch_files(
    spark: SparkSession, input_folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a stream with one row per file that arrives under ``input_folder``."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return reader.load(
        input_folder,
        format="binaryFile",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )


def replay_table(df: DataFrame, job: Job, n_waves: int = WAVES) -> None:
    """Stream all rows of ``df`` through ``job``, assigning each row to a random wave."""
    spark = df.sparkSession
    folder = _new_replay_folder(spark)
    with_wave_df = df.selectExpr("*", f"int(rand(0) * {n_waves}) AS replay_wave")
    with_wave_df.write.partitionBy("replay_wave").parquet(f"{folder}/waiting")
    reader = spark.readStream.schema(df.schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH
    )
    _run_replay(spark, folder, job(reader.parquet(f"{folder}/inbox")))


def replay_files(archive: DataFrame, job: Job, n_waves: int = WAVES) -> None:
    """Unpack an archive table and stream its files through ``job`` from a monitored folder."""
    spark = archive.sparkSession
    folder = _new_replay_folder(spark)
    subfolder_expr = f"concat('replay_wave=', pmod(xxhash64(file_id), {n_waves}))"
    unpack_files(archive, f"{folder}/waiting", subfolder=subfolder_expr)
    # By default, Spark lists a batch's files with one task per file.
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    with session_settings(spark, {_LISTING_PARALLELISM: listing_tasks}):
        _run_replay(spark, folder, job(watch_files(spark, f"{folder}/inbox")))


def _new_replay_folder(spark: SparkSession) -> str:
    folder = new_scratch_path(spark, "replay")
    files.make_folder(spark, f"{folder}/inbox")
    files.remove_at_exit(spark, folder)
    return folder


def _run_replay(spark: SparkSession, folder: str, writer: DataStreamWriter) -> None:
    """Run the job once per wave.

    The state partition count is fixed on the first start, so it is sized for the total input.
    """
    cores = spark.sparkContext.defaultParallelism
    input_bytes = files.size_in_bytes(spark, f"{folder}/waiting")
    target_partitions = max(cores, input_bytes // INPUT_BYTES_PER_STATE_PARTITION)
    n_partitions = min(target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    for name in files.list_names(spark, f"{folder}/waiting"):
        if name.startswith("replay_wave="):
            target_path = f"{folder}/inbox/{name.replace('=', '-')}"
            files.publish(spark, f"{folder}/waiting/{name}", target_path)
            run_available_now(spark, writer, {_SHUFFLE_PARTITIONS: str(n_partitions)})
