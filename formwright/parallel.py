"""Repartitioning and concurrency helpers that keep all cores busy on small jobs or inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from formwright.functions.sql import quote_all

CONCURRENT_JOBS = 16

# Below this size, a table may be a single row group or shuffle partition and run as a single task.
SMALL_TABLE_BYTES = 32 * 1024 * 1024

# Compressed columnar data can expand 40x when stored as rows in a hash table.
BYTES_PER_PARTITION = 4 * 1024 * 1024
MAX_PARTITIONS = 100_000

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1

Item = TypeVar("Item")
Result = TypeVar("Result")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work.

    Large tables already have enough partitions and are returned without a shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if _optimized_plan(df).stats().sizeInBytes() < SMALL_TABLE_BYTES
        else df
    )


def input_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size Spark would read for a file, folder or glob, without opening files."""
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return _optimized_plan(listing).stats().sizeInBytes()


def repartition_by_row(df: DataFrame) -> DataFrame:
    """Repartition on all columns before grouping by them, scaling partition count with input size.

    Mostly distinct rows gain nothing from partial aggregation before the shuffle, which would make
    each task hold its entire uncompressed input in memory.
    """
    if df.isStreaming:
        return df
    leaves = _optimized_plan(df).collectLeaves()
    size = sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    if size >= _UNKNOWN_SIZE:
        return df
    n_partitions = max(
        size // BYTES_PER_PARTITION, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(min(n_partitions, MAX_PARTITIONS), *quote_all(df.columns))


def _optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()


class JobPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the submitting thread's job group."""

    def __init__(self, spark: SparkSession):
        super().__init__(CONCURRENT_JOBS)
        self._spark = spark

    def submit(
        self, action: Callable[..., Result], /, *args: Any, **kwargs: Any
    ) -> Future[Result]:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results.

    If one fails, the others still run to completion before the first error is raised.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with JobPool(spark) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
