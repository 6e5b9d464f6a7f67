"""Spark session helpers for the CLI and local runs. The library works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from formwright.parallel import BYTES_PER_PARTITION, MAX_PARTITIONS

# Parsed rows take a few times their raw text size in a task's hash table or sort buffer.
TEXT_BYTES_PER_TASK = 16 * 1024 * 1024

# Spark's default open cost of 4 MB per file outweighs a task's compressed input size.
_OPEN_COST_BYTES = 128 * 1024

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A normalization has more distinct stages than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Wide tables generate long methods, and the JVM does not JIT-compile those over 8000 bytes.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_LOCAL_SETTINGS = {
    # Each aggregation and sort in a task first zeroes a memory page, by default up to 64 MB.
    "spark.buffer.pageSize": "2m",
}


def get_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local one with ``local_cores``."""
    builder = SparkSession.builder.appName("formwright").config(map=_COMMON_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", str(local_cores))
    return builder.config(map=dict(settings or {})).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with an independent copy of the current configuration of ``spark``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def session_for_text(spark: SparkSession, text_bytes: int) -> SparkSession:
    """Clone ``spark`` and bound the input per task for ``text_bytes`` of raw text.

    Spark sizes tasks by compressed bytes, so highly redundant tables expand to more rows per task.
    This session derives scan and shuffle partition counts from the text size instead. Existing
    settings that specify more or smaller partitions are preserved.
    """
    session = clone_session(spark)
    num_partitions = min(text_bytes // TEXT_BYTES_PER_TASK + 1, MAX_PARTITIONS)
    for key in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"):
        current = session.conf.get(key) or spark.sparkContext.defaultParallelism
        session.conf.set(key, max(int(current), num_partitions))

    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": TEXT_BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_PARTITION,
    }
    for key, limit in limits.items():
        session.conf.set(key, min(parse_bytes(session.conf.get(key)), limit))
    return session


def session_with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` and enable deleting a query's shuffle files as soon as it finishes.

    Otherwise they remain until JVM garbage collection, and a job with many steps fills the disk.
    """
    session = clone_session(spark)
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return session
