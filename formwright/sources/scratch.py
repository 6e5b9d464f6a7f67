"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts lineage, can be read column by column and
tells the optimizer its true size, so it is used wherever a result is read more than once.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from formwright.functions.sql import alias_all
from formwright.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temp_folders: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a path in the shared folder that is unique across calls and applications."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/formwright/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    df: DataFrame, reader: SparkSession | None = None, lasting: bool = False
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. The table is deleted when Spark stops.

    The result is bound to the ``reader`` session, which defaults to that of ``df``. A ``lasting``
    table is exempt from cleanup by an enclosing ``short_lived_tables`` block.
    """
    spark = reader or df.sparkSession
    folder = new_scratch_path(spark, "scratch")
    df.write.parquet(folder)
    if lasting or (temp_folders := _temp_folders.get()) is None:
        files.remove_at_exit(spark, folder)
    else:
        temp_folders.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block. For long-running jobs."""
    temp_folders: list[str] = []
    token = _temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in temp_folders:
            files.remove(spark, folder)


def materialize_with_metrics(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and also return the named aggregate metrics observed during the write."""
    observed_df, get_metrics = observe_metrics(df, metrics)
    return materialize(observed_df), get_metrics()


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Return ``df`` with ``metrics`` attached, and a function to fetch them after an action.

    The metrics may be missing if the optimizer determines that ``df`` is empty.
    """
    if not metrics:
        return df, dict
    observation = Observation()
    return (
        df.observe(observation, *map(expr, alias_all(metrics))),
        lambda: observation.get,
    )


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir():
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="formwright-"))
    return context.getCheckpointDir()
