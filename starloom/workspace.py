"""Scratch space on storage shared by all executors.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``, so they survive executor loss. Jobs
that write their output delete their intermediate files on exit. Files backing a returned DataFrame must remain, so set
a retention policy on that directory.
"""

from __future__ import annotations

import functools
import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.sources.files import StagingFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared scratch directory, falling back to a temporary one only in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


@functools.cache
def _get_local_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="starloom-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Unlike ``checkpoint()``, writing Parquet gives the optimizer accurate size statistics for choosing broadcast
    joins, and enables column pruning downstream.
    """
    spark = df.sparkSession
    staging = StagingFolder(spark, get_shared_folder(spark))
    if stack := _cleanup_stack.get():
        stack.callback(staging.discard)
    df.write.parquet(staging.path)
    return spark.read.schema(df.schema).parquet(staging.path)


@contextmanager
def cleanup_materialized_on_exit() -> Iterator[None]:
    """Delete data materialized in a block or decorated function on exit. Its DataFrames must not be used afterwards."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize_with_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same job, for loop termination checks."""
    return materialize_with_metric(df, F.count_if(condition))


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute a small aggregate ``metric`` over its rows in the same job."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("result")))
    return materialized_df, observation.get["result"]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
