"""Broadcast and partitioning heuristics based on the size estimates Spark derives from a DataFrame's files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

_SPREAD_FROM_BYTES = 256 * 1024
_SPREAD_UP_TO_BYTES = 16 * 1024 * 1024
_SMALL_TABLE_PARTITIONS = 8
_BYTES_PER_ROW = 128
_MIN_ROWS_PER_TASK = 20_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It is conservative: close for scans and projections, far too high for joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, row_count: float) -> int:
    """Estimate the tasks needed to use the cores, with at most about ``spark.sql.files.maxPartitionBytes`` per task."""
    spark = df.sparkSession
    rows_per_task = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        / _BYTES_PER_ROW
    )
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MIN_ROWS_PER_TASK)
    )
    return max(
        2, usable_cores, math.ceil(row_count / max(rows_per_task, _MIN_ROWS_PER_TASK))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table of a few megabytes to parallelize expensive per-row work. Larger tables are unchanged.

    Such a table is typically a single Parquet row group, which would otherwise be processed by one task.
    """
    if (
        df.isStreaming
        or not _SPREAD_FROM_BYTES <= estimate_size_bytes(df) <= _SPREAD_UP_TO_BYTES
    ):
        return df
    return df.repartition(_SMALL_TABLE_PARTITIONS)
