"""Row numbers, running totals and ranks over groups of any size.

A window function processes a whole group in one task. These operators instead range-partition the rows, compute within
each partition, and add an offset for the preceding partitions from a summary with one row per group and partition.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import sum_or_zero
from starloom.operators.conform import literal_frame
from starloom.operators.joins import lookup_join
from starloom.operators.sizing import get_shuffle_partitions, estimate_task_count
from starloom.workspace import materialize

# monotonically_increasing_id() stores the zero-based row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def first_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, row_number_col: str
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. Each task emits only its local top ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(row_number_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def first_rows_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark also applies the ``row_number`` limit before the shuffle, so no task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(row_number_col, row_number).filter(
        F.col(row_number_col) <= limit
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], rows: int = 0
) -> DataFrame:
    """Sort ``df`` across and within partitions. Ties may span partitions, so duplicate sort keys do not cause skew.

    ``rows`` is an estimated row count, used to raise the partition count if the session's default is too low.
    """
    num_tasks = estimate_task_count(df, rows) if rows else 0
    partition_args = [num_tasks] if num_tasks > get_shuffle_partitions(df) else []
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *partition_args, *order_by, "_origin"
    )
    return partitioned.sortWithinPartitions(*order_by).drop("_origin")


def with_row_number(
    df: DataFrame,
    row_number_col: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    *,
    in_order: bool = False,
    rows: int = 0,
) -> DataFrame:
    """Number all rows from ``start`` without gaps. Tied rows get consecutive numbers.

    ``in_order`` also sorts the result across and within partitions, reusing the known ranges without resampling.
    ``rows`` is an estimated row count, as in ``range_partition_and_sort``.
    """
    # Materialize to pin the partition boundaries and row positions, since recomputing would resample the ranges.
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    position_cols = {"_slice": F.spark_partition_id(), row_number_col: position}
    partitioned = materialize(
        range_partition_and_sort(df, order_by, rows).withColumns(position_cols)
    )
    partition_sizes = dict(sorted(partitioned.groupBy("_slice").count().collect()))
    partition_starts = zip(
        partition_sizes, itertools.accumulate(partition_sizes.values(), initial=start)
    )
    offsets = literal_frame(
        df.sparkSession, partition_starts, "_slice int, _first bigint"
    )
    numbered = partitioned.join(F.broadcast(offsets), "_slice").withColumn(
        row_number_col, F.col(row_number_col) + F.col("_first")
    )
    if in_order:
        numbered = numbered.repartitionById(
            max(partition_sizes, default=0) + 1, "_slice"
        ).sortWithinPartitions(row_number_col)
    return numbered.drop("_slice", "_first")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<measure>_before``, the sum over the group's preceding rows, and ``<measure>_total``, the group total.

    ``order_by`` must uniquely identify each row within its group.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group_by, "_slice"]
    summary = (
        partitioned.groupBy(*partition_keys)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
        .select(
            *partition_keys,
            *(
                _sum_preceding(name, group_by, ["_slice"]).alias(f"{name}_before")
                for name in measures
            ),
            *(
                F.sum(name).over(Window.partitionBy(*group_by)).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_totals = {
        f"{name}_before": F.col(f"{name}_before")
        + _sum_preceding(name, partition_keys, order_by)
        for name in measures
    }
    return (
        partitioned.join(summary, partition_keys)
        .withColumns(running_totals)
        .drop("_slice")
    )


def with_counts_below(
    df: DataFrame, group_by: Sequence[str], scores: Mapping[str, Column]
) -> DataFrame:
    """Add ``group_size`` and, for each named score, the number of rows in the group with a strictly lower score.

    Ranks and percentiles can be derived from these. Scores and group keys must not be null. Equal scores are aggregated
    before sorting, so even a heavily skewed score is a single row in the running total.
    """
    scored = materialize(
        df.withColumns(
            {f"_{name}": score.cast("double") for name, score in scores.items()}
        )
    )
    frequencies = (
        scored.unpivot(
            list(group_by), [f"_{name}" for name in scores], "_score", "_value"
        )
        .groupBy(*group_by, "_score", "_value")
        .agg(F.count("*").alias("rows"))
    )
    cumulative_counts = materialize(
        with_running_totals(frequencies, ["_value"], ["rows"], [*group_by, "_score"])
    )
    result = scored
    for name in scores:
        score_counts = cumulative_counts.filter(F.col("_score") == f"_{name}").select(
            *group_by,
            F.col("_value").alias(f"_{name}"),
            F.col("rows_before").alias(name),
            F.col("rows_total").alias("group_size"),
        )
        result = lookup_join(
            result.drop("group_size"),
            score_counts,
            [*group_by, f"_{name}"],
            keys_like=scored,
        )
    return result.drop(*(f"_{name}" for name in scores))


def descending_score(name: str) -> Column:
    """Return a score for ``with_counts_below`` that reverses a column's order. As in Spark, NaN counts as largest."""
    return -F.nanvl(F.col(name).cast("double"), F.lit(math.inf))


def _sum_preceding(
    measure: str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(measure).over(preceding_window), F.lit(0))
