"""Range-partitioned joins on an integer key, which co-locate adjacent keys.

Hash partitioning scatters them, so writing a table stored by key range would shuffle the wide join result again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starloom.functions.columns import quote_identifier
from starloom.operators.conform import columns_of_type, union_by_name
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import range_partition_and_sort
from starloom.operators.sizing import estimate_task_count

# Takes a DataFrame and the columns that every groupBy in the reduction must include.
Reduction = Callable[[DataFrame, list[str]], DataFrame]

_TASK = "_task"
_SAMPLE_FRACTION = 0.005
_QUANTILES = 1024
_RANGES_PER_TASK = (1, 2, 4, 8, 16)
_MAX_SKEW_FACTOR = 2


class _RangePartitioning(NamedTuple):
    """Key ranges of size ``width``, assigned round-robin to ``tasks`` partitions."""

    width: int
    tasks: int

    def deal(self, df: DataFrame, key: str) -> DataFrame:
        partition_id = F.expr(
            f"int(pmod(coalesce({quote_identifier(key)}, 0) DIV {self.width}, {self.tasks}))"
        )
        return df.withColumn(_TASK, partition_id).repartitionById(self.tasks, _TASK)


def _identity_reduction(df: DataFrame, by: list[str]) -> DataFrame:
    return df


def range_partitioned_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    reduce_rows: Reduction = _identity_reduction,
    reduce_lookup: Reduction = _identity_reduction,
) -> DataFrame:
    """Left- or inner-join on ``key``, with a few key ranges per partition. ``key`` must be the only shared column.

    Each side is shuffled once, with a partition count that scales with the rows, and its reduction reuses that shuffle.
    If a hot key prevents balanced ranges, both sides are reduced first and ``lookup_join`` handles the skew.
    """
    if how == "inner":
        rows = rows.filter(F.isnotnull(quote_identifier(key)))
    partitioning = _find_balanced_ranges([rows, lookup], key)
    if partitioning is None:
        joined = lookup_join(
            reduce_rows(rows, [key]),
            reduce_lookup(lookup, [key]),
            key,
            how,
            keys_like=rows,
        )
        return range_partition_and_sort(joined, [key])
    join_keys = [_TASK, key]
    left = reduce_rows(partitioning.deal(rows, key), join_keys)
    right = reduce_lookup(partitioning.deal(lookup, key), join_keys)
    return left.join(right.hint("merge"), join_keys, how).drop(_TASK)


def repartition_by_key_range(
    rows: DataFrame, key: str, keys_like: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Repartition by ranges of ``key``, estimated from ``keys_like``, a cheap DataFrame with similar keys.

    Also returns the added columns, which a groupBy must include to avoid another shuffle. If a hot key or a non-integer
    key type prevents balanced ranges, ``rows`` is returned unchanged with no added columns.
    """
    partitioning = _find_balanced_ranges([keys_like], key)
    return (
        (rows, []) if partitioning is None else (partitioning.deal(rows, key), [_TASK])
    )


def _find_balanced_ranges(
    sides: list[DataFrame], key: str
) -> _RangePartitioning | None:
    """Find the widest ranges that keep partitions balanced, based on quantiles of keys sampled from all sides."""
    if any(key not in columns_of_type(side, IntegralType) for side in sides):
        return None
    keys_df = union_by_name(
        side.selectExpr(f"coalesce({quote_identifier(key)}, 0) AS id") for side in sides
    )
    probabilities = [(n + 0.5) / _QUANTILES for n in range(_QUANTILES)]
    quantiles_expr = f"percentile_approx(id, CAST(split('{str(probabilities)[1:-1]}', ', ') AS array<double>))"
    sample_count, key_quantiles = (
        keys_df.sample(_SAMPLE_FRACTION, seed=0)
        .selectExpr("count(*)", quantiles_expr)
        .first()
    )
    num_tasks = estimate_task_count(keys_df, sample_count / _SAMPLE_FRACTION)
    if not sample_count:
        return _RangePartitioning(1, num_tasks)
    interquartile_range = (
        key_quantiles[_QUANTILES * 3 // 4] - key_quantiles[_QUANTILES // 4]
    )
    for ranges_per_task in _RANGES_PER_TASK:
        width = max(1, 2 * interquartile_range // (num_tasks * ranges_per_task))
        task_loads = Counter(int(value / width) % num_tasks for value in key_quantiles)
        if max(task_loads.values()) <= _MAX_SKEW_FACTOR * math.ceil(
            _QUANTILES / num_tasks
        ):
            return _RangePartitioning(width, num_tasks)
    return None
