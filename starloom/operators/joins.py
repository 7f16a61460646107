"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from starloom.functions.columns import column
from starloom.operators.conform import columns_of_type
from starloom.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from starloom.workspace import materialize_with_count

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_SALTS_PER_TASK = 4
_HASHED_BYTES_PER_TASK = 8 * 1024 * 1024
_MAX_HASHED_TASKS = 10_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    suffix: str = "_lookup",
    keys_like: DataFrame | None = None,
    rows_per_key: str | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Left- or inner-join ``rows`` to a ``lookup`` that has one or a few rows per key.

    A lookup within the session's broadcast threshold is broadcast. A larger one is shuffled, and hot keys are salted
    across several tasks. Either way, the result is the same as a plain join.

    ``suffix`` is appended to conflicting lookup column names. Detecting hot keys takes one pass over the key columns;
    if ``rows`` is expensive to compute, pass a cheaper DataFrame with similar keys as ``keys_like``. An inner join
    can skip that pass if ``rows_per_key`` names a column of a materialized lookup that holds each key's row count.
    ``hashed`` requests a shuffle hash join to avoid sorting wide rows, with enough tasks for each partition of a
    materialized lookup to fit in memory.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup join is 'left' or 'inner', not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    conflicting_cols = set(rows.columns).intersection(lookup.columns).difference(keys)
    if conflicting_cols:
        lookup = lookup.withColumnsRenamed(
            {name: name + suffix for name in conflicting_cols}
        )
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    keys_df = rows if keys_like is None else keys_like
    if fits_broadcast(keys_df):
        # An input this small cannot overload a task, however skewed its keys are.
        return rows.join(lookup, keys, how)
    if rows_per_key:
        sampled_counts = lookup.select(
            *keys, (F.col(rows_per_key) * _SAMPLE_FRACTION).alias("_rows")
        )
    else:
        sample = keys_df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
        sampled_counts = sample.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys, hot_key_count = materialize_with_count(
        _hot_keys(sampled_counts, keys), F.lit(True)
    )
    hash_join_tasks = _hash_join_task_count(lookup) if hashed else None
    if hot_key_count:
        return _salted_join(rows, lookup, keys, how, hot_keys, hash_join_tasks)
    return _shuffled_join(rows, lookup, keys, how, hash_join_tasks)


def _hash_join_task_count(lookup: DataFrame) -> int | None:
    """Return the minimum task count for each lookup partition to fit in memory, or None if it exceeds the limit."""
    num_tasks = estimate_size_bytes(lookup) // _HASHED_BYTES_PER_TASK + 1
    return (
        num_tasks
        if num_tasks <= max(_MAX_HASHED_TASKS, get_shuffle_partitions(lookup))
        else None
    )


def _shuffled_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hash_join_tasks: int | None,
) -> DataFrame:
    if hash_join_tasks is None:
        return rows.join(lookup, keys, how)
    if hash_join_tasks > get_shuffle_partitions(rows):
        rows, lookup = (
            side.repartition(hash_join_tasks, *map(column, keys))
            for side in (rows, lookup)
        )
    return rows.join(lookup.hint("shuffle_hash"), keys, how)


def _hot_keys(sampled_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that exceed half an average partition (so at most two per partition), with their salt counts."""
    partitions_filled = (
        F.col("_rows")
        * get_shuffle_partitions(sampled_counts)
        / sampled_counts.agg(F.sum("_rows")).scalar()
    )
    return sampled_counts.filter(
        (F.col("_rows") >= _MIN_SAMPLED_ROWS) & (partitions_filled > 0.5)
    ).select(
        F.struct(*keys).alias("_hot_key"),
        F.ceil(partitions_filled * _SALTS_PER_TASK).cast("int").alias("_salts"),
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot: DataFrame,
    hash_join_tasks: int | None,
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        # Struct comparison treats null fields as equal, so skewed null keys are salted like any other hot key.
        return df.join(
            F.broadcast(hot), F.struct(*keys) == F.col("_hot_key"), "left"
        ).drop("_hot_key")

    num_salts = F.coalesce("_salts", F.lit(1))
    # The leading columns usually contain a row ID, and the input partition ID separates even exact duplicates. Unlike
    # a random salt, this one is deterministic across task retries.
    leading_cols = [
        name for name in columns_of_type(rows, AtomicType) if name not in keys
    ][:2]
    salt = (
        F.spark_partition_id()
        + F.pmod(F.hash(*keys, *map(column, leading_cols)), num_salts)
    ) % num_salts
    salted_rows = with_salt_count(rows).withColumn("_salt", salt).drop("_salts")
    replicated_lookup = (
        with_salt_count(lookup)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_salts")
    )
    return _shuffled_join(
        salted_rows, replicated_lookup, [*keys, "_salt"], how, hash_join_tasks
    ).drop("_salt")
