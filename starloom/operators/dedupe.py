"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import quote_identifier


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``key``, keeping the last row by ``order_by``. Null is treated as an ordinary key value.

    The remaining columns break ties, so the result never depends on partitioning. Uses an aggregation rather than a
    window so that each task reduces a key to one row before the shuffle, however skewed the key is.
    """
    tiebreakers = [
        name for name in df.columns if name not in key and name not in order_by
    ]
    sort_cols = [quote_identifier(name) for name in (*order_by, *tiebreakers)]
    if not sort_cols:
        return df.distinct()
    key_cols = [quote_identifier(name) for name in key]
    deduplicated = df.groupBy(*key_cols).agg(F.max(F.struct(*sort_cols)).alias("_last"))
    return deduplicated.select(*key_cols, "_last.*").select(
        *map(quote_identifier, df.columns)
    )
