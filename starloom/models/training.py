"""Prepare MLlib training data so that models are reproducible regardless of input row order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

_ROWS_PER_PARTITION = 250_000


@contextmanager
def training_set(
    df: DataFrame, key: Sequence[str], row_count: int
) -> Iterator[DataFrame]:
    """Yield ``df`` cached with deterministic partitioning and sort order, and unpersist it on exit.

    MLlib seeds its sampling and orders its sums by partition, so partitioning the same rows differently would produce
    a different model.
    """
    cached_df = (
        df.repartition(row_count // _ROWS_PER_PARTITION + 1, *key)
        .sortWithinPartitions(*key)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
