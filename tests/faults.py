"""Fault injection: DataFrames that fail on the executors to simulate a cluster failure during a write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAULT_MESSAGE = "Made-up fault"


def with_failing_partition(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra partition that raises an error when evaluated."""
    failing_df = df.sparkSession.range(1, numPartitions=1).filter(
        F.raise_error(FAULT_MESSAGE).cast("boolean")
    )
    return df.union(
        failing_df.select(
            *(F.raise_error(FAULT_MESSAGE).cast(field.dataType) for field in df.schema)
        )
    )
