"""Format pattern profiling for string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.profiling.cells import COLUMN_KEY, ColumnSet, NamedTables


def profile_text_patterns(tables: NamedTables) -> DataFrame:
    """Return one row per string column and ``pattern``, with its ``value_count``, ``share`` and an ``example``.

    Each run of letters is masked as ``a`` and each digit as ``9``, so ``+1 555 x12`` becomes ``+9 999 a99``.
    ``share`` is the fraction of the column's non-null values that have the pattern.
    """
    columns = ColumnSet(tables, StringType)
    (values_df,) = columns.by_type()
    pattern = F.translate(
        F.regexp_replace("value", r"\p{L}+", "a"), "012345678", "999999999"
    )
    counts = (
        values_df.dropna()
        .groupBy("column_no", pattern.alias("pattern"))
        .agg(F.count("*").alias("value_count"), F.min("value").alias("example"))
    )
    totals = values_df.groupBy("column_no").agg(F.count("value").alias("column_values"))
    return columns.named(counts.join(F.broadcast(totals), "column_no")).selectExpr(
        *COLUMN_KEY,
        "pattern",
        "value_count",
        "value_count / column_values AS share",
        "example",
    )
