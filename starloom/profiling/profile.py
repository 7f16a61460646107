"""Summary profiles of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starloom.functions.measures import percent_text, sum_or_zero
from starloom.functions.missing import NOT_APPLICABLE
from starloom.profiling.cells import COLUMN_KEY, ColumnSet, NamedTables
from starloom.profiling.counts import frequency_aggregates, value_frequencies
from starloom.profiling.outliers import flag_outliers
from starloom.workspace import materialize


def profile_tables(tables: NamedTables) -> DataFrame:
    """Return one row per column with missing value, duplicate and outlier statistics, formatted for display.

    Outlier statistics are ``N/A`` for non-numeric columns. An empty table produces no rows. Each column is scanned
    once to compute value frequencies, and all statistics are derived from those.
    """
    columns = ColumnSet(tables)
    is_numeric = F.col("column_no").isin(
        [c.number for c in columns.columns if isinstance(c.data_type, NumericType)]
    )
    outlier_count = F.when(
        is_numeric, sum_or_zero(F.when(F.col("is_outlier"), F.col("count")))
    ).alias("outlier_count")
    frequencies = flag_outliers(materialize(value_frequencies(columns)))
    return columns.named(
        frequencies.groupBy("column_no").agg(*frequency_aggregates(), outlier_count)
    ).select(
        *COLUMN_KEY,
        "data_type",
        "missing_count",
        percent_text("missing_count", "row_count").alias("missing_pct"),
        percent_text("duplicate_count", "row_count").alias("duplicate_pct"),
        F.coalesce(F.col("outlier_count").cast("string"), F.lit(NOT_APPLICABLE)).alias(
            "outlier_count"
        ),
        percent_text("outlier_count", "row_count").alias("outlier_pct"),
    )
