"""Exact counts of rows, missing values and duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starloom.functions.columns import column
from starloom.functions.measures import sum_or_zero
from starloom.functions.missing import nan_to_null
from starloom.operators.conform import prepend_literal_columns, union_by_name
from starloom.profiling.cells import COLUMN_KEY, ColumnSet, NamedTables


def build_column_inventory(tables: NamedTables) -> DataFrame:
    """List every column with its position, data type, table row count, and count of non-null, non-NaN values."""
    columns = ColumnSet(tables)
    counts = columns.aggregate(lambda _: F.lit(None)).drop("result")
    return columns.named(counts).withColumnRenamed("value_count", "non_null_count")


def count_duplicate_rows(tables: NamedTables) -> DataFrame:
    """Count the exact duplicate rows in each non-empty table, treating null and NaN as equal."""

    def count_row_occurrences(table: DataFrame) -> DataFrame:
        values = (
            nan_to_null(column(field.name), field.dataType) for field in table.schema
        )
        return (
            table.groupBy(*values).agg(F.count("*").alias("_copies")).select("_copies")
        )

    return (
        union_by_name(
            prepend_literal_columns(count_row_occurrences(table), table_name=name)
            for name, table in tables.items()
        )
        .groupBy("table_name")
        .agg(
            F.sum("_copies").alias("total_rows"),
            F.sum(F.col("_copies") - 1).alias("duplicate_rows"),
        )
        .withColumn(
            "duplicate_pct", F.col("duplicate_rows") / F.col("total_rows") * 100
        )
    )


def value_counts(tables: NamedTables, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count``, ``missing_count``, ``distinct_count`` and ``duplicate_count`` per column and ``by`` group.

    The distinct count excludes missing values. The duplicate count treats all missing values as equal.
    """
    columns = ColumnSet(tables, by=by)
    return columns.named(
        value_frequencies(columns)
        .groupBy("column_no", *by)
        .agg(*frequency_aggregates())
    )


def value_frequencies(columns: ColumnSet) -> DataFrame:
    """Return ``count``, ``is_missing`` and ``number`` (the value, if numeric) for each column's distinct values."""

    def count_frequencies(cells: DataFrame) -> DataFrame:
        is_numeric = isinstance(cells.schema["value"].dataType, NumericType)
        numeric_value = (F.col("value") if is_numeric else F.lit(None)).cast("double")
        counts = cells.groupBy("column_no", *columns.by, "value").count()
        return counts.withColumns(
            {"is_missing": F.isnull("value"), "number": numeric_value}
        ).drop("value")

    return union_by_name(map(count_frequencies, columns.by_type()))


def frequency_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce a column's ``value_frequencies`` to its ``value_counts``."""
    return [
        F.sum("count").alias("row_count"),
        sum_or_zero(F.when(F.col("is_missing"), F.col("count"))).alias("missing_count"),
        F.count_if(~F.col("is_missing")).alias("distinct_count"),
        F.sum(F.col("count") - 1).alias("duplicate_count"),
    ]


def missing_rate_drift(
    tables: NamedTables, over: str, tolerance: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Return each column's counts per value of ``over``, flagging missing rate changes that exceed ``tolerance``."""
    window = Window.partitionBy(*COLUMN_KEY).orderBy(over)
    # Cross-multiply the integer counts, because floating-point error misclassifies a change of exactly the tolerance.
    missing_count, row_count = (
        F.col(name).cast("decimal(16,0)") for name in ("missing_count", "row_count")
    )
    prev_missing_count = F.lag(missing_count).over(window)
    prev_row_count = F.lag(row_count).over(window)
    scaled_delta = F.abs(
        missing_count * prev_row_count - prev_missing_count * row_count
    )
    has_drifted = (
        scaled_delta * tolerance.denominator
        > row_count * prev_row_count * tolerance.numerator
    )
    return (
        value_counts(tables, by=[over])
        .select(
            "table_name",
            over,
            "column_name",
            "row_count",
            "missing_count",
            "distinct_count",
        )
        .withColumn("missing_rate", F.col("missing_count") / F.col("row_count"))
        .withColumn("previous_missing_rate", F.lag("missing_rate").over(window))
        .withColumn("drifted", F.coalesce(has_drifted, F.lit(False)))
    )
