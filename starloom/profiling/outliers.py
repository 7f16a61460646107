"""Outlier detection with IQR bounds (Tukey's fences): values more than 1.5 * IQR below Q1 or above Q3."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starloom.functions.columns import column
from starloom.functions.missing import nan_to_null
from starloom.operators.conform import literal_frame
from starloom.operators.joins import lookup_join
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.sizing import repartition_if_small
from starloom.profiling.cells import COLUMN_KEY, ColumnSet, NamedTables, ProfiledColumn
from starloom.workspace import materialize

IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "q3": 0.75}

_STAT_COLUMNS = (*QUARTILES, "lower_bound", "upper_bound")
_REPORT_SCHEMA = (
    "table_name string, column_name string, row_count bigint, value_count bigint, q1 double, q3 double, "
    "lower_bound double, upper_bound double, outlier_count bigint"
)


def compute_outlier_stats(
    tables: NamedTables, rank_error: float | None = None
) -> DataFrame:
    """Compute ``row_count``, ``value_count``, quartiles, IQR bounds and ``outlier_count`` for each numeric column.

    Quartiles are exact by default. If ``rank_error`` is set, they come from a single-pass sketch with that relative
    rank error; outlier counts are still exact for the returned bounds. A column with no values has null bounds.
    """
    numeric_columns = ColumnSet(tables, NumericType)
    if not numeric_columns.columns:
        return literal_frame(
            next(iter(tables.values())).sparkSession, [], _REPORT_SCHEMA
        )
    quartiles = (
        _exact_quartiles(numeric_columns)
        if rank_error is None
        else _approx_quartiles(tables, rank_error)
    )
    stats_by_column = {
        row.column_no: row for row in _with_iqr_bounds(quartiles).collect()
    }

    def build_stats_struct(profiled_column: ProfiledColumn) -> Column:
        stats = stats_by_column.get(
            profiled_column.number, dict.fromkeys(_STAT_COLUMNS)
        )
        outlier_count = F.count_if(
            _is_out_of_bounds(
                profiled_column.value, stats["lower_bound"], stats["upper_bound"]
            )
        )
        stat_fields = (
            F.lit(stats[name]).cast("double").alias(name) for name in _STAT_COLUMNS
        )
        return F.struct(*stat_fields, outlier_count.alias("outlier_count"))

    return numeric_columns.named(numeric_columns.aggregate(build_stats_struct)).select(
        *COLUMN_KEY, "row_count", "value_count", "result.*"
    )


def flag_outliers(frequencies: DataFrame) -> DataFrame:
    """Add ``is_outlier`` to materialized ``counts.value_frequencies`` output, deriving quartiles from its counts."""
    quartiles = exact_quantiles(
        frequencies, ["column_no"], "number", QUARTILES, frequency="count"
    )
    with_bounds = frequencies.join(
        F.broadcast(_with_iqr_bounds(quartiles)), "column_no", "left"
    )
    return with_bounds.withColumn(
        "is_outlier",
        _is_out_of_bounds(F.col("number"), F.col("lower_bound"), F.col("upper_bound")),
    )


def find_outlier_rows(df: DataFrame, column_name: str) -> DataFrame:
    """Return rows where ``column_name`` is strictly outside its exact IQR bounds. Missing values are never outliers."""
    quartiles = _exact_quartiles(ColumnSet({"": df.select(column(column_name))}))
    lower, upper = _with_iqr_bounds(quartiles).select(
        "lower_bound", "upper_bound"
    ).first() or (None, None)
    return df.filter(_is_out_of_bounds(column(column_name), lower, upper))


def find_outlier_rows_by_group(
    df: DataFrame, group_by: Sequence[str], column_name: str, tolerance: float = 0.0
) -> DataFrame:
    """Return rows where ``column_name`` is more than ``tolerance`` outside its group's IQR bounds, adding the bounds.

    Rows with a null group key are excluded. ``df`` is scanned several times, so materialize it first if it is costly.
    """
    keyed_df = df.dropna(subset=list(group_by))
    bounds = materialize(
        _with_iqr_bounds(
            exact_quantiles(keyed_df, group_by, column_name, QUARTILES)
        ).drop(*QUARTILES)
    )
    is_outlier = _is_out_of_bounds(
        column(column_name),
        F.col("lower_bound") - tolerance,
        F.col("upper_bound") + tolerance,
    )
    return lookup_join(keyed_df, bounds, group_by, "inner").filter(is_outlier)


def _exact_quartiles(columns: ColumnSet) -> DataFrame:
    return exact_quantiles(columns.as_doubles(), ["column_no"], "value", QUARTILES)


def _approx_quartiles(tables: NamedTables, rank_error: float) -> DataFrame:
    numeric_columns = ColumnSet(
        {name: repartition_if_small(table) for name, table in tables.items()},
        NumericType,
    )
    probabilities = list(QUARTILES.values())
    accuracy = int(1 / rank_error)
    estimates = numeric_columns.aggregate(
        lambda c: F.approx_percentile(c.value.cast("double"), probabilities, accuracy)
    )
    return estimates.select(
        "column_no",
        *(F.col("result")[i].alias(name) for i, name in enumerate(QUARTILES)),
    )


def _is_out_of_bounds(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    number = nan_to_null(value.cast("double"))
    return (number < lower) | (number > upper)


def _with_iqr_bounds(quartiles: DataFrame) -> DataFrame:
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return quartiles.withColumns(
        {"lower_bound": F.col("q1") - margin, "upper_bound": F.col("q3") + margin}
    )
