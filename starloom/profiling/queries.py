"""Profiling jobs over a raw zone. Each takes a SparkSession and the directory containing the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import percent, percent_text
from starloom.profiling.cells import COLUMN_KEY
from starloom.profiling.counts import (
    count_duplicate_rows,
    build_column_inventory,
    missing_rate_drift,
    value_counts,
)
from starloom.profiling.estimates import estimate_distinct, find_hot_keys
from starloom.profiling.outliers import (
    compute_outlier_stats,
    find_outlier_rows,
    find_outlier_rows_by_group,
)
from starloom.profiling.patterns import profile_text_patterns
from starloom.profiling.profile import profile_tables
from starloom.sources.catalog import DATED_TABLES
from starloom.sources.raw import EXTRACT_DATE, RawZone
from starloom.workspace import materialize

_TABLES_WITH_MEASURES = ("food_order_details", "music_invoices", "music_tracks")
_FORMATTED_COLUMNS = {
    "music_customers": ["phone", "postal_code"],
    "food_customers": ["phone", "postal_code"],
    "food_employees": ["extension", "birth_date", "hire_date"],
}
_JOIN_KEYS = {
    "food_order_details": ["product_id"],
    "food_orders": ["customer_id", "employee_id"],
    "music_invoice_lines": ["track_id"],
    "music_invoices": ["customer_id"],
}


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table and column in both sources with its data type, row count and non-null count."""
    return build_column_inventory(RawZone(spark, data_dir).tables())


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, duplicates and outliers in the food order lines, invoices and music customers."""
    return profile_tables(
        RawZone(spark, data_dir).tables(
            ["food_order_details", "music_invoices", "music_customers"]
        )
    )


def duplicate_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each raw table."""
    return count_duplicate_rows(RawZone(spark, data_dir).tables())


def missing_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of null or NaN values in each column of every raw table."""
    missing_count = F.col("row_count") - F.col("non_null_count")
    return catalog_inventory(spark, data_dir).select(
        *COLUMN_KEY,
        missing_count.alias("missing_count"),
        percent_text(missing_count, "row_count").alias("missing_pct"),
    )


def column_duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate values in each column. A column with no duplicates is a candidate key."""
    return value_counts(RawZone(spark, data_dir).tables()).select(
        *COLUMN_KEY,
        "duplicate_count",
        percent_text("duplicate_count", "row_count").alias("duplicate_pct"),
    )


def value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile phone, postal code, extension and date string formats to show what their quality rules must handle."""
    tables = RawZone(spark, data_dir).tables(_FORMATTED_COLUMNS)
    return profile_text_patterns(
        {
            name: table.select(*_FORMATTED_COLUMNS[name])
            for name, table in tables.items()
        }
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column counts per extract, flagging drift in the missing rate.

    Drift is a change of more than two percentage points from the previous extract.
    """
    return missing_rate_drift(
        RawZone(spark, data_dir).tables(DATED_TABLES), over=EXTRACT_DATE
    )


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact IQR bounds and outlier counts for each numeric column of the order lines, invoices and tracks."""
    outlier_pct = F.coalesce(percent("outlier_count", "row_count"), F.lit(0.0))
    return compute_outlier_stats(
        RawZone(spark, data_dir).tables(_TABLES_WITH_MEASURES)
    ).select(
        *COLUMN_KEY,
        "outlier_count",
        outlier_pct.alias("outlier_percentage"),
        "lower_bound",
        "upper_bound",
    )


def filter_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food order lines whose quantity is an outlier."""
    return find_outlier_rows(
        RawZone(spark, data_dir).table("food_order_details"), "quantity"
    )


def product_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return food order lines whose price is an outlier for their product. Global IQR bounds would miss them."""
    lines = (
        RawZone(spark, data_dir)
        .table("food_order_details")
        .select("line_id", "product_id", "unit_price")
    )
    distinct_lines = materialize(lines.dropna().distinct())
    price_outliers = find_outlier_rows_by_group(
        distinct_lines, ["product_id"], "unit_price", tolerance=0.001
    )
    return price_outliers.select(*lines.columns, "lower_bound", "upper_bound")


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IQR bounds from approximate quartiles (rank error within 0.1%) and exact counts of values outside them."""
    return compute_outlier_stats(
        RawZone(spark, data_dir).tables(_TABLES_WITH_MEASURES), rank_error=0.0005
    ).drop("row_count")


def approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in every raw table."""
    return estimate_distinct(RawZone(spark, data_dir).tables())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product, customer and employee keys that account for at least 1% of their table and so cause join skew."""
    return find_hot_keys(RawZone(spark, data_dir).tables(_JOIN_KEYS), _JOIN_KEYS)
