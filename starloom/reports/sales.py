"""Sales reports: yearly totals, monthly trends and the sales cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.measures import sum_or_zero
from starloom.functions.missing import NOT_APPLICABLE
from starloom.operators.conform import (
    fill_missing_text,
    prepend_literal_columns,
    union_by_name,
)
from starloom.operators.joins import lookup_join
from starloom.plans import orders
from starloom.reports.products import PRODUCT_KEY, get_product_groups
from starloom.sources.catalog import FOOD, MUSIC, TableReader
from starloom.sources.raw import RawZone
from starloom.sources.versions import VersionedFolder
from starloom.workspace import materialize, new_scratch_path


def net_sales_by_source_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's key metrics: line count, order count and net sales per source system and calendar year."""
    source_name = F.when(F.col("source_system_id") == MUSIC.id, MUSIC.name).otherwise(
        FOOD.name
    )
    return (
        _get_calendar_order_sales(RawZone(spark, data_dir).current)
        .groupBy(
            source_name.alias("source_system_name"), F.year("order_date").alias("year")
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("order_count"),
            F.sum("net_sales").alias("net_sales"),
        )
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly net sales per source, with prior-month, prior-year and year-to-date values."""
    source_window = Window.partitionBy("source_system_id").orderBy("month_start")
    ytd_window = Window.partitionBy("source_system_id", F.year("month_start")).orderBy(
        "month_start"
    )
    # Fill gaps by exploding each month with sales into itself and any missing months before the next one.
    fill_end_month = F.coalesce(
        F.add_months(F.lead("month_start").over(source_window), -1), "month_start"
    )
    exploded_months = F.posexplode(
        F.sequence("month_start", "last_covered", F.expr("INTERVAL 1 MONTH"))
    )
    return (
        _get_calendar_order_sales(RawZone(spark, data_dir).current)
        .groupBy("source_system_id", month_start("order_date").alias("month_start"))
        .agg(F.sum("net_sales").alias("net_sales"))
        .withColumn("last_covered", fill_end_month)
        .select(
            "source_system_id", exploded_months.alias("gap", "month_start"), "net_sales"
        )
        .withColumn(
            "net_sales", F.when(F.col("gap") == 0, F.col("net_sales")).otherwise(0.0)
        )
        .select(
            "source_system_id",
            "month_start",
            "net_sales",
            F.lag("net_sales", 1).over(source_window).alias("prior_month_sales"),
            F.lag("net_sales", 12).over(source_window).alias("prior_year_sales"),
            F.sum("net_sales").over(ytd_window).alias("year_to_date"),
        )
    )


def sales_cube(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write and return a sales cube over year, category and country. Rolled-up dimensions are null.

    An order has one year and one country, so order counts are additive across both. An order can span categories, so
    it is pre-aggregated to one row per category plus a total row, which avoids a distinct count.
    """
    read_table = RawZone(spark, data_dir).current
    dimensions = ["year", "category_name", "country"]
    aggregations = [
        F.sum(name).alias(name) for name in ("line_count", "order_count", "net_sales")
    ]
    grouping_sets = [
        dimensions,
        ["year", "category_name"],
        ["category_name", "country"],
        ["category_name"],
    ]
    cube = (
        _rollup_order_sales_by_category(read_table)
        .join(_get_orders_with_year_and_country(read_table), orders.ORDER_KEY)
        .groupBy(*dimensions)
        .agg(*aggregations)
        .groupingSets(grouping_sets, *dimensions)
        .agg(*aggregations)
    )
    target = VersionedFolder(spark, target_dir or new_scratch_path(spark, "sales_cube"))
    target.write(cube)
    return target.read(cube.schema)


def _get_calendar_order_sales(read_table: TableReader) -> DataFrame:
    return orders.aggregate_order_sales(
        orders.read_all_headers(read_table).filter(orders.is_in_calendar()),
        orders.read_all_lines(read_table),
    )


def _rollup_order_sales_by_category(read_table: TableReader) -> DataFrame:
    """Aggregate sales per order and category, plus an order total row with a null category."""
    raw_lines = orders.read_all_lines(read_table)
    categories = materialize(get_product_groups(read_table).drop("genre_name"))
    rollup_categories = F.array(
        F.coalesce("category_name", F.lit(NOT_APPLICABLE)), F.lit(None)
    )
    return (
        lookup_join(
            orders.get_latest_lines(raw_lines),
            categories,
            PRODUCT_KEY,
            keys_like=raw_lines,
        )
        .withColumn("category_name", F.explode(rollup_categories))
        .groupBy(*orders.ORDER_KEY, "category_name")
        .agg(
            F.count("*").alias("line_count"),
            F.lit(1).alias("order_count"),
            sum_or_zero("amount").alias("net_sales"),
        )
    )


def _get_orders_with_year_and_country(read_table: TableReader) -> DataFrame:
    countries = union_by_name(
        prepend_literal_columns(
            read_table(name).select(F.col("customer_id").cast("string"), "country"),
            source_system_id=system.id,
        )
        for system, name in ((MUSIC, "music_customers"), (FOOD, "food_customers"))
    )
    calendar_orders = orders.read_all_headers(read_table).filter(
        orders.is_in_calendar()
    )
    orders_with_country = lookup_join(
        calendar_orders, countries, ["source_system_id", "customer_id"]
    )
    return fill_missing_text(
        orders_with_country.select(
            *orders.ORDER_KEY, F.year("order_date").alias("year"), "country"
        )
    )
