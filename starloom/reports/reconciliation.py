"""Reconciliation checks that explain discrepancies between the mart and its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_label, seconds_between
from starloom.functions.measures import (
    gross_amount,
    sum_money,
    sales_amount,
    sum_or_zero,
)
from starloom.functions.missing import UNKNOWN, nan_to_null
from starloom.operators.conform import prepend_literal_columns, union_by_name
from starloom.operators.joins import lookup_join
from starloom.operators.quantiles import exact_quantiles
from starloom.plans import orders
from starloom.plans.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_EMPLOYEES,
    DIM_PRODUCTS,
    FACT_ORDERS,
)
from starloom.plans.star import StarSchema
from starloom.sources.catalog import TableReader
from starloom.sources.raw import LANDED_AT, RawZone
from starloom.steps import run_concurrently

_INVOICE_TOTAL_TOLERANCE = 0.005
_SECONDS_PER_DAY = 86_400


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's gross revenue to the mart's net sales by assigning every raw line to one bucket.

    The first matching bucket applies: ``orphan`` (no order header), ``copy`` (duplicate delivery of a line),
    ``superseded`` (a later line has the same order and product), ``no_amount`` (null net amount), then ``loaded``.
    """
    read_table = RawZone(spark, data_dir).current
    raw_lines = orders.read_all_lines(read_table)
    line_id_columns = ["source_system_id", "line_id"]
    deduplicated_lines = (
        lookup_join(
            raw_lines,
            prepend_literal_columns(_get_order_keys(read_table), has_header=True),
            orders.ORDER_KEY,
        )
        .groupBy(*line_id_columns)
        .agg(
            F.count("*").alias("deliveries"),
            F.any_value("has_header").alias("has_header"),
            F.any_value(gross_amount()).alias("gross"),
            F.any_value(sales_amount()).alias("net"),
        )
    )
    latest_line_ids = (
        raw_lines.groupBy(*orders.LINE_KEY)
        .agg(F.max("line_id").alias("line_id"))
        .select(*line_id_columns)
    )
    when_orphan = F.when(F.isnull("has_header"), "orphan")
    bucket = (
        when_orphan.when(F.isnull("stands"), "superseded")
        .when(F.isnull("net"), "no_amount")
        .otherwise("loaded")
    )
    first_delivery = F.struct(bucket.alias("bucket"), F.lit(1).alias("rows"))
    redeliveries = F.struct(
        when_orphan.otherwise("copy").alias("bucket"),
        (F.col("deliveries") - 1).alias("rows"),
    )
    return (
        deduplicated_lines.join(
            prepend_literal_columns(latest_line_ids, stands=True),
            line_id_columns,
            "left",
        )
        .select(
            "source_system_id",
            "gross",
            "net",
            F.inline(F.array(first_delivery, redeliveries)),
        )
        .filter("rows > 0")
        .groupBy("source_system_id", "bucket")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_or_zero(F.col("gross") * F.col("rows")).alias("gross_amount"),
            sum_or_zero(F.col("net") * F.col("rows")).alias("net_amount"),
        )
    )


def fact_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact keys shared by distinct lines, with the line kept and the quantity dropped by deduplication."""
    read_table = RawZone(spark, data_dir).current
    raw_lines = orders.read_all_lines(read_table)
    conflicts = (
        raw_lines.select(
            *orders.LINE_KEY,
            "line_id",
            F.coalesce("quantity", F.lit(0)).alias("quantity"),
        )
        .distinct()
        .groupBy(*orders.LINE_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.max("line_id").alias("kept_line_id"),
            (F.sum("quantity") - F.max_by("quantity", "line_id")).alias(
                "dropped_quantity"
            ),
        )
        .filter("line_count > 1")
    )
    return lookup_join(
        conflicts,
        _get_order_keys(read_table),
        orders.ORDER_KEY,
        "inner",
        keys_like=raw_lines,
    ).select(
        "source_system_id",
        orders.build_warehouse_key("order_id").alias("source_order_id"),
        orders.build_warehouse_key("product_id").alias("product_id"),
        "line_count",
        "kept_line_id",
        "dropped_quantity",
    )


def invoice_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with no lines, no total, or a total that differs from the line sum by more than half a cent."""
    raw = RawZone(spark, data_dir)
    line_totals = (
        raw.table("music_invoice_lines")
        .select(
            "invoice_line_id", "invoice_id", nan_to_null(gross_amount()).alias("amount")
        )
        .distinct()
        .groupBy("invoice_id")
        .agg(F.count("*").alias("line_count"), sum_money("amount").alias("line_total"))
    )
    problem = (
        F.when(F.isnull("line_count"), "no_lines")
        .when(F.isnull("total"), "no_total")
        .when(
            F.abs(F.col("total") - F.col("line_total")) > _INVOICE_TOTAL_TOLERANCE,
            "mismatch",
        )
    )
    return (
        raw.table("music_invoices")
        .select("invoice_id", nan_to_null(F.col("total")).alias("total"))
        .join(line_totals, "invoice_id", "left")
        .withColumn("problem", problem)
        .filter(F.isnotnull("problem"))
        .fillna(0, ["line_count", "line_total"])
    )


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting fact rows with missing or orphaned keys, per source and foreign key."""
    return (
        _aggregate_fact_by_dimension_key(
            StarSchema(spark, RawZone(spark, data_dir).current)
        )
        .groupBy("source_system_id", "key_name")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            sum_or_zero(F.when(F.col("is_missing"), F.col("fact_rows"))).alias(
                "missing_rows"
            ),
            sum_or_zero(F.when(F.col("is_orphan"), F.col("fact_rows"))).alias(
                "orphan_rows"
            ),
            F.count_if("is_orphan").alias("orphan_keys"),
        )
    )


def missing_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's orphaned foreign keys, with the row count and sales that an inner join would drop."""
    orphans = _aggregate_fact_by_dimension_key(
        StarSchema(spark, RawZone(spark, data_dir).current)
    ).filter("is_orphan")
    return orphans.select(
        "source_system_id", "key_name", "key_value", "fact_rows", "sales_amount"
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay in seconds from order date to raw zone arrival, per month, to size the load lookback window."""
    group_keys = ["source_system_id", "landed_month"]
    delay = seconds_between("order_date", LANDED_AT).cast("double")
    delays = orders.read_all_headers(RawZone(spark, data_dir).current).select(
        "source_system_id",
        month_label(LANDED_AT).alias("landed_month"),
        F.when(delay >= 0, delay).alias("delay"),
    )
    counts = delays.groupBy(*group_keys).agg(
        F.count("*").alias("order_count"),
        F.count_if(F.isnull("delay")).alias("undated_count"),
        F.count_if(F.col("delay") > _SECONDS_PER_DAY).alias("late_count"),
    )
    return counts.join(
        exact_quantiles(
            delays, group_keys, "delay", {"median_delay": 0.5, "p99_delay": 0.99}
        ),
        group_keys,
        "left",
    )


def _get_order_keys(read_table: TableReader) -> DataFrame:
    return orders.read_all_headers(read_table).select(*orders.ORDER_KEY)


def _aggregate_fact_by_dimension_key(star: StarSchema) -> DataFrame:
    """Return fact row counts and sales per dimension key. Pre-aggregating limits the single join to distinct keys."""
    dimensions = {
        table.key[0]: table
        for table in (DIM_DATE, DIM_CUSTOMERS, DIM_EMPLOYEES, DIM_PRODUCTS)
    }
    fact_df, *dimension_dfs = run_concurrently(
        star.spark, star.build, [FACT_ORDERS, *dimensions.values()]
    )
    dimension_keys = union_by_name(
        prepend_literal_columns(
            df.select(F.col(name).cast("string").alias("key_value")),
            key_name=name,
            is_known=True,
        )
        for name, df in zip(dimensions, dimension_dfs)
    )
    is_missing = F.isnull("key_value") | (F.col("key_value") == UNKNOWN)
    return (
        fact_df.withColumn("date_key", F.col("date_key").cast("string"))
        .unpivot(
            ["source_system_id", "sales_amount"],
            list(dimensions),
            "key_name",
            "key_value",
        )
        .groupBy("source_system_id", "key_name", "key_value")
        .agg(
            F.count("*").alias("fact_rows"),
            sum_or_zero("sales_amount").alias("sales_amount"),
        )
        .join(dimension_keys, ["key_name", "key_value"], "left")
        .withColumns(
            {"is_missing": is_missing, "is_orphan": ~is_missing & F.isnull("is_known")}
        )
    )
