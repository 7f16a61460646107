"""Employee reports: reporting hierarchy and sales performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import prefixed_key
from starloom.functions.measures import sum_money
from starloom.operators import hierarchy
from starloom.operators.conform import union_by_name
from starloom.operators.ordering import descending_score, with_counts_below
from starloom.plans import orders
from starloom.sources.catalog import FOOD, MUSIC, SYSTEMS
from starloom.sources.raw import RawZone


def employee_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager and hierarchy depth, flagging broken reporting chains and cycles."""
    raw = RawZone(spark, data_dir)
    reporting_lines = union_by_name(
        raw.table(table).select(
            *(
                prefixed_key(system.key_prefix, name).alias(name)
                for name in ("employee_id", "reports_to")
            )
        )
        for system, table in ((MUSIC, "music_employees"), (FOOD, "food_employees"))
    )
    return hierarchy.flatten(reporting_lines, "employee_id", "reports_to")


def team_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food employee's net sales, team size and team sales. A team is the employee and all subordinates."""
    read_table = RawZone(spark, data_dir).current
    order_sales = orders.aggregate_order_sales(
        orders.read_headers(read_table, FOOD), orders.read_lines(read_table, FOOD)
    )
    employee_sales = order_sales.groupBy("employee_id").agg(
        F.sum("net_sales").alias("sales")
    )
    employees = (
        read_table("food_employees")
        .select("employee_id", "reports_to", F.lit(1).cast("bigint").alias("heads"))
        .join(employee_sales, "employee_id", "left")
        .withColumn("sales", F.coalesce("sales", F.lit(0.0)))
    )
    return hierarchy.roll_up(
        employees, "employee_id", "reports_to", ["heads", "sales"]
    ).selectExpr(
        "employee_id",
        "sales AS own_sales",
        "total_heads AS team_size",
        "total_sales AS team_sales",
    )


def employee_sales_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's yearly orders, customers, net sales and rank in their source system. Ties share a rank."""
    read_table = RawZone(spark, data_dir).current
    headers = union_by_name(
        orders.read_headers_with_seller(read_table, system) for system in SYSTEMS
    ).filter(orders.is_in_calendar())
    partition_columns = ["source_system_id", "year"]
    employee_metrics = (
        orders.aggregate_order_sales(headers, orders.read_all_lines(read_table))
        .withColumn("year", F.year("order_date"))
        .groupBy(*partition_columns, "employee_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            sum_money("net_sales").alias("net_sales"),
        )
    )
    return with_counts_below(
        employee_metrics,
        partition_columns,
        {"sellers_ahead": descending_score("net_sales")},
    ).select(
        *partition_columns,
        orders.build_warehouse_key("employee_id").alias("employee_id"),
        "order_count",
        "customer_count",
        "net_sales",
        (F.col("sellers_ahead") + 1).cast("int").alias("sales_rank"),
    )
