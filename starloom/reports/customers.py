"""Customer reports: RFM scores, cohort retention and active customer counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import to_day, month_label, month_start, in_date_range
from starloom.functions.measures import sum_money
from starloom.operators.ordering import descending_score, with_counts_below
from starloom.plans import orders
from starloom.plans.schema import CALENDAR_START
from starloom.profiling.estimates import distinct_sketch
from starloom.sources.catalog import YEAR_END, TableReader
from starloom.sources.mart import Mart, MartTable
from starloom.sources.raw import RawZone
from starloom.workspace import new_scratch_path

MONTHLY_ACTIVITY = MartTable(
    "monthly_activity",
    {
        "source_system_id": "int",
        "month": "string",
        "order_count": "bigint",
        "customers": "binary",
    },
    key=("source_system_id", "month"),
)

_CUSTOMER_KEY = ["source_system_id", "customer_id"]
_SCORE_LEVELS = 5


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is the customer's quintile within their source system. Ties receive the same score.
    """
    read_table = RawZone(spark, data_dir).current
    orders_in_range = _get_customer_orders(read_table).filter(
        in_date_range("order_date", CALENDAR_START, as_of)
    )
    customers = (
        orders.aggregate_order_sales(orders_in_range, orders.read_all_lines(read_table))
        .groupBy(*_CUSTOMER_KEY)
        .agg(
            F.datediff(F.lit(as_of), to_day(F.max("order_date"))).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_money("net_sales").alias("net_sales"),
        )
    )
    rfm_metrics = {
        "r_score": descending_score("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("net_sales"),
    }
    return with_counts_below(customers, ["source_system_id"], rfm_metrics).select(
        orders.build_warehouse_key("customer_id").alias("customer_id"),
        "recency_days",
        "order_count",
        "net_sales",
        *(
            F.expr(f"int(1 + {_SCORE_LEVELS} * {name} div group_size)").alias(name)
            for name in rfm_metrics
        ),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each cohort that ordered in each month. Cohorts are defined by first order month."""
    cohort_key = ["source_system_id", "cohort_month"]
    # After the distinct, even the most active customer has only one row per calendar month.
    customer_orders = _get_customer_orders(RawZone(spark, data_dir).current)
    active_months = customer_orders.select(
        *_CUSTOMER_KEY, month_start("order_date").alias("month")
    ).distinct()
    cohort_window = Window.partitionBy(*cohort_key).orderBy("months_since")
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*_CUSTOMER_KEY))
        )
        .groupBy(
            *cohort_key,
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """Upsert monthly summaries, then return order and approximate customer counts per month, per year and overall."""
    mart = Mart(spark, mart_dir or new_scratch_path(spark, "mart"))
    mart.upsert(
        MONTHLY_ACTIVITY,
        summarise_monthly_activity(
            _get_customer_orders(RawZone(spark, data_dir).current)
        ),
    )
    return estimate_active_customers(mart.read(MONTHLY_ACTIVITY))


def summarise_monthly_activity(headers: DataFrame) -> DataFrame:
    """Build the ``MONTHLY_ACTIVITY`` rows: each month's order count and a mergeable HLL sketch of its customers."""
    return headers.groupBy(
        "source_system_id", month_label("order_date").alias("month")
    ).agg(
        F.count("*").alias("order_count"),
        distinct_sketch("customer_id").alias("customers"),
    )


def estimate_active_customers(monthly_activity: DataFrame) -> DataFrame:
    """Roll up monthly summaries per month, per year and overall, counting each customer once per period."""
    periods = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("ALL")))
    return (
        monthly_activity.withColumn("period", periods)
        .groupBy("source_system_id", "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customer_estimate"
            ),
        )
    )


def _get_customer_orders(read_table: TableReader) -> DataFrame:
    return orders.read_all_headers(read_table).filter(
        F.isnotnull("customer_id") & orders.is_in_calendar()
    )
