"""Orders from both source systems in a common schema with natural keys, used to build the fact table and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, in_date_range
from starloom.functions.keys import hash_key, numeric_foreign_key, prefixed_key
from starloom.functions.measures import sales_amount, sum_or_zero
from starloom.functions.missing import UNKNOWN
from starloom.operators.conform import (
    conform_to_schema,
    prepend_literal_columns,
    column_or_default,
    union_by_name,
)
from starloom.operators.dedupe import keep_last
from starloom.operators.joins import lookup_join
from starloom.operators.ranges import Reduction, range_partitioned_join
from starloom.operators.sizing import fits_broadcast
from starloom.plans.schema import (
    CALENDAR_END,
    CALENDAR_START,
    FACT_ORDERS,
    LIVE_FACT_ORDERS,
)
from starloom.sources.catalog import MUSIC, SYSTEMS, SourceSystem, TableReader

ORDER_KEY = ["source_system_id", "order_id"]
LINE_KEY = [*ORDER_KEY, "product_id"]
LINE_MEASURES = ["unit_price", "quantity", "discount"]


def read_headers(tables: TableReader, system: SourceSystem) -> DataFrame:
    """Return one row per order, with ``source_system_id``, ``order_id``, string ``customer_id`` and ``order_date``."""
    if system == MUSIC:
        orders = tables("music_invoices").withColumnsRenamed(
            {"invoice_id": "order_id", "invoice_date": "order_date"}
        )
    else:
        orders = tables("food_orders")
    return prepend_literal_columns(orders, source_system_id=system.id).withColumn(
        "customer_id", F.col("customer_id").cast("string")
    )


def read_headers_with_seller(tables: TableReader, system: SourceSystem) -> DataFrame:
    """Return headers with ``employee_id``. Music invoices have no seller, so the customer's current rep is used."""
    if system != MUSIC:
        return read_headers(tables, system)
    customers = tables("music_customers")
    rep_id = column_or_default(customers, "support_rep_id").alias("employee_id")
    customer_reps = customers.select(F.col("customer_id").cast("string"), rep_id)
    return lookup_join(read_headers(tables, MUSIC), customer_reps, "customer_id")


def read_all_headers(tables: TableReader) -> DataFrame:
    return union_by_name(read_headers(tables, system) for system in SYSTEMS)


def read_lines(tables: TableReader, system: SourceSystem) -> DataFrame:
    """Return order lines, including duplicates, with their key, ``line_id`` and measures. Music has no discounts."""
    if system == MUSIC:
        column_mapping = {
            "invoice_line_id": "line_id",
            "invoice_id": "order_id",
            "track_id": "product_id",
        }
        lines = tables("music_invoice_lines").withColumnsRenamed(column_mapping)
    else:
        lines = tables("food_order_details")
    return prepend_literal_columns(lines, source_system_id=system.id).withColumn(
        "discount", column_or_default(lines, "discount", 0.0)
    )


def read_all_lines(
    tables: TableReader, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    return union_by_name(read_lines(tables, system) for system in systems)


def get_latest_lines(lines: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the latest line (highest ``line_id``) for each order and product, with its ``amount``.

    Rows sharing a line id are duplicates, so each measure can be selected independently. This allows a hash
    aggregate over fixed-width values and avoids a sort. ``extra_keys`` lists additional grouping columns to keep,
    which must be functionally dependent on the order.
    """
    group_keys = dict.fromkeys([*extra_keys, *LINE_KEY])
    latest_lines = lines.groupBy(*group_keys).agg(
        *(F.max_by(name, "line_id").alias(name) for name in LINE_MEASURES)
    )
    return latest_lines.withColumn("amount", sales_amount())


def get_mart_lines(
    tables: TableReader, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Return the latest lines that have a matching order: exactly those a keyed load stores in the fact table."""
    lines = read_all_lines(tables, systems)
    orders = union_by_name(
        read_headers(tables, system).select(*ORDER_KEY) for system in systems
    )
    return lookup_join(
        get_latest_lines(lines), orders, ORDER_KEY, "inner", keys_like=lines
    )


def aggregate_order_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``orders`` that have lines, with their ``line_count`` and ``net_sales``.

    Lines are aggregated before joining to headers, so the join is one-to-one regardless of order size.
    """
    return (
        get_latest_lines(lines)
        .groupBy(*ORDER_KEY)
        .agg(F.count("*").alias("line_count"), sum_or_zero("amount").alias("net_sales"))
        .join(orders, ORDER_KEY)
    )


def is_in_calendar() -> Column:
    """Check whether ``order_date`` is in the date dimension. Sources contain placeholder dates far outside it."""
    return in_date_range("order_date", CALENDAR_START, CALENDAR_END)


def build_warehouse_key(natural_key: str) -> Column:
    """Prefix a natural key according to the row's ``source_system_id``, or return ``UNKNOWN`` for a null key."""
    prefixed_keys = (
        F.when(
            F.col("source_system_id") == s.id, prefixed_key(s.key_prefix, natural_key)
        )
        for s in SYSTEMS
    )
    return F.coalesce(*prefixed_keys, F.lit(UNKNOWN))


def join_headers(lines: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Join lines to their order's customer, date and seller. In a left join, orphans have a null ``has_header``."""
    if not fits_broadcast(_select_header_columns(orders)) and not fits_broadcast(lines):
        return join_headers_by_range(lines, orders, how)
    return lookup_join(
        lines,
        _select_header_columns(orders).withColumn("has_header", F.lit(True)),
        "order_id",
        how,
    )


def join_headers_by_range(
    lines: DataFrame, orders: DataFrame, how: str = "inner", **reductions: Reduction
) -> DataFrame:
    """Join lines to headers like ``join_headers``, assigning each task a few order id ranges.

    ``reductions`` are passed to ``range_partitioned_join``.
    """
    headers = _select_header_columns(orders).withColumn("has_header", F.lit(True))
    return range_partitioned_join(lines, headers, "order_id", how, **reductions)


def _select_header_columns(orders: DataFrame) -> DataFrame:
    employee_id = (
        column_or_default(orders, "employee_id").cast("bigint").alias("employee_id")
    )
    return orders.select("order_id", "customer_id", "order_date", employee_id)


def build_fact_columns(system: SourceSystem) -> dict[str, Column]:
    """Return the fact table's derived columns as expressions over lines joined to their headers."""
    keys = {
        "source_system_id": F.lit(system.id),
        "source_order_id": prefixed_key(system.key_prefix, "order_id", UNKNOWN),
        "product_id": prefixed_key(system.key_prefix, "product_id", UNKNOWN),
    }
    return {
        **keys,
        "sales_key": hash_key(*(keys[name] for name in FACT_ORDERS.key)),
        "date_key": date_key("order_date"),
        "customer_id": prefixed_key(system.key_prefix, "customer_id", UNKNOWN),
        "employee_id": numeric_foreign_key(system.key_prefix, "employee_id", UNKNOWN),
        "sales_amount": sales_amount(),
    }


def build_fact_rows(lines_with_header: DataFrame, system: SourceSystem) -> DataFrame:
    """Build one fact row per line, keeping ``line_id`` so a keyed load can deduplicate rows that share a key."""
    return conform_to_schema(
        lines_with_header, LIVE_FACT_ORDERS.columns, build_fact_columns(system)
    )


def build_deduplicated_fact_rows(
    lines: DataFrame, orders: DataFrame, system: SourceSystem
) -> DataFrame:
    """Build exactly one fact row per existing order and product, even if either input contains duplicates.

    Lines are deduplicated on their numeric ids before any string keys are built. Each task holds a few order id
    ranges, so the mart can write the rows without repartitioning.
    """
    headers = _select_header_columns(orders)
    joined = range_partitioned_join(
        lines,
        headers,
        "order_id",
        reduce_rows=get_latest_lines,
        reduce_lookup=keep_last,
    )
    return conform_to_schema(joined, FACT_ORDERS.columns, build_fact_columns(system))
