"""Individual staging steps between the sources and the star schema, for tracing the lineage of warehouse values.

Each query takes a SparkSession and the raw data directory, and returns a step's input alongside its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starloom.functions.dates import calendar_parts, date_key, to_day, parse_date
from starloom.functions.keys import numeric_foreign_key, padded_key, prefixed_key
from starloom.functions.measures import gross_amount, sales_amount, sum_or_zero
from starloom.functions.missing import NOT_APPLICABLE, UNKNOWN
from starloom.functions.text import full_name, split_name
from starloom.operators.conform import (
    columns_of_type,
    conform_to_schema,
    fill_missing_text,
    prepend_literal_columns,
    union_by_name,
)
from starloom.operators.sizing import estimate_task_count
from starloom.plans import orders
from starloom.plans.schema import FACT_ORDERS
from starloom.plans.star import StarSchema, with_lookup_name
from starloom.plans.unified import union_raw_customers
from starloom.sources.catalog import FOOD, MUSIC
from starloom.sources.raw import RawZone


def customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each current customer's source system id to their warehouse key."""
    raw = RawZone(spark, data_dir)
    return union_by_name(
        raw.current(table).select(
            F.lit(system.name).alias("source_system"),
            F.col("customer_id").cast("string").alias("source_customer_id"),
            prefixed_key(system.key_prefix, "customer_id").alias("customer_id"),
        )
        for system, table in ((MUSIC, "music_customers"), (FOOD, "food_customers"))
    )


def support_rep_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current music customer's support rep foreign key, or ``N/A`` if they have no rep."""
    rep_key = numeric_foreign_key(
        MUSIC.key_prefix, "support_rep_id", NOT_APPLICABLE
    ).alias("support_rep_key")
    return (
        RawZone(spark, data_dir)
        .current("music_customers")
        .select("customer_id", "support_rep_id", rep_key)
    )


def padded_seller_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food order's fixed-width employee key, as used by a full rebuild."""
    seller_key = padded_key(FOOD.padded_key_prefix, "employee_id").alias("employee_key")
    return (
        RawZone(spark, data_dir)
        .table("food_orders")
        .select("order_id", "employee_id", seller_key)
    )


def sales_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct fact keys, distinct hashes and collisions. With no collisions, ``sales_key`` is a valid row id."""
    tables = RawZone(spark, data_dir).current
    keys = StarSchema(spark, tables).order_lines().select("sales_key", *FACT_ORDERS.key)
    # Both counts share one shuffle on the hash. The partition count scales with the line count to bound task size.
    keys = keys.repartition(
        estimate_task_count(keys, orders.read_all_lines(tables).count()), "sales_key"
    ).distinct()
    keys_per_hash = keys.groupBy("sales_key").agg(F.count("*").alias("keys"))
    counts = keys_per_hash.agg(
        sum_or_zero("keys").alias("key_count"), F.count("*").alias("hash_count")
    )
    return counts.withColumn("collisions", F.col("key_count") - F.col("hash_count"))


def contact_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each current food customer's contact name into first and last names."""
    first_name, last_name = split_name("contact_name", missing=UNKNOWN)
    customers = RawZone(spark, data_dir).current("food_customers")
    return customers.select(
        "customer_id",
        "contact_name",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
    )


def customer_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each current music customer's first and last names into a full name."""
    customers = RawZone(spark, data_dir).current("music_customers")
    return customers.select(
        "customer_id",
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
    )


def parsed_employee_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food employees' raw date strings and parsed dates. Unparseable dates become null."""
    return (
        RawZone(spark, data_dir)
        .table("food_employees")
        .select(
            "employee_id",
            *(
                F.col(name).alias(f"{name}_text")
                for name in ("birth_date", "hire_date")
            ),
            *(parse_date(name).alias(name) for name in ("birth_date", "hire_date")),
        )
    )


def order_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date key of every order in both sources."""
    headers = orders.read_all_headers(RawZone(spark, data_dir).current)
    return headers.select(
        *orders.ORDER_KEY, "order_date", date_key("order_date").alias("date_key")
    )


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and calendar attributes of each order date, even outside the date dimension's range."""
    dated_orders = orders.read_all_headers(RawZone(spark, data_dir).current).filter(
        F.isnotnull("order_date")
    )
    daily_counts = dated_orders.groupBy(to_day("order_date").alias("full_date")).agg(
        F.count("*").alias("order_count")
    )
    return daily_counts.withColumns(calendar_parts("full_date"))


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount of each raw food order line before and after its discount."""
    amounts = gross_amount().alias("gross_amount"), sales_amount().alias("sales_amount")
    return (
        RawZone(spark, data_dir)
        .table("food_order_details")
        .select("line_id", *orders.LINE_MEASURES, *amounts)
    )


def conformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the raw order lines of both sources to a common schema with string order and product ids."""
    target_schema = {
        "source_system_id": "int",
        "line_id": "bigint",
        "order_id": "string",
        "product_id": "string",
        "unit_price": "double",
        "quantity": "int",
        "discount": "double",
    }
    return conform_to_schema(
        orders.read_all_lines(RawZone(spark, data_dir).current), target_schema
    )


def filled_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the music employees with null strings filled with ``N/A``. Null dates and manager ids stay null."""
    return fill_missing_text(RawZone(spark, data_dir).table("music_employees"))


def numeric_track_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric track columns, which are the input to outlier checks."""
    tracks = RawZone(spark, data_dir).table("music_tracks")
    return tracks.select(*columns_of_type(tracks, NumericType))


def stacked_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the employees of both sources by their original column names, showing which columns are source-specific."""
    raw = RawZone(spark, data_dir)
    parsed_dates = {name: parse_date(name) for name in ("birth_date", "hire_date")}
    return union_by_name(
        prepend_literal_columns(
            raw.table(table).withColumns(parsed_dates), source_system=system.name
        )
        for system, table in ((MUSIC, "music_employees"), (FOOD, "food_employees"))
    )


def stacked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current customers of both sources in a common schema, without cleaning or a surrogate key."""
    return union_raw_customers(RawZone(spark, data_dir).current)


def tracks_with_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every track with its genre name, which is null if the genre id is missing or unmatched."""
    tables = RawZone(spark, data_dir).current
    return with_lookup_name(tables("music_tracks"), tables, "genre").select(
        "track_id", "name", "genre_id", "genre_name"
    )


def products_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current food product with its category and supplier names."""
    tables = RawZone(spark, data_dir).current
    enriched_df = with_lookup_name(
        with_lookup_name(tables("food_products"), tables, "category"),
        tables,
        "supplier",
    )
    return enriched_df.select(
        "product_id", "product_name", "category_name", "supplier_name"
    )


def invoices_with_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice with the employee the fact table attributes it to: the customer's current support rep."""
    invoices = orders.read_headers_with_seller(RawZone(spark, data_dir).current, MUSIC)
    return invoices.select("order_id", "customer_id", "order_date", "employee_id")


def lines_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw food order lines to their headers, dropping orphan lines and orders without lines."""
    tables = RawZone(spark, data_dir).current
    joined = orders.join_headers(
        orders.read_lines(tables, FOOD), orders.read_headers(tables, FOOD)
    )
    return joined.select(
        "line_id", "order_id", "product_id", "customer_id", "employee_id", "order_date"
    )
