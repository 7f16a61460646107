"""Exploratory queries on the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import year_label
from starloom.functions.measures import gross_amount
from starloom.operators.conform import prepend_literal_columns, union_by_name
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import first_rows
from starloom.plans import orders
from starloom.sources.catalog import SYSTEMS
from starloom.sources.raw import RawZone
from starloom.sources.sql import query_sources

# Pre-aggregate orders per customer so that a high-volume customer cannot skew the join.
CUSTOMERS_AND_ORDERS_PER_COUNTRY = """
WITH customers AS (
    SELECT 'music' AS source, country, order_count
    FROM store_customers
    LEFT JOIN (SELECT customer_id, count(*) AS order_count FROM store_invoices GROUP BY 1) USING (customer_id)
    UNION ALL
    SELECT 'food' AS source, country, order_count
    FROM distributor_customers
    LEFT JOIN (SELECT customer_id, count(*) AS order_count FROM distributor_orders GROUP BY 1) USING (customer_id)
)
SELECT coalesce(country, 'N/A') AS country,
       count_if(source = 'music') AS music_customer_count,
       count_if(source = 'food') AS food_customer_count,
       coalesce(sum(order_count) FILTER (WHERE source = 'music'), 0) AS music_order_count,
       coalesce(sum(order_count) FILTER (WHERE source = 'food'), 0) AS food_order_count
FROM customers
GROUP BY 1
"""


def multi_source_sql(
    spark: SparkSession, data_dir: str, query: str = CUSTOMERS_AND_ORDERS_PER_COUNTRY
) -> DataFrame:
    """Run a SQL query across the customer and order tables of the ``store`` and ``distributor`` sources."""
    raw = RawZone(spark, data_dir)
    sources = {
        "store": {
            "customers": raw.current("music_customers"),
            "invoices": raw.current("music_invoices"),
        },
        "distributor": {
            "customers": raw.current("food_customers"),
            "orders": raw.current("food_orders"),
        },
    }
    return query_sources(spark, sources, query)


def table_preview(
    spark: SparkSession, data_dir: str, table: str = "food_order_details", rows: int = 5
) -> DataFrame:
    """Return the first rows of a table, sorted by its first column to match the source order."""
    df = RawZone(spark, data_dir).table(table)
    return df.orderBy(df[0]).limit(rows)


def gross_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum price times quantity over each source's raw order lines, before discounts and without any cleaning."""
    read_table = RawZone(spark, data_dir).current
    revenue = F.sum(gross_amount()).alias("gross_revenue")
    return union_by_name(
        prepend_literal_columns(
            orders.read_lines(read_table, system).agg(revenue),
            source_system=system.name,
        )
        for system in SYSTEMS
    )


def orders_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count food orders per year to profile the source's date range. Drops null dates but keeps implausible years."""
    dated_orders = (
        RawZone(spark, data_dir).table("food_orders").filter(F.isnotnull("order_date"))
    )
    return dated_orders.groupBy(year_label("order_date").alias("order_year")).agg(
        F.count("*").alias("order_count")
    )


def artist_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist name and title of every album that has a matching artist."""
    return _read_albums_with_artist(spark, data_dir).select(
        "artist_name", "album_title"
    )


def first_artist_albums(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the first ``count`` albums ordered by artist name, nulls first."""
    first_albums = first_rows(
        _read_albums_with_artist(spark, data_dir),
        ["artist_name", "album_id"],
        count,
        "row_no",
    )
    return first_albums.select("row_no", "artist_name", "album_title")


def albums_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count albums per artist name. Artists who share a name are counted together."""
    albums = _read_albums_with_artist(spark, data_dir).filter(
        F.isnotnull("artist_name")
    )
    return albums.groupBy("artist_name").agg(F.count("*").alias("album_count"))


def top_artists_by_albums(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` artist names by album count."""
    top_artists = first_rows(
        albums_per_artist(spark, data_dir),
        [F.desc("album_count"), "artist_name"],
        count,
        "rank_no",
    )
    return top_artists.select("rank_no", "artist_name", "album_count")


def _read_albums_with_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawZone(spark, data_dir)
    albums = raw.table("music_albums").withColumnRenamed("title", "album_title")
    artists = raw.table("artist").selectExpr(
        "lookup_id AS artist_id", "name AS artist_name"
    )
    return lookup_join(albums, artists, "artist_id", "inner")
