"""Detect price change events in incoming product extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.sources.mart import Mart, MartTable
from starloom.sources.raw import EXTRACT_DATE

PRICE_CHANGES = MartTable(
    "price_changes",
    {
        "product_id": "bigint",
        EXTRACT_DATE: "date",
        "previous_date": "date",
        "old_price": "double",
        "new_price": "double",
    },
    key=("product_id", EXTRACT_DATE),
)

LAST_PRICES = MartTable(
    "last_prices",
    {"product_id": "bigint", EXTRACT_DATE: "date", "unit_price": "double"},
    key=("product_id",),
    version=EXTRACT_DATE,
)


def track_price_changes(extracts_df: DataFrame, mart: Mart) -> DataStreamWriter:
    """Record an event whenever a product's list price changes. Extracts must arrive in chronological order.

    The latest prices are kept in a mart table rather than streaming state, so they stay in the JVM and can be queried.
    Events are upserted by key before the prices are updated, so a replayed batch produces the same events or none.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prices_df = batch_df.select(*LAST_PRICES.columns)
        mart.upsert(
            PRICE_CHANGES,
            detect_price_changes(prices_df.unionByName(mart.read(LAST_PRICES))),
        )
        mart.upsert(LAST_PRICES, prices_df)

    return extracts_df.writeStream.foreachBatch(process_batch)


def detect_price_changes(prices_df: DataFrame) -> DataFrame:
    """Return rows whose price differs from the product's previous one. The comparison is null-safe and NaN-safe."""
    product_window = Window.partitionBy("product_id").orderBy(EXTRACT_DATE)
    return prices_df.select(
        "product_id",
        EXTRACT_DATE,
        F.lag(EXTRACT_DATE).over(product_window).alias("previous_date"),
        F.lag("unit_price").over(product_window).alias("old_price"),
        F.col("unit_price").alias("new_price"),
    ).filter("previous_date IS NOT NULL AND old_price IS DISTINCT FROM new_price")
