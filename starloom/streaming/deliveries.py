"""Stream the Parquet files that source systems deliver to an inbox directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

# A stream cannot infer its schema before any files arrive, so each streamed table has an explicit schema.
DELIVERY_SCHEMAS = {
    "music_customers": (
        "customer_id bigint, first_name string, last_name string, company string, address string, city string, "
        "state string, country string, postal_code string, phone string, fax string, email string, "
        "support_rep_id bigint, extract_date date"
    ),
    "music_invoices": (
        "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, total double, landed_at timestamp_ntz"
    ),
    "music_invoice_lines": (
        "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price double, quantity int, "
        "landed_at timestamp_ntz"
    ),
    "food_orders": (
        "order_id bigint, customer_id string, employee_id bigint, order_date timestamp_ntz, landed_at timestamp_ntz"
    ),
    "food_order_details": (
        "line_id bigint, order_id bigint, product_id bigint, unit_price double, quantity int, discount double, "
        "landed_at timestamp_ntz"
    ),
    "food_products": (
        "product_id bigint, product_name string, supplier_id bigint, category_id bigint, unit_price double, "
        "extract_date date"
    ),
}


def read_delivery_stream(
    spark: SparkSession, inbox_dir: str, table: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the files arriving in ``<inbox_dir>/<table>`` as a stream, oldest first.

    ``bytes_per_batch`` limits the micro-batch size when processing a backlog.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMAS[table])
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(f"{inbox_dir}/{table}")


def append_to_parquet(df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append to a directory exactly once. Read from its root so the metadata log excludes files of failed batches."""
    return df.writeStream.format("parquet").option("path", output_dir)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the job's last run, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
