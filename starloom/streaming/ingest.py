"""Streaming ingestion into the lake and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.plans.incremental import upsert_live_fact
from starloom.quality.chain import build_checks, clean
from starloom.quality.rule_sets import TableRules
from starloom.sources.lake import RUN_DATE, Lake
from starloom.sources.mart import Mart, MartTable
from starloom.sources.raw import EXTRACT_DATE, LANDED_AT
from starloom.streaming.deliveries import append_to_parquet
from starloom.workspace import cleanup_materialized_on_exit

INVOICE_LINES = MartTable(
    "invoice_lines",
    {
        **dict.fromkeys(["invoice_line_id", "invoice_id", "track_id"], "bigint"),
        "unit_price": "double",
        "quantity": "int",
        LANDED_AT: "timestamp_ntz",
    },
    key=("invoice_line_id",),
    partition="invoice_line_id DIV 4000000",
)


def clean_extracts(
    extracts_df: DataFrame, rules: TableRules, lake: Lake
) -> DataStreamWriter:
    """Clean extracts, add a ``failed_checks`` count and append them to the lake, partitioned by extract date.

    Only validators count towards ``failed_checks``, and invalid rows are retained. Use a dedicated lake table for the
    stream: readers of a streaming sink see only the files that the stream wrote.
    """
    failure_flags = (
        check.failed.cast("int")
        for check in build_checks(extracts_df, rules.columns)
        if check.validates
    )
    audit_columns = {
        "failed_checks": sum(failure_flags, F.lit(0)),
        RUN_DATE: F.col(EXTRACT_DATE).cast("string"),
    }
    cleaned_df = clean(extracts_df.withColumns(audit_columns), rules.columns)
    return append_to_parquet(
        cleaned_df, lake.table_folder(rules.database, rules.table)
    ).partitionBy(RUN_DATE)


def store_deduplicated(
    df: DataFrame, mart: Mart, table: MartTable = INVOICE_LINES
) -> DataStreamWriter:
    """Deduplicate the stream into ``table`` by key, regardless of arrival delay or micro-batch boundaries.

    Each batch is compared with the existing rows in the partitions it touches. There is no watermark that could drop a
    late new row, and no growing in-memory state. Replays are idempotent because their rows are already stored.
    """
    return df.writeStream.foreachBatch(
        lambda batch_df, batch_id: mart.upsert(table, batch_df)
    )


def upsert_food_fact(lines_df: DataFrame, mart: Mart) -> DataStreamWriter:
    """Upsert incoming food order lines into the mart's live fact table.

    Headers must first be stored with ``plans.incremental.store_headers``; lines without one are dropped. The highest
    line ID is kept for each key regardless of arrival order, so late, duplicate and replayed deliveries are safe.
    """

    @cleanup_materialized_on_exit()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_live_fact(mart, batch_df)

    return lines_df.writeStream.foreachBatch(process_batch)
