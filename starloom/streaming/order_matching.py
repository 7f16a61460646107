"""Join a stream of food order lines to the stream of their order headers.

Headers and lines are buffered in mart tables partitioned by order ID range, rather than in watermarked streaming state.
The result therefore depends only on the data, not on file arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import seconds_between
from starloom.operators.conform import (
    conform_to_schema,
    prepend_literal_columns,
    union_by_name,
)
from starloom.operators.ranges import range_partitioned_join
from starloom.plans.incremental import store_headers
from starloom.plans.schema import ORDER_HEADERS, ORDER_RANGE, ORDERS_PER_PARTITION
from starloom.sources.mart import Mart, MartTable
from starloom.sources.raw import LANDED_AT
from starloom.workspace import cleanup_materialized_on_exit

_DELIVERED_LINE_COLUMNS = {
    "line_id": "bigint",
    "batch": "string",
    "order_id": "bigint",
    LANDED_AT: "timestamp_ntz",
    "copies": "bigint",
}

# Duplicates of a line within a batch share one row. Lines with a null order ID are partitioned by line ID.
LINE_MATCHES = MartTable(
    "line_matches",
    {
        **_DELIVERED_LINE_COLUMNS,
        "has_header": "boolean",
        "matched": "boolean",
        "customer_id": "string",
        "order_date": "timestamp_ntz",
    },
    key=("line_id", "batch"),
    partition=f"coalesce(string({ORDER_RANGE}), 'line_' || (line_id DIV {ORDERS_PER_PARTITION}))",
)

_COPIES_PER_PAGE = 4096


def match_lines(
    lines_df: DataFrame, headers_df: DataFrame, mart: Mart, within_hours: int = 48
) -> DataStreamWriter:
    """Store each line, marking it matched and adding the customer and date if its order landed ``within_hours`` of it.

    A line with no header is stored immediately as unmatched and re-evaluated when the header arrives.
    Skewed order IDs are detected and redistributed in each batch. Read the result with ``read_matched_lines``.
    """

    @cleanup_materialized_on_exit()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_headers_df = batch_df.filter("is_header")
        store_headers(mart, new_headers_df)

        # The query ID is persisted in the checkpoint, so a replayed batch has the same key and overwrites its own rows.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_columns = {"batch": F.lit(f"{query_id}/{batch_id}"), "copies": F.lit(1)}
        new_lines_df = conform_to_schema(
            batch_df.filter("NOT is_header"), _DELIVERED_LINE_COLUMNS, batch_columns
        )
        pending_df = (
            mart.read(LINE_MATCHES, near=new_headers_df)
            .filter("NOT has_header")
            .select(*_DELIVERED_LINE_COLUMNS)
        )
        candidates_df = prepend_literal_columns(new_lines_df, is_new=True).union(
            prepend_literal_columns(pending_df, is_new=False)
        )
        mart.upsert(
            LINE_MATCHES,
            _join_lines_to_headers(
                candidates_df,
                mart.read(ORDER_HEADERS, near=candidates_df),
                within_hours,
            ),
        )

    return union_by_name(
        [
            prepend_literal_columns(lines_df, is_header=False),
            prepend_literal_columns(headers_df, is_header=True),
        ]
    ).writeStream.foreachBatch(process_batch)


def read_matched_lines(mart: Mart) -> DataFrame:
    """Return every delivered line, including duplicates, with ``matched`` and the matched order's customer and date."""
    # Explode duplicates in pages so that a high duplicate count never builds one huge array.
    page_end = F.least(F.col("page") + _COPIES_PER_PAGE - 1, "copies")
    return (
        mart.read(LINE_MATCHES)
        .withColumn(
            "page", F.explode(F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_PAGE)))
        )
        .withColumn("copy", F.explode(F.sequence("page", page_end)))
        .select("line_id", "order_id", "matched", "customer_id", "order_date")
    )


def _count_line_occurrences(lines_df: DataFrame, order: list[str]) -> DataFrame:
    """Count each line's occurrences, grouping new and pending lines separately so replays are not double-counted."""
    return lines_df.groupBy(*order, "line_id", "batch", LANDED_AT, "is_new").agg(
        F.sum("copies").alias("copies")
    )


def _join_lines_to_headers(
    lines_df: DataFrame, headers_df: DataFrame, within_hours: int
) -> DataFrame:
    headers_df = headers_df.withColumnRenamed(LANDED_AT, "header_at")
    joined_df = range_partitioned_join(
        lines_df, headers_df, "order_id", "left", reduce_rows=_count_line_occurrences
    )
    is_matched = F.coalesce(
        F.abs(seconds_between(LANDED_AT, "header_at")) <= within_hours * 3600,
        F.lit(False),
    )
    match_columns = {
        "has_header": F.isnotnull("header_at"),
        "matched": is_matched,
        "customer_id": F.when(is_matched, F.col("customer_id")),
        "order_date": F.when(is_matched, F.col("order_date")),
    }
    return conform_to_schema(joined_df, LINE_MATCHES.columns, match_columns)
