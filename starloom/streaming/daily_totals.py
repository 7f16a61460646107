"""Streaming daily aggregations.

These jobs use no watermark. State is one row per calendar day regardless of input volume, and a single far-future date
would advance a watermark far enough to drop all subsequent valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.dates import to_day, seconds_between
from starloom.functions.measures import sum_or_zero
from starloom.functions.missing import nan_to_null
from starloom.quality.chain import build_checks
from starloom.quality.rules import ColumnRules, Rule, is_positive, not_null
from starloom.sources.mart import Mart, MartTable
from starloom.sources.raw import LANDED_AT

DAILY_SALES = MartTable(
    "daily_sales",
    {
        "sales_day": "date",
        "invoice_count": "bigint",
        "billed": "double",
        "late_count": "bigint",
    },
    key=("sales_day",),
)

DAILY_QUALITY = MartTable(
    "daily_quality",
    {
        "landed_day": "date",
        **dict.fromkeys(
            ["row_count", "null_rows", "negative_rows", "dirty_rows"], "bigint"
        ),
        "alert": "boolean",
    },
    key=("landed_day",),
)

_LATE_AFTER_SECONDS = 7 * 24 * 3600


def track_daily_sales(invoices_df: DataFrame, mart: Mart) -> DataStreamWriter:
    """Maintain the count and billed total per invoice date in the mart, updating past days as late invoices arrive."""
    totals_df = (
        invoices_df.filter(F.isnotnull("invoice_date"))
        .groupBy(to_day("invoice_date").alias("sales_day"))
        .agg(
            F.count("*").alias("invoice_count"),
            sum_or_zero(nan_to_null(F.col("total"))).alias("billed"),
            F.count_if(
                seconds_between("invoice_date", LANDED_AT) > _LATE_AFTER_SECONDS
            ).alias("late_count"),
        )
    )
    return _upsert_changed_days(totals_df, mart, DAILY_SALES)


def monitor_quality(
    df: DataFrame, rules: ColumnRules, mart: Mart, alert_percent: int = 2
) -> DataStreamWriter:
    """Maintain invalid row counts per landing day in the mart, flagging failure rates above ``alert_percent``."""
    validations = [check for check in build_checks(df, rules) if check.validates]

    def count_failed_rows(rule: Rule | None = None) -> Column:
        return F.count_if(
            F.lit(True).isin(
                [check.failed for check in validations if rule in (None, check.rule)]
            )
        )

    counts_df = df.groupBy(to_day(LANDED_AT).alias("landed_day")).agg(
        F.count("*").alias("row_count"),
        count_failed_rows(not_null).alias("null_rows"),
        count_failed_rows(is_positive).alias("negative_rows"),
        count_failed_rows().alias("dirty_rows"),
    )
    flagged_df = counts_df.withColumn(
        "alert", F.col("dirty_rows") * 100 > F.col("row_count") * alert_percent
    )
    return _upsert_changed_days(flagged_df, mart, DAILY_QUALITY)


def _upsert_changed_days(
    totals_df: DataFrame, mart: Mart, table: MartTable
) -> DataStreamWriter:
    # Each micro-batch contains full totals rather than deltas, so replays are idempotent.
    return totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: mart.upsert(table, batch_df)
    )
