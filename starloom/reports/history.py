"""Change history of music customers across extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import to_day
from starloom.functions.keys import prefixed_key
from starloom.functions.missing import UNKNOWN
from starloom.operators.changes import as_of_join, diff_extracts, build_scd2_history
from starloom.operators.joins import lookup_join
from starloom.sources.catalog import MUSIC
from starloom.sources.raw import EXTRACT_DATE, RawZone, get_latest_extract
from starloom.sources.versions import VersionedFolder
from starloom.workspace import new_scratch_path

TRACKED_COLUMNS = ("company", "address", "city", "country", "support_rep_id")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of customer inserts, updates and deletes by diffing consecutive full extracts."""
    return diff_extracts(
        RawZone(spark, data_dir).table("music_customers"), ["customer_id"], EXTRACT_DATE
    )


def customer_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 customer history: one row per customer version, with its validity dates."""
    extracts = RawZone(spark, data_dir).table("music_customers")
    history = build_scd2_history(
        extracts, ["customer_id"], TRACKED_COLUMNS, EXTRACT_DATE
    )
    target = VersionedFolder(
        spark, target_dir or new_scratch_path(spark, "customer_history")
    )
    target.write(history)
    return target.read(history.schema)


def point_in_time_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the support rep as of each invoice date with the current rep, whom the fact table credits."""
    raw = RawZone(spark, data_dir)
    invoices = raw.table("music_invoices").select(
        "invoice_id", "customer_id", "invoice_date"
    )
    reps = raw.table("music_customers").select(
        "customer_id", "support_rep_id", EXTRACT_DATE
    )
    invoices_with_rep = as_of_join(
        invoices, reps, ["customer_id"], to_day("invoice_date"), EXTRACT_DATE
    )
    as_of_rep = prefixed_key(MUSIC.key_prefix, "support_rep_id", UNKNOWN)
    current_rep = prefixed_key(MUSIC.key_prefix, "support_rep_id_now", UNKNOWN)
    return lookup_join(
        invoices_with_rep,
        get_latest_extract(reps),
        "customer_id",
        suffix="_now",
        keys_like=invoices,
    ).select(
        "invoice_id",
        F.col(EXTRACT_DATE).alias("extract_used"),
        as_of_rep.alias("rep_then"),
        current_rep.alias("rep_now"),
        (as_of_rep != current_rep).alias("reassigned"),
    )
