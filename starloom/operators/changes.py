"""Change data capture between full table snapshots. Keys must be unique within each snapshot.

A key therefore has at most one row per extract, which bounds the size of every window partition in this module.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import column
from starloom.functions.keys import hash_key
from starloom.operators.conform import literal_frame
from starloom.operators.joins import lookup_join
from starloom.operators.sizing import fits_broadcast, estimate_task_count
from starloom.workspace import materialize, materialize_with_metric

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

_BUCKETS_PER_GROUP = 4096
_KEY_BLOCKS_PER_GROUP = 65_536
_MAX_BROADCAST_BUCKETS = 1_000_000


class DiffCandidates(NamedTuple):
    """The rows that still need a row-level comparison, and the number of rows pruned as identical on both sides."""

    old: DataFrame
    new: DataFrame
    equal_rows: int = 0


class SnapshotComparison(NamedTuple):
    """The result of comparing two snapshots group by group.

    ``unchanged`` groups have no inserts or updates. ``superseded`` groups have changes and are mostly covered by the
    new snapshot. ``vanished`` holds the old rows of superseded groups whose keys are missing from the new snapshot,
    or is None if there can be no such rows.
    """

    unchanged: frozenset[str]
    superseded: frozenset[str]
    vanished: DataFrame | None = None


def prune_unchanged_buckets(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    group: Column,
    *,
    keep_vanished: bool = True,
) -> DiffCandidates:
    """Drop the hash buckets whose row count and 63-bit digest match on both sides, without shuffling the input rows.

    ``group`` must be the same for all rows of a key. Groups are bucketed separately, so a heavily changed group does
    not prevent pruning in the others. If ``keep_vanished`` is false, buckets with no rows in ``new`` are also dropped.
    """
    if fits_broadcast(old):
        return DiffCandidates(old, new)
    bucket = F.xxhash64(
        group, F.pmod(F.xxhash64(*map(column, key)), F.lit(_BUCKETS_PER_GROUP))
    )
    digest_cols = bucket.alias("_bucket"), hash_key(*map(column, old.columns)).alias(
        "content"
    )
    digests = (
        old.select(*digest_cols, F.lit(False).alias("is_new"))
        .union(new.select(*digest_cols, F.lit(True)))
        .groupBy("_bucket")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_new").alias("new_rows"),
            F.bit_xor("content").alias("content"),
        )
    )
    is_changed = F.expr("rows != 2 * new_rows OR content != 0")
    is_candidate = is_changed if keep_vanished else is_changed & (F.col("new_rows") > 0)
    metrics = F.array(
        F.count_if(is_candidate),
        F.coalesce(F.sum(F.when(~is_changed, F.col("new_rows"))), F.lit(0)),
    )
    digests, (candidate_count, equal_rows) = materialize_with_metric(digests, metrics)
    if candidate_count > _MAX_BROADCAST_BUCKETS:
        return DiffCandidates(old, new)
    buckets = F.broadcast(digests.filter(is_candidate).select("_bucket"))
    return DiffCandidates(
        *(
            side.join(buckets, bucket == F.col("_bucket"), "left_semi")
            for side in (old, new)
        ),
        equal_rows,
    )


def compare_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str], group: Column
) -> SnapshotComparison:
    """Find the groups that ``new`` leaves unchanged or supersedes with a nearly full snapshot.

    Keys in ``new`` must be unique and non-null. Keys that differ only in the last two characters of their first column
    share a bucket. Rows are shuffled only for buckets whose key count or 63-bit key digest differs, so updates to
    non-key columns add no shuffle cost, however they are distributed.
    """
    leading_key = column(key[0]).cast("string")
    prefix_hash = F.xxhash64(F.left(leading_key, F.length(leading_key) - 2))
    bucket = F.xxhash64(group, F.pmod(prefix_hash, F.lit(_KEY_BLOCKS_PER_GROUP)))
    digest_cols = (
        group,
        bucket,
        hash_key(*map(column, key)),
        hash_key(*map(column, old.columns)),
    )
    counts = F.expr("count_if(NOT is_new) AS old_rows"), F.expr(
        "count_if(is_new) AS new_rows"
    )
    digests = materialize(
        old.select(*digest_cols, F.lit(False))
        .union(new.select(*digest_cols, F.lit(True)))
        .toDF("name", "_bucket", "key", "content", "is_new")
        .groupBy("name", "_bucket")
        .agg(
            *counts,
            F.bit_xor("key").alias("key"),
            F.bit_xor("content").alias("content"),
        )
        .withColumn("same_keys", F.expr("old_rows = new_rows AND key = 0"))
        .withColumn("doubtful", F.expr("old_rows > 0 AND NOT same_keys"))
    )
    agg_exprs = (
        "every(new_rows = 0 OR (same_keys AND content = 0)) AS unchanged",
        "any(new_rows > old_rows OR (new_rows = old_rows AND content != 0)) AS changed",
        "2 * sum(least(old_rows, new_rows)) > sum(old_rows) AS repeated",
        "count_if(doubtful) AS doubtful_buckets",
        "sum(if(doubtful, old_rows + new_rows, 0)) AS doubtful_rows",
        "sum(old_rows + new_rows) AS all_rows",
    )
    group_stats = digests.groupBy("name").agg(*map(F.expr, agg_exprs)).collect()
    superseded = {row.name: row for row in group_stats if row.changed and row.repeated}
    comparison = SnapshotComparison(
        frozenset(row.name for row in group_stats if row.unchanged),
        frozenset(superseded),
    )
    bucket_count = sum(row.doubtful_buckets for row in superseded.values())
    if not bucket_count:
        return comparison
    if bucket_count <= _MAX_BROADCAST_BUCKETS:
        buckets = F.broadcast(
            digests.filter(F.col("doubtful") & F.col("name").isin(*superseded)).select(
                "_bucket"
            )
        )
        sides = [
            side.join(buckets, bucket == F.col("_bucket"), "left_semi")
            for side in (old, new)
        ]
        row_count = sum(row.doubtful_rows for row in superseded.values())
    else:
        sides = [side.filter(group.isin(*superseded)) for side in (old, new)]
        row_count = sum(row.all_rows for row in superseded.values())
    old_subset, new_subset = (
        side.repartition(estimate_task_count(old, row_count), *map(column, key))
        for side in sides
    )
    missing_rows = old_subset.join(
        new_subset.select(*map(column, key)).hint("merge"), list(key), "left_anti"
    )
    return comparison._replace(vanished=missing_rows.select(*map(column, old.columns)))


def count_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single row counting the keys inserted, updated, unchanged and deleted between ``old`` and ``new``."""
    row = F.struct(*(column(name) for name in old.columns if name not in key))
    joined = old.select(*key, row.alias("old")).join(
        new.select(*key, row.alias("new")), list(key), "full"
    )
    return joined.selectExpr(
        "count_if(old IS NULL) AS inserted_rows",
        "count_if(old != new) AS updated_rows",
        "count_if(old = new) AS unchanged_rows",
        "count_if(new IS NULL) AS vanished_rows",
    )


def diff_extracts(extracts: DataFrame, key: Sequence[str], date_col: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive extracts, with the changed columns of each update.

    All dates share one shuffle: each row emits its own insert or update, and a delete if the next extract lacks its key.
    """
    value_cols = [
        name for name in extracts.columns if name not in key and name != date_col
    ]
    window = Window.partitionBy(*key).orderBy(date_col)
    changed_cols = (
        F.when(~column(name).eqNullSafe(F.lag(column(name)).over(window)), name)
        for name in value_cols
    )
    flagged = _with_neighbouring_dates(extracts, date_col).select(
        *key,
        date_col,
        "_next_date",
        F.concat_ws(",", *changed_cols).alias("_changed"),
        F.isnotnull("_previous_date").alias("_has_predecessor"),
        F.lag(date_col)
        .over(window)
        .eqNullSafe(F.col("_previous_date"))
        .alias("_was_there"),
        F.lead(date_col).over(window).eqNullSafe(F.col("_next_date")).alias("_stays"),
    )

    def build_event(
        condition: str,
        event_date_col: str,
        change_type: str,
        columns: Column = F.lit(None).cast("string"),
    ) -> Column:
        fields = (
            F.col(event_date_col).alias(date_col),
            F.lit(change_type).alias("change_type"),
            columns.alias("changed_columns"),
        )
        return F.when(F.expr(condition), F.struct(*fields))

    events = F.array(
        build_event("NOT _was_there", date_col, INSERTED),
        build_event(
            "_was_there AND _has_predecessor AND _changed != ''",
            date_col,
            UPDATED,
            F.col("_changed"),
        ),
        build_event("NOT _stays", "_next_date", DELETED),
    )
    return flagged.select(*key, F.inline(F.array_compact(events)))


def build_scd2_history(
    extracts: DataFrame, key: Sequence[str], tracked_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per key and run of consecutive extracts with equal tracked values.

    ``valid_to`` is exclusive and null for the current version. A version is closed when its key is missing from an
    extract, and a new one starts if the key reappears.
    """
    window = Window.partitionBy(*key).orderBy(date_col)
    values = F.struct(*tracked_cols)
    is_unchanged = (F.lag(date_col).over(window) == F.col("_previous_date")) & (
        F.lag(values).over(window) == values
    )
    return (
        _with_neighbouring_dates(
            extracts.select(*key, *tracked_cols, date_col), date_col
        )
        .withColumn("_starts", ~F.coalesce(is_unchanged, F.lit(False)))
        .withColumn("version_no", F.count_if("_starts").over(window).cast("int"))
        .groupBy(*key, "version_no", *tracked_cols)
        .agg(
            F.min(date_col).alias("valid_from"),
            F.max_by("_next_date", date_col).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def as_of_join(
    events: DataFrame,
    extracts: DataFrame,
    key: Sequence[str],
    as_of: Column,
    date_col: str,
) -> DataFrame:
    """Join each event to its key's latest extract row on or before ``as_of``, or to the earliest if all are later.

    Returns exactly one row per event. The extract's columns are null if ``as_of`` is null or no extract has the key.
    """
    window = Window.partitionBy(*key).orderBy(date_col)
    intervals = extracts.select(
        *key,
        F.struct(*(column(name) for name in extracts.columns if name not in key)).alias(
            "_row"
        ),
        F.when(F.lag(date_col).over(window).isNotNull(), F.col(date_col)).alias(
            "_from"
        ),
        F.lead(date_col).over(window).alias("_until"),
    )
    # A key's validity intervals cover all dates without overlap. Events with a null date match the first interval,
    # and unmatched events pass the filter because both bounds are null.
    in_interval = (F.isnull("_from") | (as_of >= F.col("_from"))) & F.coalesce(
        as_of < F.col("_until"), F.lit(True)
    )
    joined = (
        lookup_join(events, intervals, key)
        .filter(in_interval)
        .withColumn("_row", F.when(as_of.isNotNull(), F.col("_row")))
    )
    return joined.select(*map(column, events.columns), "_row.*")


def _with_neighbouring_dates(extracts: DataFrame, date_col: str) -> DataFrame:
    dates = sorted(row[0] for row in extracts.select(date_col).distinct().collect())
    rows = zip(dates, [None, *dates], [*dates[1:], None])
    date_lookup = literal_frame(
        extracts.sparkSession,
        rows,
        f"{date_col} date, _previous_date date, _next_date date",
    )
    return extracts.join(F.broadcast(date_lookup), date_col)
