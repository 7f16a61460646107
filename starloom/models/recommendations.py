"""Track recommendations based on groups of customers with similar purchases.

Groups are found by label propagation on the bipartite customer-track graph, seeded with locally best-selling tracks,
so the number of groups grows with the data. Every step is a join and an aggregation over the purchases, which avoids
both a per-customer self-join of tracks and scoring each customer against the whole catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import midnight
from starloom.operators.conform import prepend_literal_columns, union_by_name
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import first_rows_per_group, with_running_totals
from starloom.operators.sizing import get_shuffle_partitions
from starloom.sources.raw import RawZone
from starloom.workspace import materialize

_PURCHASE = ["customer_id", "track_id"]
_GLOBAL_GROUP = 0
_POSITIONS_PER_PAGE = 4096


def track_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1), top_k: int = 10
) -> DataFrame:
    """Recommend tracks that each music customer had not bought by ``cutoff``, using only earlier purchases."""
    raw = RawZone(spark, data_dir)
    invoices = raw.table("music_invoices").filter(
        F.col("invoice_date") < midnight(cutoff)
    )
    buyers = invoices.select("invoice_id", "customer_id")
    return recommend(
        lookup_join(raw.table("music_invoice_lines"), buyers, "invoice_id", "inner"),
        top_k,
    )


def recommend(
    purchases: DataFrame, top_k: int = 10, min_support: int = 3, iterations: int = 2
) -> DataFrame:
    """Return each customer's ``top_k`` tracks among those bought only by others, or all of them if there are fewer.

    A track's ``score`` is its buyer count in the customer's group, plus a fraction that grows with its global count.
    A track seeds a group if it is the best-selling purchase of at least ``min_support`` customers.
    """
    interactions = materialize(purchases.select(*_PURCHASE).dropna().distinct())
    global_counts = _count_buyers(interactions, "track_id")
    group_counts = _select_seed_tracks(interactions, global_counts, min_support)
    for _ in range(iterations):
        members = materialize(_assign_groups(interactions, group_counts))
        group_counts = _count_buyers(
            lookup_join(interactions, members, "customer_id", "inner"),
            "group",
            "track_id",
        )

    positions = _candidate_positions(interactions, members, top_k)
    candidates = (
        lookup_join(
            positions,
            _rank_tracks_by_group(group_counts, global_counts),
            ["group", "position"],
            "inner",
        )
        .groupBy(*_PURCHASE)
        .agg(F.max("score").alias("score"))
        .join(interactions, _PURCHASE, "left_anti")
    )
    top_tracks = first_rows_per_group(
        candidates, ["customer_id"], [F.desc("score"), "track_id"], top_k, "rank_no"
    )
    return top_tracks.select("customer_id", "rank_no", "track_id", "score")


def _count_buyers(interactions: DataFrame, *by: str) -> DataFrame:
    return materialize(interactions.groupBy(*by).agg(F.count("*").alias("buyers")))


def _select_seed_tracks(
    interactions: DataFrame, global_counts: DataFrame, min_support: int
) -> DataFrame:
    """Return the tracks that seed a ``group``. Group ids are odd to avoid colliding with ``_GLOBAL_GROUP``."""
    best_seller = F.max_by("track_id", F.struct("buyers", "track_id")).alias("track_id")
    top_purchases = (
        lookup_join(interactions, global_counts, "track_id", "inner")
        .groupBy("customer_id")
        .agg(best_seller)
    )
    seeds = _count_buyers(top_purchases, "track_id").filter(
        F.col("buyers") >= min_support
    )
    return global_counts.join(seeds, "track_id", "left_semi").withColumn(
        "group", F.xxhash64("track_id").bitwiseOR(1)
    )


def _assign_groups(interactions: DataFrame, group_counts: DataFrame) -> DataFrame:
    """Assign each track to a group by weighted buyer count, then each customer by a weighted vote of their tracks.

    Votes are down-weighted by group size to prevent the largest group from absorbing the others.
    """
    group_weights = group_counts.groupBy("group").agg(
        F.pow(F.sum("buyers"), -0.5).alias("vote")
    )
    track_groups = materialize(
        lookup_join(group_counts, group_weights, "group", "inner")
        .groupBy("track_id")
        .agg(
            F.max(F.struct(F.col("buyers") * F.col("vote"), "group", "vote")).alias(
                "owner"
            )
        )
        .select("track_id", "owner.group", "owner.vote")
    )
    return (
        lookup_join(interactions, track_groups, "track_id", "inner")
        .groupBy("customer_id", "group")
        .agg((F.count("*") * F.max("vote")).alias("votes"))
        .groupBy("customer_id")
        .agg(F.max_by("group", F.struct("votes", "group")).alias("group"))
    )


def _rank_tracks_by_group(
    group_counts: DataFrame, global_counts: DataFrame
) -> DataFrame:
    """Rank tracks by descending score within each group, including the global group. ``position`` is zero-based."""
    global_scores = global_counts.selectExpr(
        "track_id", "buyers / (buyers + 1) AS score"
    )
    group_scores = group_counts.join(global_scores, "track_id").selectExpr(
        "group", "track_id", "buyers + score AS score"
    )
    entries = prepend_literal_columns(
        union_by_name(
            [group_scores, prepend_literal_columns(global_scores, group=_GLOBAL_GROUP)]
        ),
        entries=1,
    )
    ranked = with_running_totals(
        entries, [F.desc("score"), "track_id"], ["entries"], ["group"]
    )
    return materialize(
        ranked.selectExpr("group", "entries_before AS position", "track_id", "score")
    )


def _candidate_positions(
    interactions: DataFrame, members: DataFrame, top_k: int
) -> DataFrame:
    """Generate the positions to look up for each customer in their group's ranking and the global ranking.

    If a customer has bought n tracks, the first n + ``top_k`` positions are enough to find ``top_k`` new ones.
    """
    # Generate positions in pages to avoid skew from a customer who has bought most of the catalogue.
    page_end = F.least(F.col("page") + _POSITIONS_PER_PAGE - 1, "last")
    return (
        interactions.groupBy("customer_id")
        .agg((F.count("*") + top_k - 1).alias("last"))
        .join(members, "customer_id", "left")
        .withColumn(
            "group", F.explode(F.array_compact(F.array("group", F.lit(_GLOBAL_GROUP))))
        )
        .withColumn(
            "page", F.explode(F.sequence(F.lit(0), "last", F.lit(_POSITIONS_PER_PAGE)))
        )
        .repartition(get_shuffle_partitions(interactions), "customer_id", "page")
        .select(
            "customer_id",
            "group",
            F.explode(F.sequence("page", page_end)).alias("position"),
        )
    )
