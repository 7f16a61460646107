"""Connected components of records linked directly or transitively by shared keys.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The number of edges never grows, and the number of iterations is logarithmic in the path length.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.workspace import materialize, materialize_with_count


def cluster_by_keys(records: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Return each record's ``master_id`` (the smallest id in its cluster) and ``cluster_size``.

    Two records are linked if they share a non-null value in any one of ``keys``, which must all have the same type.
    Each record gets an edge only to the smallest id with that value, so n matching records give O(n) edges, not O(n^2).
    """
    keyed = materialize(records.select(F.col(id_col).alias("high"), *keys))
    key_values = keyed.unpivot("high", list(keys), "kind", "value").filter(
        F.isnotnull("value")
    )
    min_ids = key_values.groupBy("kind", "value").agg(F.min("high").alias("low"))
    edges = (
        lookup_join(key_values, min_ids, ["kind", "value"], "inner")
        .filter("low < high")
        .select("high", "low")
    )

    components = connect(edges)
    cluster_sizes = components.groupBy("low").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    assignments = (
        keyed.select("high")
        .join(components, "high", "left")
        .withColumn("low", F.coalesce("low", "high"))
    )
    return lookup_join(assignments, cluster_sizes, "low", keys_like=components).select(
        F.col("high").alias(id_col),
        F.col("low").alias("master_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def connect(edges: DataFrame) -> DataFrame:
    """Reduce (``high``, ``low``) edges to one edge from each non-minimum node to the minimum node of its component."""
    edges, stable_steps = materialize(edges), 0
    for step in itertools.cycle([_small_star, _large_star]):
        deduplicated = (
            step(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        edges, changed_count = materialize_with_count(deduplicated, F.col("moved"))
        stable_steps = 0 if changed_count else stable_steps + 1
        if stable_steps == 2:
            return edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, "low").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return lookup_join(edges, min_neighbours, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    )
