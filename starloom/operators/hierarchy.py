"""Operators for parent-child hierarchies of any depth and shape, including those with missing parents or cycles.

Both operators use pointer doubling: after k iterations each row covers the first 2^k nodes of its ancestor chain. The
number of iterations is logarithmic in the depth, and the state stays at one row per node, whereas a closure table
would grow with depth. Node ids must be unique and non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.workspace import materialize, materialize_with_count

ROOTED = "rooted"
BROKEN = "broken"
CIRCULAR = "circular"


def flatten(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``chain_status``, its topmost ancestor ``top_id`` and its ``depth`` below that ancestor.

    A chain is rooted if it ends at a node with a null parent, and broken if it ends at one whose parent does not exist.
    Nodes in or below a cycle are circular and have a null ``top_id`` and ``depth``.
    """
    is_acyclic = F.isnull("ahead")
    return _traverse_ancestors(nodes, id_col, parent_col).select(
        F.col("node").alias(id_col),
        F.when(~is_acyclic, CIRCULAR)
        .when(F.col("broken"), BROKEN)
        .otherwise(ROOTED)
        .alias("chain_status"),
        F.when(is_acyclic, F.col("top")).alias("top_id"),
        F.when(is_acyclic, (F.col("length") - 1).cast("int")).alias("depth"),
    )


def roll_up(
    nodes: DataFrame, id_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return each node's measures, plus their sums over the node and all its descendants as ``total_<measure>``.

    Nodes in a cycle are descendants of each other, so they share the same total. Measures must not be null.
    """
    state = _traverse_ancestors(nodes, id_col, parent_col, measures)
    # Only chains that lead into a cycle are still active. They all point to cycle members, and every member is pointed
    # to by at least one. The minimum id visited from a member identifies its cycle.
    cyclic_nodes = state.filter(F.isnotnull("ahead"))
    partial_sums = cyclic_nodes.groupBy(F.col("ahead").alias("node")).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    cycle_members = materialize(
        partial_sums.join(cyclic_nodes.select("node", "least"), "node")
    )
    cycle_totals = cycle_members.groupBy("least").agg(
        *(F.sum(name).alias(f"circle_{name}") for name in measures)
    )
    member_totals = lookup_join(
        cycle_members.select("node", "least"), cycle_totals, "least"
    ).drop("least")
    totals = (
        F.coalesce(f"circle_{name}", f"total_{name}").alias(f"total_{name}")
        for name in measures
    )
    return state.join(member_totals, "node", "left").select(
        F.col("node").alias(id_col), *measures, *totals
    )


def _traverse_ancestors(
    nodes: DataFrame, id_col: str, parent_col: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Apply pointer doubling until all acyclic chains end and, if there are measures, all cycles are fully traversed.

    Each row describes the path of ``length`` nodes from ``node`` up to ``top``. ``ahead`` is the next ancestor, if any.
    """
    is_active = F.isnotnull("ahead")
    initial_state = nodes.select(
        *(F.col(id_col).alias(name) for name in ("node", "top", "least")),
        F.col(parent_col).alias("ahead"),
        F.lit(1).cast("bigint").alias("length"),
        F.lit(False).alias("broken"),
        *measures,
        *(F.col(name).alias(f"total_{name}") for name in measures),
    )
    state, active_count = materialize_with_count(initial_state, is_active)
    jump_size, only_cycles_left = 1, False
    while active_count and not (
        only_cycles_left and (not measures or jump_size >= active_count)
    ):
        state, new_active_count = materialize_with_count(
            _pointer_jump(state, measures), is_active
        )
        # Acyclic chains exist at every length up to the maximum, so if none ends in an iteration, only cycles remain.
        jump_size = jump_size * 2
        only_cycles_left = new_active_count == active_count
        active_count = new_active_count
    return state


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    active_nodes = state.filter(F.isnotnull("ahead"))
    ancestors = state.selectExpr(
        "node AS ahead", "struct(ahead, top, least, length, broken) AS next"
    )
    advanced_nodes = lookup_join(active_nodes, ancestors, "ahead").withColumns(
        {
            "ahead": F.col("next.ahead"),
            "top": F.coalesce("next.top", "top"),
            "least": F.least("next.least", "least"),
            "length": F.col("length") + F.coalesce("next.length", F.lit(0)),
            "broken": F.coalesce("next.broken", F.lit(True)),
        }
    )
    next_state = advanced_nodes.drop("next").unionByName(
        state.filter(F.isnull("ahead"))
    )
    if not measures:
        return next_state
    # Each total covers the descendants less than one jump away. Adding the totals of the nodes exactly one jump below
    # doubles the depth covered.
    sum_exprs = (F.sum(f"total_{m}").alias(f"in_{m}") for m in measures)
    descendant_totals = active_nodes.groupBy(F.col("ahead").alias("node")).agg(
        *sum_exprs
    )
    totals = {
        f"total_{m}": F.col(f"total_{m}") + F.coalesce(f"in_{m}", F.lit(0))
        for m in measures
    }
    return (
        next_state.join(descendant_totals, "node", "left")
        .withColumns(totals)
        .select(*state.columns)
    )
