"""Exact frequent itemset mining for baskets of any size.

Itemsets are extended one item at a time, and only from frequent itemsets (Apriori). Two optimizations keep a very
large basket from causing quadratic work in a single task:

* An itemset with support s occurs in at least one basket outside the s - 1 largest, so candidate generation skips
  those. Each item has a bitmask with one bit per skipped basket, and ANDing the masks gives the remaining support.
* Any other large basket is split into tiles of bounded size, which are distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.sizing import get_shuffle_partitions
from starloom.workspace import materialize

TILE_WIDTH = 512

_MAX_BITMASK_BASKETS = 63


def frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    max_size: int,
    tile_width: int = TILE_WIDTH,
) -> dict[int, DataFrame]:
    """Return the itemsets that occur in at least ``min_baskets`` baskets, keyed by size up to ``max_size``.

    Each row has its items in ascending order in ``item_1``, ``item_2``, ... and its support count in ``baskets``. Size
    0, the empty set, is one row counting all baskets. Duplicate rows count once; null baskets and items are ignored.
    """
    basket_items = materialize(
        df.select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item_1"))
        .dropna()
        .distinct()
    )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("width"))
    wide_baskets = _wide_baskets(
        basket_sizes, tile_width, set_aside=min(min_baskets - 1, _MAX_BITMASK_BASKETS)
    )
    annotated_items = lookup_join(basket_items, wide_baskets, "basket").fillna(
        {"tiles": 1, "bit": 0}
    )

    support_counts = annotated_items.groupBy("item_1").agg(
        F.count("*").alias("baskets"), F.bit_or("bit").alias("bits")
    )
    itemsets_by_size = {
        0: basket_sizes.agg(F.count("*").alias("baskets")),
        1: materialize(support_counts.filter(F.col("baskets") >= min_baskets)),
    }
    candidates = annotated_items.filter("bit = 0").drop("bit")
    for size in range(2, max_size + 1):
        frequent = itemsets_by_size[size - 1]
        item_cols = _item_columns(size - 1)
        occurrences = lookup_join(
            candidates.drop("bits"),
            frequent,
            item_cols,
            "inner",
            rows_per_key="baskets",
        )
        candidates = _generate_candidates(
            materialize(occurrences.drop("baskets")), size
        )
        support_counts = candidates.groupBy(*_item_columns(size), "bits").agg(
            (F.count("*") + F.bit_count("bits")).alias("baskets")
        )
        itemsets_by_size[size] = materialize(
            support_counts.filter(F.col("baskets") >= min_baskets)
        )
    return {size: itemsets.drop("bits") for size, itemsets in itemsets_by_size.items()}


def _item_columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def _wide_baskets(
    basket_sizes: DataFrame, tile_width: int, set_aside: int
) -> DataFrame:
    """Return the baskets that need multiple ``tiles``, assigning a ``bit`` to each of the ``set_aside`` largest."""
    wide_baskets = materialize(basket_sizes.filter(F.col("width") > tile_width))
    largest_baskets = (
        wide_baskets.orderBy(F.desc("width"), "basket").limit(set_aside).collect()
    )
    bit = F.lit(0).cast("bigint")
    for position, row in enumerate(largest_baskets):
        bit = F.when(F.col("basket") == row.basket, 1 << position).otherwise(bit)
    return wide_baskets.select(
        "basket",
        F.ceil(F.col("width") / tile_width).cast("int").alias("tiles"),
        bit.alias("bit"),
    )


def _generate_candidates(occurrences: DataFrame, size: int) -> DataFrame:
    """Build candidates of ``size`` items by self-joining each basket's frequent itemsets on all but the last item."""
    *prefix_cols, last_col, new_col = _item_columns(size)
    item_tile = F.pmod(F.hash(last_col), "tiles")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left = occurrences.withColumn("row", item_tile).withColumn("column", all_tiles)
    right = (
        occurrences.withColumn("row", all_tiles)
        .withColumn("column", item_tile)
        .withColumnsRenamed({last_col: new_col, "bits": "added_bits"})
        .drop("tiles")
    )
    join_keys = ["basket", *prefix_cols, "row", "column"]
    # The join multiplies rows, so repartition explicitly to stop AQE from coalescing partitions by input size.
    return (
        left.repartition(get_shuffle_partitions(left), *join_keys)
        .join(right, join_keys)
        .filter(F.col(last_col) < F.col(new_col))
        .selectExpr(
            "basket", "tiles", *_item_columns(size), "bits & added_bits AS bits"
        )
    )
