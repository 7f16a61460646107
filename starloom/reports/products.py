"""Product reports: sales rankings, discount impact and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import gross_amount, sum_money
from starloom.functions.missing import NOT_APPLICABLE
from starloom.operators.conform import (
    fill_missing_text,
    prepend_literal_columns,
    union_by_name,
)
from starloom.operators.itemsets import frequent_itemsets
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import first_rows_per_group, with_running_totals
from starloom.plans import orders
from starloom.plans.star import TRACK_CATEGORY, with_lookup_name
from starloom.sources.catalog import FOOD, MUSIC, TableReader
from starloom.sources.raw import RawZone

PRODUCT_KEY = ["source_system_id", "product_id"]

# Exclusive upper bounds for classes A and B, applied to the cumulative sales share of all higher-ranked products.
_CLASS_A_PERCENT, _CLASS_B_PERCENT = 80, 95
_LOW_DISCOUNT_THRESHOLD = 0.1


def top_products_per_group(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top products by net sales per music genre and food category, limited to the current catalogue."""
    read_table = RawZone(spark, data_dir).current
    group_name = F.when(
        F.col("source_system_id") == MUSIC.id, F.col("genre_name")
    ).otherwise(F.col("category_name"))
    product_groups = get_product_groups(read_table).select(
        *PRODUCT_KEY, group_name.alias("group_name")
    )
    sales = _aggregate_product_sales(orders.get_mart_lines(read_table)).join(
        product_groups, PRODUCT_KEY
    )
    group_keys = ["source_system_id", "group_name"]
    top_products = first_rows_per_group(
        sales, group_keys, [F.desc("net_sales"), "product_id"], count, "rank_no"
    )
    return top_products.select(
        *group_keys,
        "rank_no",
        orders.build_warehouse_key("product_id").alias("product_id"),
        "net_sales",
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank food products by net sales and assign ABC classes by the cumulative share of higher-ranked products."""
    sales = _aggregate_product_sales(
        orders.get_mart_lines(RawZone(spark, data_dir).current, [FOOD])
    )
    # Decimal running totals are exact, so a class boundary does not depend on how the rows were partitioned.
    overflow_error = F.raise_error(
        F.concat(F.lit("Sales are too large to class for product "), "product_id")
    )
    positive_sales = sales.filter(
        "product_id IS NOT NULL AND net_sales > 0 AND NOT isnan(net_sales)"
    ).withColumns(
        {
            "products": F.lit(1),
            "sales": F.coalesce(
                F.col("net_sales").try_cast("decimal(28,4)"), overflow_error
            ),
        }
    )
    ranked = with_running_totals(
        positive_sales,
        [F.desc("sales"), "product_id"],
        ["products", "sales"],
        ["source_system_id"],
    )
    preceding_sales = F.col("sales_before")
    total_sales = F.col("sales_total")
    abc_class = (
        F.when(preceding_sales * 100 < total_sales * _CLASS_A_PERCENT, "A")
        .when(preceding_sales * 100 < total_sales * _CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        (F.col("products_before") + 1).alias("rank_no"),
        "net_sales",
        ((preceding_sales + F.col("sales")) / total_sales.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discount cost per food category and discount band. Discounts outside 0 to 1 are data entry errors."""
    read_table = RawZone(spark, data_dir).current
    discount = F.col("discount")
    band = (
        F.when(discount == 0, "none")
        .when(~discount.between(0, 1), "invalid")
        .when(discount <= _LOW_DISCOUNT_THRESHOLD, "low")
        .otherwise("high")
    )
    measures = {
        "line_count": F.lit(1),
        "units": F.col("quantity"),
        "gross_sales": gross_amount(),
        "discount_given": gross_amount() * discount,
        "net_sales": F.col("amount"),
    }
    # Pre-aggregate to avoid skew in the category join: even a hot product key is reduced to at most four rows.
    per_product = (
        orders.get_mart_lines(read_table, [FOOD])
        .filter(F.isnotnull("amount"))
        .groupBy("product_id", band.alias("discount_band"))
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    )
    categories = with_lookup_name(
        read_table("food_products"), read_table, "category"
    ).select("product_id", "category_name")
    return (
        per_product.join(categories, "product_id", "left")
        .groupBy(
            F.coalesce("category_name", F.lit(NOT_APPLICABLE)).alias("category_name"),
            "discount_band",
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 5) -> DataFrame:
    """Return frequent pairs of food products with their lift, the ratio of observed to expected co-occurrence."""
    itemsets = _find_frequent_product_sets(
        RawZone(spark, data_dir).current, min_orders, max_size=2
    )
    total_baskets = itemsets[0]
    item_counts = itemsets[1]
    pairs = itemsets[2].toDF("product_a", "product_b", "pair_orders")
    pairs_with_count_a = lookup_join(
        pairs, item_counts.toDF("product_a", "orders_a"), "product_a"
    )
    pairs_with_counts = lookup_join(
        pairs_with_count_a,
        item_counts.toDF("product_b", "orders_b"),
        "product_b",
        keys_like=pairs,
    )
    expected_orders = (
        F.col("orders_a").cast("double") * F.col("orders_b") / total_baskets.scalar()
    )
    return pairs_with_counts.select(
        *pairs.columns,
        "orders_a",
        "orders_b",
        (F.col("pair_orders") / expected_orders).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 20
) -> DataFrame:
    """Return itemsets of three or four food products that appear in at least ``min_orders`` orders."""
    itemsets = _find_frequent_product_sets(
        RawZone(spark, data_dir).current, min_orders, max_size=4
    )
    return union_by_name(
        itemsets[size].select(
            F.concat_ws(",", *itemsets[size].columns[:size]).alias("products"),
            F.lit(size).alias("set_size"),
            F.col("baskets").alias("order_count"),
        )
        for size in (3, 4)
    )


def get_product_groups(read_table: TableReader) -> DataFrame:
    """Return both sources' products by natural key, with ``category_name`` and ``genre_name`` as in the dimension."""
    tracks = with_lookup_name(
        read_table("music_tracks"), read_table, "genre"
    ).selectExpr("track_id AS product_id", "genre_name")
    food = with_lookup_name(read_table("food_products"), read_table, "category").select(
        "product_id", "category_name"
    )
    music = prepend_literal_columns(
        tracks, source_system_id=MUSIC.id, category_name=TRACK_CATEGORY
    )
    return fill_missing_text(
        union_by_name([music, prepend_literal_columns(food, source_system_id=FOOD.id)])
    )


def _aggregate_product_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PRODUCT_KEY).agg(sum_money("amount").alias("net_sales"))


def _find_frequent_product_sets(
    read_table: TableReader, min_orders: int, max_size: int
) -> dict[int, DataFrame]:
    order_lines = lookup_join(
        read_table("food_order_details"),
        read_table("food_orders").select("order_id"),
        "order_id",
        "inner",
    )
    return frequent_itemsets(
        order_lines, "order_id", "product_id", min_orders, max_size
    )
