"""Estimate how order quantities respond to discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.sources.raw import RawZone


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on discount per food category, using distinct valid order lines.

    A slope of 2 means that 10 percentage points of discount are associated with about 22% more units. The fit is null
    when a category's discount is constant, and ``r_squared`` is null when its quantity is constant.
    """
    raw = RawZone(spark, data_dir)
    order_lines = raw.table("food_order_details").filter(
        "quantity > 0 AND discount BETWEEN 0 AND 1"
    )
    categories = (
        raw.current("food_products").select("product_id", "category_id").dropna()
    )
    x, y = F.col("discount"), F.log("quantity")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min("quantity") < F.max("quantity")
    slope = F.when(x_varies, F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    return (
        lookup_join(order_lines, categories, "product_id", "inner")
        .select("line_id", "category_id", "discount", "quantity")
        .distinct()
        .groupBy("category_id")
        .agg(
            F.count("*").alias("line_count"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            F.when(
                y_varies, F.try_divide(slope * F.covar_pop(x, y), F.var_pop(y))
            ).alias("r_squared"),
        )
    )
