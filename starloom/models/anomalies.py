"""Score orders for anomalies against per-customer baselines."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.missing import nan_to_null
from starloom.operators.joins import lookup_join
from starloom.sources.catalog import TableReader
from starloom.sources.raw import RawZone
from starloom.workspace import materialize

ORDER_FEATURES = (
    "line_count",
    "quantity",
    "price",
    "discount",
    "time_of_day_sin",
    "time_of_day_cos",
    "weekend",
)

# Customer baselines are shrunk toward the global mean, a prior weighted as this many orders.
_PRIOR_ORDERS = 5
# Prices use a signed log scale that turns linear below about this fraction of list price, so zero and negatives work.
_PRICE_RESOLUTION = 0.001
_MIN_VARIANCE = 1e-9


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each food order with line items against its customer's baseline and report its most anomalous feature.

    The features are line count, quantity, price relative to list price, discount, time of day and a weekend flag.
    Typical orders score around 1.
    """
    features = build_order_features(RawZone(spark, data_dir).current)
    scored = with_anomaly_score(features, "customer_id", ORDER_FEATURES)
    top_feature = F.regexp_replace("main_trait", "_(sin|cos)$", "").alias("main_trait")
    return scored.select(
        "order_id", "customer_id", "order_date", "anomaly_score", top_feature
    )


def build_order_features(read_table: TableReader) -> DataFrame:
    """Build one feature row per food order with line items.

    Sizes and prices are log-scaled so that doubling and halving carry equal weight. Time of day is cyclically encoded,
    so 23:00 is close to 01:00 while 03:00 is far from 21:00.
    """
    list_prices = (
        read_table("food_products")
        .filter("unit_price > 0")
        .selectExpr("product_id", "unit_price AS list_price")
    )
    scaled_price = F.col("unit_price") / F.col("list_price") / _PRICE_RESOLUTION
    log_price = F.when(
        F.abs(scaled_price) < math.inf,
        F.signum(scaled_price) * F.log1p(F.abs(scaled_price)),
    )
    time_angle = (F.hour("order_date") + F.minute("order_date") / 60) * math.tau / 24
    line_aggregates = (
        lookup_join(read_table("food_order_details"), list_prices, "product_id")
        .select(
            "line_id", "order_id", "quantity", "unit_price", "list_price", "discount"
        )
        .distinct()
        .groupBy("order_id")
        .agg(
            F.log(F.count("*")).alias("line_count"),
            F.avg(F.asinh("quantity")).alias("quantity"),
            F.avg(log_price).alias("price"),
            F.avg(nan_to_null(F.tanh("discount"))).alias("discount"),
        )
    )
    return (
        read_table("food_orders")
        .select("order_id", "customer_id", "order_date")
        .join(line_aggregates, "order_id")
        .withColumns(
            {"time_of_day_sin": F.sin(time_angle), "time_of_day_cos": F.cos(time_angle)}
        )
        .withColumn("weekend", (F.weekday("order_date") >= 5).cast("double"))
    )


def with_anomaly_score(
    df: DataFrame, group_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Add ``anomaly_score`` and ``main_trait`` based on how far each row's features deviate from the rest of its group.

    The score is the Mahalanobis distance normalized for the number of features. It accounts for correlations, so a
    combination can be anomalous even when each feature is in range. Null and constant features are treated as typical.
    """
    residuals_df = materialize(
        _with_residuals(materialize(df), group_col, feature_cols)
    )
    residuals = [F.col(f"surprises.{name}") for name in feature_cols]
    moments = _second_moments(residuals_df, residuals)

    whitening = np.linalg.inv(np.linalg.cholesky(moments)).tolist()
    whitened = [
        sum(x * weight for x, weight in zip(residuals, row) if weight)
        for row in whitening
    ]
    score = F.sqrt(sum(z * z for z in whitened) / len(feature_cols))

    stddevs = np.sqrt(moments.diagonal()).tolist()
    z_scores = F.array(*(F.abs(x) / stddev for x, stddev in zip(residuals, stddevs)))
    top_feature = F.element_at(
        F.lit(list(feature_cols)),
        F.array_position(z_scores, F.array_max(z_scores)).cast("int"),
    )
    return residuals_df.select(
        *df.columns, score.alias("anomaly_score"), top_feature.alias("main_trait")
    )


def _with_residuals(
    df: DataFrame, group_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Add a ``surprises`` struct containing each feature's residual from its group baseline."""
    global_means = df.agg(
        *(F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in feature_cols)
    ).first()
    group_stats = df.groupBy(group_col).agg(
        F.struct(*(F.sum(name).alias(name) for name in feature_cols)).alias("sums"),
        F.struct(*(F.count(name).alias(name) for name in feature_cols)).alias("counts"),
    )

    def residual(name: str) -> Column:
        # Use a leave-one-out mean so that an outlier cannot mask itself by shifting its own baseline.
        others_sum = F.coalesce(F.col(f"sums.{name}") - F.col(name), F.lit(0.0))
        others_count = F.coalesce(F.col(f"counts.{name}") - 1, F.lit(0))
        baseline = (others_sum + _PRIOR_ORDERS * global_means[name]) / (
            others_count + _PRIOR_ORDERS
        )
        return F.coalesce(F.col(name) - baseline, F.lit(0.0)).alias(name)

    return lookup_join(df, group_stats, group_col).select(
        *df.columns, F.struct(*map(residual, feature_cols)).alias("surprises")
    )


def _second_moments(df: DataFrame, columns: list[Column]) -> np.ndarray:
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means = df.agg(*(F.avg(columns[i] * columns[j]) for i, j in index_pairs)).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), mean in zip(index_pairs, means):
        moments[i, j] = moments[j, i] = mean or 0.0
    # Regularize the diagonal to keep the matrix invertible when features are constant or collinear.
    return moments + np.diag(moments.diagonal() * 1e-3 + _MIN_VARIANCE)
