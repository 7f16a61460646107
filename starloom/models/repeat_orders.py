"""Predict which customers will order again."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import to_day, midnight
from starloom.models.training import training_set
from starloom.plans.schema import CALENDAR_START
from starloom.sources.raw import RawZone
from starloom.workspace import materialize

HORIZON_MONTHS = 6

_TRAINING_CUTOFFS = 2
_RECENT_DAYS = 183
_DAYS_PER_QUARTER = 90


def repeat_order_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return each food customer's probability of ordering within six months of ``cutoff``, with the actual outcome."""
    return predict_repeat_orders(RawZone(spark, data_dir).table("food_orders"), cutoff)


def predict_repeat_orders(orders: DataFrame, cutoff: date) -> DataFrame:
    """Score customers at ``cutoff`` with a logistic regression fitted on earlier cutoffs.

    All training outcomes are known by ``cutoff``, which prevents label leakage.
    """
    snapshots = materialize(_customer_snapshots(orders, cutoff))
    training_snapshots = snapshots.filter("horizons_back > 0")
    example_count, positive_count = training_snapshots.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    features = _features()
    if 0 < positive_count < example_count:
        key = ["customer_id", "horizons_back"]
        label = F.col("ordered_again").cast("double").alias("label")
        labelled = training_snapshots.select(
            *key, label, array_to_vector(F.array(*features)).alias("features")
        )
        with training_set(labelled, key, example_count) as train_df:
            model = LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df)
        weights = model.coefficients.toArray().tolist()
        log_odds = model.intercept + sum(
            x * weight for x, weight in zip(features, weights)
        )
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        probability = F.lit((positive_count + 1) / (example_count + 2))
    current = snapshots.filter("horizons_back = 0")
    return current.select(
        "customer_id", "recency_days", "ordered_again", probability.alias("probability")
    )


def _customer_snapshots(orders: DataFrame, cutoff: date) -> DataFrame:
    """Compute point-in-time features and outcomes per customer at ``cutoff`` and at whole horizons before it.

    Counts distinct order days rather than orders, so that a single bulk import does not inflate order frequency.
    """
    day, as_of = F.col("day"), F.col("as_of")
    age_days = F.when(day < as_of, F.datediff(as_of, day))
    return (
        orders.filter(
            F.isnotnull("customer_id")
            & (F.col("order_date") >= midnight(CALENDAR_START))
        )
        .select("customer_id", to_day("order_date").alias("day"))
        .distinct()
        .withColumn(
            "horizons_back", F.explode(F.sequence(F.lit(0), F.lit(_TRAINING_CUTOFFS)))
        )
        .withColumn(
            "as_of",
            F.add_months(F.lit(cutoff), F.col("horizons_back") * -HORIZON_MONTHS),
        )
        .groupBy("customer_id", "horizons_back")
        .agg(
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count(age_days).alias("order_days"),
            F.count_if(age_days <= _RECENT_DAYS).alias("recent_order_days"),
            F.bool_or(
                (day >= as_of) & (day < F.add_months(as_of, HORIZON_MONTHS))
            ).alias("ordered_again"),
        )
        .filter("order_days > 0")
    )


def _features() -> list[Column]:
    # Scale recency by the average order interval, as inactivity is a stronger signal for frequent customers.
    # The interval defaults to one quarter for customers with a single order.
    avg_interval = (
        F.col("tenure_days") - F.col("recency_days") + _DAYS_PER_QUARTER
    ) / F.col("order_days")
    return [
        F.sqrt("recency_days"),
        F.log1p(F.col("recency_days") / avg_interval),
        F.log1p("recent_order_days"),
    ]
