"""Customer segmentation with k-means."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import to_day, in_date_range
from starloom.functions.measures import sum_money
from starloom.functions.missing import nan_to_null
from starloom.models.training import training_set
from starloom.plans.schema import CALENDAR_START
from starloom.sources.catalog import YEAR_END
from starloom.sources.raw import RawZone
from starloom.steps import run_concurrently
from starloom.workspace import materialize_with_count

_RESTARTS = 5


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END, seed: int = 0
) -> DataFrame:
    """Cluster music customers into five segments by recency, frequency and monetary value (RFM)."""
    invoices = RawZone(spark, data_dir).table("music_invoices")
    customers = (
        invoices.filter(
            F.isnotnull("customer_id")
            & in_date_range("invoice_date", CALENDAR_START, as_of)
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), to_day(F.max("invoice_date"))).alias(
                "recency_days"
            ),
            F.count("*").alias("invoice_count"),
            F.greatest(sum_money(nan_to_null(F.col("total"))), F.lit(0.0)).alias(
                "spend"
            ),
        )
    )
    return with_segment(
        customers, "customer_id", ["recency_days", "invoice_count", "spend"], seed=seed
    )


def with_segment(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Add a ``segment`` column by clustering the log-transformed, standardised measures, which must be non-negative.

    Uses the lowest-cost model of several restarts. Segments are numbered in sorted centroid order, so segment 0 has
    the lowest first measure.
    """
    input_df, row_count = materialize_with_count(df, F.lit(True))
    if not row_count:
        return input_df.withColumn("segment", F.lit(0))
    features = _standardised(
        input_df,
        [F.log1p(F.least(name, F.lit(sys.float_info.max))) for name in measures],
    )
    with training_set(
        input_df.select(key, array_to_vector(F.array(*features)).alias("features")),
        [key],
        row_count,
    ) as train_df:

        def fit_kmeans(restart: int) -> KMeansModel:
            return KMeans(
                k=num_segments, seed=seed * _RESTARTS + restart, maxIter=60, tol=0.005
            ).fit(train_df)

        best_model = min(
            run_concurrently(df.sparkSession, fit_kmeans, range(_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return input_df.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _standardised(df: DataFrame, cols: list[Column]) -> list[Column]:
    stats = df.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in cols)
    ).first()
    return [
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev, has_variance) in zip(cols, stats)
    ]
