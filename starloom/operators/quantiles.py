"""Exact quantiles for groups of any size, without sorting or shuffling their rows.

Spark's ``percentile`` collects every distinct value of a group in one task. Here, each pass builds a histogram with
a bounded number of buckets and keeps the bucket containing the target rank. If that bucket's min and max are equal,
the search is done; otherwise it is split again. Low-cardinality columns take one pass, unique IDs two to four.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import column
from starloom.operators.joins import lookup_join
from starloom.workspace import materialize_with_count

# First-pass buckets are 0.1% wide. Fewer than 1.5 million of them cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 1024
_BUCKETS_PER_SPLIT = 8192


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    frequency: str | None = None,
) -> DataFrame:
    """Return one row per group that has values, with one column per named quantile. Group keys must not be null.

    Quantile p interpolates linearly at position ``p * (n - 1)`` of the n sorted values that are neither null nor NaN.
    ``frequency`` names a column holding the number of occurrences each row represents.
    """
    occurrences = (column(frequency) if frequency else F.lit(1)).alias("_times")
    values = df.select(
        *group_by, column(value_col).cast("double").alias("_value"), occurrences
    ).dropna(subset="_value")
    is_unresolved = F.col("_least") < F.col("_greatest")
    searches, unresolved_count = materialize_with_count(
        _find_initial_buckets(values, group_by, quantiles), is_unresolved
    )
    while unresolved_count:
        refined = _refine_buckets(values, group_by, searches.filter(is_unresolved))
        searches, unresolved_count = materialize_with_count(
            searches.filter(~is_unresolved).unionByName(refined), is_unresolved
        )
    return searches.groupBy(*group_by).agg(
        *(_interpolate(p).alias(name) for name, p in quantiles.items())
    )


def _find_initial_buckets(
    values: DataFrame, group_by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Find the buckets for each quantile's lower and upper rank, using a log scale that needs no known bounds."""
    bucket = F.floor(
        F.signum("_value") * F.log1p(F.abs("_value")) * _BUCKETS_PER_LOG_UNIT
    )
    last_rank = F.sum("_count").over(Window.partitionBy(*group_by)) - 1
    searches = []
    for p in quantiles.values():
        position = F.col("_last_rank") * float(p)
        for is_upper, rank in ((False, F.floor(position)), (True, F.ceil(position))):
            target = F.struct(
                F.lit(float(p)).alias("p"),
                F.lit(is_upper).alias("upper"),
                (position % 1).alias("weight"),
            )
            searches.append(F.struct(target.alias("_wanted"), rank.alias("_rank")))
    buckets = _count_per_bucket(values, group_by, bucket).withColumn(
        "_last_rank", last_rank
    )
    return _find_bucket_for_rank(
        buckets.select("*", F.inline(F.array(*searches))), group_by
    )


def _refine_buckets(
    values: DataFrame, group_by: Sequence[str], searches: DataFrame
) -> DataFrame:
    """Split each search's bucket into equal-width buckets. This separates its min and max, guaranteeing progress."""
    values_in_range = lookup_join(values, searches, group_by, "inner").filter(
        "_value BETWEEN _least AND _greatest"
    )
    bucket = F.floor(
        (F.col("_value") - F.col("_least"))
        / (F.col("_greatest") - F.col("_least"))
        * _BUCKETS_PER_SPLIT
    )
    return _find_bucket_for_rank(
        _count_per_bucket(values_in_range, [*group_by, "_wanted", "_rank"], bucket),
        group_by,
    )


def _count_per_bucket(
    values: DataFrame, group_by: Sequence[str], bucket: Column
) -> DataFrame:
    buckets = values.groupBy(*group_by, bucket.alias("_cell")).agg(
        F.sum("_times").alias("_count"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_greatest"),
    )
    cumulative_count = F.sum("_count").over(
        Window.partitionBy(*group_by).orderBy("_cell")
    )
    return buckets.withColumn("_before", cumulative_count - F.col("_count"))


def _find_bucket_for_rank(buckets: DataFrame, group_by: Sequence[str]) -> DataFrame:
    target_buckets = buckets.filter("_before <= _rank AND _rank < _before + _count")
    return target_buckets.select(
        *group_by, "_wanted", F.expr("_rank - _before AS _rank"), "_least", "_greatest"
    )


def _interpolate(p: float) -> Column:
    def get_search_result(field: str, is_upper: bool) -> Column:
        return F.max(
            F.when(
                (F.col("_wanted.p") == p) & (F.col("_wanted.upper") == is_upper),
                F.col(field),
            )
        )

    low = get_search_result("_least", False)
    high = get_search_result("_least", True)
    weight = get_search_result("_wanted.weight", False)
    return F.when(low == high, low).otherwise(low + (high - low) * weight)
