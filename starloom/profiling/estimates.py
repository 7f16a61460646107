"""Approximate profiling with fixed-size sketches, for tables where shuffling every distinct value is too expensive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import as_column, column
from starloom.operators.conform import prepend_literal_columns, union_by_name
from starloom.profiling.cells import COLUMN_KEY, ColumnSet, NamedTables

# 2^14 registers take 16 kB at most and give a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch, which can be stored and merged with others.

    Values are hashed first to support every data type and to count the empty string, which the sketch would ignore.
    """
    return F.hll_sketch_agg(
        F.when(as_column(value).isNotNull(), F.xxhash64(value)), _SKETCH_BITS
    )


def estimate_distinct(tables: NamedTables) -> DataFrame:
    """Estimate each column's distinct non-missing value count, alongside exact ``row_count`` and ``missing_count``."""
    columns = ColumnSet(tables)
    estimates = columns.aggregate(
        lambda c: F.hll_sketch_estimate(distinct_sketch(c.value))
    )
    return columns.named(estimates).selectExpr(
        *COLUMN_KEY,
        "row_count",
        "row_count - value_count AS missing_count",
        "result AS distinct_estimate",
    )


def find_hot_keys(
    tables: NamedTables,
    key_columns: Mapping[str, Sequence[str]],
    min_share: float = 0.01,
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column's non-null ``value_count``, with their counts.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with no false negatives. A second
    pass counts only those candidates, so the shuffle size of both passes is independent of the table size.
    """
    candidate_dfs, key_dfs = [], []
    for table_name, column_names in key_columns.items():
        for name in column_names:
            keys = tables[table_name].select(column(name).alias("key")).dropna()
            candidates = keys.freqItems(["key"], min_share / 2).select(
                F.explode("key_freqItems").alias("key")
            )
            for dfs, df in ((key_dfs, keys), (candidate_dfs, candidates)):
                string_keys = df.selectExpr("CAST(key AS string) AS key")
                dfs.append(
                    prepend_literal_columns(
                        string_keys, table_name=table_name, column_name=name
                    )
                )
    return (
        union_by_name(key_dfs)
        .join(
            F.broadcast(
                union_by_name(candidate_dfs).withColumn("key_value", F.col("key"))
            ),
            [*COLUMN_KEY, "key"],
            "left",
        )
        .groupBy(*COLUMN_KEY, "key_value")
        .agg(F.count("*").alias("count_estimate"))
        .withColumn(
            "value_count", F.sum("count_estimate").over(Window.partitionBy(*COLUMN_KEY))
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("count_estimate") / F.col("value_count") >= min_share)
        )
        .select(*COLUMN_KEY, "key_value", "value_count", "count_estimate")
    )
