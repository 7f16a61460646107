"""Shared Spark helpers for the corpus operators: checkpointing, Arrow UDFs and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import SLICE_BYTES, slice_by_bytes
from starloom.operators.joins import lookup_join
from starloom.workspace import materialize, materialize_with_count

# Identifies a document even if its id is null or duplicated. Ranks sort in id order, with nulls last.
ROW_KEY = ("rank", "text_hash")
NULL_RANK = (1 << 63) - 1
BATCH_BYTES = 4 * SLICE_BYTES

_CHECKPOINT_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, so it survives executor loss and Spark can clean up its shuffle files.

    Skew join optimization is enabled regardless of the session config, splitting hot keys across tasks. It only applies
    when both sides are shuffled for that join, so checkpoint an aggregate before joining to it.
    """
    with _checkpoint_conf(df.sparkSession):
        return materialize(df)


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``checkpoint``, but also return the row count."""
    with _checkpoint_conf(df.sparkSession):
        return materialize_with_count(df, F.lit(True))


def checkpoint_text_scan(df: DataFrame) -> DataFrame:
    """Checkpoint a query that sends all corpus texts to Python, using ``small_batches``."""
    with small_batches(df.sparkSession):
        return checkpoint(df)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python to about ``BATCH_BYTES``. Rows are never split.

    With long texts, Spark's default batches reach 64 MB. The executor and its Python worker each keep off-heap copies
    of a batch, and their allocators retain that memory through later stages.
    """
    return _temporary_conf(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )


def _checkpoint_conf(spark: SparkSession) -> AbstractContextManager[None]:
    return _temporary_conf(spark, dict.fromkeys(_CHECKPOINT_CONF_KEYS, True))


@contextmanager
def _temporary_conf(
    spark: SparkSession, overrides: Mapping[str, bool | int]
) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in overrides.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create a UDF from a function that maps an Arrow array of texts, and any additional arrays, to an array.

    ``func`` is called on chunks of about one megabyte. Texts are never split.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = list(slice_by_bytes(columns[0])) or [slice(0)]
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into filters on its result and evaluate it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``ROW_KEY`` along with ``columns``."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_RANK))
    return docs.select(
        rank.alias("rank"), F.xxhash64("text").alias("text_hash"), *columns
    )


def rank_to_doc_id(rank: Column | str) -> Column:
    """Convert a rank back to its ``doc_id``."""
    return F.nullif(rank, F.lit(NULL_RANK))


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same names."""
    temp_col = _unused_column_name(df)
    return _flatten_struct(df.withColumn(temp_col, fields), temp_col)


def join_on_row_key(docs: DataFrame, lookup_df: DataFrame, fields: Column) -> DataFrame:
    """Left join ``docs`` to ``lookup_df`` and add ``fields`` as columns, as in ``with_struct_fields``.

    ``lookup_df`` must have at most one row per ``ROW_KEY``. ``fields`` can reference its columns, which are null for
    unmatched documents, and the document's own columns through the ``row`` struct.
    """
    temp_col = _unused_column_name(docs)
    joined = lookup_join(
        select_with_row_key(docs, F.struct("*").alias("row")), lookup_df, ROW_KEY
    )
    return _flatten_struct(joined.select("row.*", fields.alias(temp_col)), temp_col)


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def _unused_column_name(df: DataFrame) -> str:
    name, existing_names = "_fields", {name.lower() for name in df.columns}
    while name in existing_names:
        name += "_"
    return name
