"""Conform tables to a common schema."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from starloom.functions.columns import column, quote_identifier
from starloom.functions.missing import NOT_APPLICABLE


def column_or_default(df: DataFrame, name: str, default: object = None) -> Column:
    """Return the named column if ``df`` has it, else the literal ``default``. Nulls in an existing column stay null."""
    return column(name) if name in df.columns else F.lit(default)


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    mapping: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, which maps column names to SQL types.

    Each column comes from ``mapping``, falling back to the column of the same name in ``df`` and then to null.
    """
    mapped = df.withColumns(dict(mapping)) if mapping else df
    source_cols = {name: quote_identifier(name) for name in mapped.columns}
    return mapped.selectExpr(
        *(
            f"CAST({source_cols.get(name, 'NULL')} AS {sql_type}) AS {quote_identifier(name)}"
            for name, sql_type in schema.items()
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def fill_missing_text(
    df: DataFrame,
    placeholder: str = NOT_APPLICABLE,
    subset: Iterable[str] | None = None,
) -> DataFrame:
    """Fill nulls in all string columns, or only those in ``subset``. Blank strings, dates and numbers are unchanged."""
    return df.fillna(placeholder, None if subset is None else list(subset))


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of ``data_type`` or its subtypes, such as ``NumericType`` or ``StringType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns, typically to identify each row's source after a union."""
    return df.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Build a small configuration DataFrame as a local relation, which has a known size and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
