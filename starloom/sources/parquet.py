"""Parquet compression and encoding options for long-lived, frequently copied tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_ID_AND_TIME_TYPES = ("bigint", "timestamp", "timestamp_ntz")


def get_compression_options(
    df: DataFrame, many_valued: Sequence[str] = ()
) -> dict[str, str]:
    """Return Parquet writer options, using Zstandard unless the session configures a codec.

    Dictionary encoding is disabled for IDs, timestamps and the high-cardinality columns in ``many_valued``, because
    their dictionary indices would compress worse than the raw values.
    """
    high_cardinality_columns = [
        name
        for name, sql_type in df.dtypes
        if sql_type in _ID_AND_TIME_TYPES or name in many_valued
    ]
    codec = df.sparkSession.conf.get(_CODEC_SETTING, None) or "zstd"
    return {
        "compression": codec,
        **{
            f"parquet.enable.dictionary#{name}": "false"
            for name in high_cardinality_columns
        },
    }
