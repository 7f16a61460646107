"""Tests for the storage size of ingest snapshots, a cost incurred again on every restart."""

from __future__ import annotations

from datetime import date
from starloom.sources.parquet import get_compression_options


def test_compression_options_respect_session_codec(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    assert get_compression_options(session.range(1))["compression"] == "gzip"
