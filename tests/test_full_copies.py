"""Tests for upserting a full snapshot that mostly overlaps the mart's existing rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from starloom.operators import changes
from starloom.plans.backup import create_backup
from starloom.sources.mart import Mart, MartTable
from tests.comparing import assert_rows, list_input_files
from tests.costs import capture_spark_metrics

ROW_COUNT = 20_000
UNPARTITIONED_TABLE = MartTable(
    "items", {"label": "string", "id": "bigint"}, key=("id",)
)
TWO_PARTITION_TABLE = replace(UNPARTITIONED_TABLE, partition=f"id DIV {ROW_COUNT // 2}")

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, TWO_PARTITION_TABLE], ids=["whole", "partitioned"]
)
def test_snapshot_with_scattered_changes_is_written_once_with_minimal_shuffle(
    spark, mart, frame, table
):
    target_only_rows = [("old", 5), ("old", 15_000), ("twice", -1), ("twice", -1)]
    mart.insert(
        table,
        frame(table.ddl, [("old", n) for n in range(ROW_COUNT)] + target_only_rows[2:]),
    )
    batch = [
        ("old" if n % 3 else None, n)
        for n in range(ROW_COUNT + 10)
        if n not in (5, 15_000)
    ]
    with capture_spark_metrics(spark) as metrics:
        mart.upsert(table, frame(table.ddl, batch), unique=True)
    assert_rows(mart.read(table), batch + target_only_rows)
    assert (
        metrics["written"] < 1.1 * ROW_COUNT and metrics["shuffled"] < 0.1 * ROW_COUNT
    )

    files_before = list_input_files(mart.read(table))
    mart.upsert(table, frame(table.ddl, batch), unique=True)
    assert list_input_files(mart.read(table)) == files_before


@pytest.mark.parametrize("broadcast_buckets", [0, 1_000])
def test_upsert_retains_existing_key_when_snapshot_has_adjacent_key_instead(
    mart, frame, monkeypatch, broadcast_buckets
):
    monkeypatch.setattr(changes, "_MAX_BROADCAST_BUCKETS", broadcast_buckets)
    unchanged_rows = [("same", ROW_COUNT - 1)]
    for rows in ([("a", 1), ("a", 2), ("a", ROW_COUNT - 2)], [("b", 1), ("b", 3)]):
        mart.upsert(
            TWO_PARTITION_TABLE,
            frame(TWO_PARTITION_TABLE.ddl, rows + unchanged_rows).coalesce(1),
            unique=True,
        )
    assert_rows(
        mart.read(TWO_PARTITION_TABLE),
        [("b", 1), ("a", 2), ("b", 3), ("a", ROW_COUNT - 2), *unchanged_rows],
    )


def test_mart_and_backups_use_zstd_compression(spark, mart, frame, tmp_path):
    mart.insert(TWO_PARTITION_TABLE, frame(TWO_PARTITION_TABLE.ddl, [("a", 1)]))
    backup_name = create_backup(mart, f"{tmp_path}/backups", datetime(2024, 1, 1))
    for mart_or_backup in (mart, Mart(spark, f"{tmp_path}/backups/{backup_name}")):
        (path,) = list_input_files(mart_or_backup.read(TWO_PARTITION_TABLE))
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
