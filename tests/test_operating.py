"""Tests for backups, the data quality gate and additional sources."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from starloom.plans.backup import create_backup, list_completed_backups, restore_backup
from starloom.plans.gate import (
    DECISION_LOG_TABLE,
    get_quarantine_database,
    ingest_with_quality_gate,
)
from starloom.plans.schema import DIM_SOURCE_SYSTEM
from starloom.quality.rule_sets import TableRules
from starloom.quality.rules import not_null
from starloom.sources.mart import Mart, MartTable
from tests.comparing import assert_rows, list_input_files
from tests.faults import FAULT_MESSAGE, with_failing_partition

TABLES = [
    MartTable("left", {"id": "int"}, ("id",)),
    MartTable("right", {"id": "int"}, ("id",), partition="id"),
]


def test_restore_skips_failed_backups_and_is_atomic(
    spark, mart, frame, tmp_path, monkeypatch
):
    backup_dir = f"{tmp_path}/backups"
    target_mart = Mart(spark, tmp_path / "restored")
    with pytest.raises(FileNotFoundError):
        restore_backup(target_mart, backup_dir)
    for day in (1, 2):
        for table in TABLES:
            mart.upsert(table, frame("id int", [(day,)]))
        create_backup(mart, backup_dir, datetime(2024, 1, day, 23))

    monkeypatch.setattr(
        mart, "read", lambda table: with_failing_partition(Mart.read(mart, table))
    )
    with pytest.raises(Exception, match=FAULT_MESSAGE):
        create_backup(mart, backup_dir, datetime(2024, 1, 3))
    first_backup, latest_backup = list_completed_backups(spark, backup_dir)
    assert first_backup == "backup_mart_20240101_230000" and not any(
        Path(backup_dir, "_drafts").iterdir()
    )
    assert (
        restore_backup(target_mart, backup_dir) == latest_backup
        and target_mart.tables() == TABLES
    )
    assert restore_backup(target_mart, backup_dir, first_backup) == first_backup

    # Simulate a corrupt file in one table of the latest backup.
    list_input_files(Mart(spark, f"{backup_dir}/{latest_backup}").read(TABLES[1]))[
        0
    ].write_bytes(b"not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        restore_backup(target_mart, backup_dir)
    for table in TABLES:
        assert_rows(target_mart.read(table), [(1,)])


def test_quality_gate_uses_exact_comparison_with_last_published_extract(lake, frame):
    rule_set = [TableRules("db", "t", {"x": [not_null], "y": [not_null]})]
    outcomes = []
    for day, invalid_count in enumerate([6, 7, 9, 9], start=1):
        extract_df = frame(
            "x int, y int",
            [(None, None)] * invalid_count + [(1, 1)] * (100 - invalid_count),
        )
        (decision,) = ingest_with_quality_gate(
            {"t": extract_df}.get, rule_set, lake, date(2024, 1, day)
        )
        outcomes.append((decision.dirty_rows, decision.outcome))
    assert outcomes == [(6, "published"), (7, "published"), (9, "held"), (9, "held")]
    assert_rows(
        lake.history(*DECISION_LOG_TABLE).select("dirty_rows", "outcome"), outcomes
    )
    assert_rows(
        lake.latest("db", "t").groupBy("run_date").count(), [("2024-01-02", 100)]
    )
    assert lake.history(get_quarantine_database("db"), "t").count() == 200
