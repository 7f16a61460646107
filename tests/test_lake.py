"""Tests for writing and discovering data lake snapshots."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows
from tests.faults import FAULT_MESSAGE, with_failing_partition

FIRST, SECOND = "2024-01-01", "2024-01-02"


@pytest.fixture
def rows(frame):
    return lambda *ids: frame("id int", [(n,) for n in ids])


def test_rerun_overwrites_only_its_date_partition(lake, rows):
    lake.replace(rows(1, 2, 3), "db", "Order Details", FIRST)
    lake.replace(rows(4, 5), "db", "Order Details", SECOND)
    lake.replace(rows(5, 6), "db", "Order Details", SECOND)
    assert Path(lake.root, "db", "Order_Details", f"run_date={SECOND}").is_dir()
    assert_rows(lake.latest("db", "Order Details"), [(5, SECOND), (6, SECOND)])
    assert_rows(
        lake.history("db", "order details"),
        [(1, FIRST), (2, FIRST), (3, FIRST), (5, SECOND), (6, SECOND)],
    )


def test_external_parquet_reader_sees_only_latest_run(lake, rows):
    for ids in ([1, 2], [2, 3], []):
        lake.replace(rows(*ids), "db", "t", FIRST)
        parquet_files = Path(lake.table_folder("db", "t")).rglob("*.parquet")
        assert (
            sorted(
                n
                for path in parquet_files
                for n in pq.ParquetFile(path).read()["id"].to_pylist()
            )
            == ids
        )


def test_obsolete_lists_expired_snapshots_except_latest_committed(lake, rows):
    for run_date in (FIRST, SECOND):
        lake.replace(rows(1), "db", "t", run_date)
    Path(
        lake.table_folder("db", "t"), "run_date=2024-01-03", "write=000001-full"
    ).mkdir(parents=True)
    assert lake.tables() == [("db", "t")] and lake.obsolete("db", "t") == []
    assert [Path(path).name for path in lake.obsolete("db", "t", keep=1)] == [
        f"run_date={FIRST}"
    ]
    assert lake.history("db", "t").count() == 2


def test_appends_accumulate_until_partition_is_overwritten(lake, rows):
    lake.append(rows(1), "db", "t", FIRST)
    lake.append(rows(1), "db", "t", FIRST)
    assert_rows(lake.latest("db", "t"), [(1, FIRST), (1, FIRST)])
    lake.replace(rows(2), "db", "t", FIRST)
    assert_rows(lake.latest("db", "t"), [(2, FIRST)])
    assert [Path(path).name for path in lake.obsolete("db", "t")] == [
        "write=000001-add",
        "write=000002-add",
    ]


def test_latest_snapshot_is_returned_even_when_empty(lake, rows):
    lake.replace(rows(1), "db", "t", FIRST)
    lake.replace(rows(2), "db", "t", SECOND)
    lake.replace(rows(), "db", "t", SECOND)
    latest_df = lake.latest("db", "t")
    assert latest_df.isEmpty() and latest_df.columns == ["id", "run_date"]
    assert not any(FIRST in path for path in latest_df.inputFiles())


def test_latest_partition_with_missing_files_raises_instead_of_returning_stale_rows(
    lake, rows
):
    lake.replace(rows(1), "db", "t", FIRST)
    Path(lake.table_folder("db", "t"), f"run_date={SECOND}").mkdir()
    with pytest.raises(FileNotFoundError):
        lake.latest("db", "t")
    assert_rows(lake.history("db", "t"), [(1, FIRST)])


def test_uncommitted_writes_are_ignored(lake, rows):
    lake.replace(rows(1), "db", "t", FIRST)
    for run_date in (FIRST, SECOND):
        with pytest.raises(Exception, match=FAULT_MESSAGE):
            lake.replace(with_failing_partition(rows(2)), "db", "t", run_date)
    # A process killed mid-commit leaves data files without a _SUCCESS marker.
    partial_commit_path = (
        f"{lake.table_folder('db', 't')}/run_date={SECOND}/write=000009-full"
    )
    rows(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(partial_commit_path)
    assert_rows(lake.latest("db", "t"), [(1, FIRST)])
    assert_rows(lake.history("db", "t"), [(1, FIRST)])
    lake.replace(rows(4), "db", "t", SECOND)
    assert_rows(lake.latest("db", "t"), [(4, SECOND)])


def test_history_supports_schema_evolution(lake, rows, frame):
    lake.replace(rows(1), "db", "t", FIRST)
    lake.replace(frame("id int, added string", [(2, "x")]), "db", "t", SECOND)
    assert_rows(lake.history("db", "t"), [(1, None, FIRST), (2, "x", SECOND)])


def test_externally_written_tables_can_be_read_and_updated(lake, rows, frame):
    dated_df = frame("id int, run_date string", [(1, FIRST), (2, SECOND)])
    dated_df.write.partitionBy("run_date").parquet(lake.table_folder("db", "dated"))
    assert_rows(lake.latest("db", "dated"), [(2, SECOND)])
    lake.replace(rows(3), "db", "dated", FIRST)
    lake.append(rows(4), "db", "dated", SECOND)
    assert_rows(lake.history("db", "dated"), [(3, FIRST), (2, SECOND), (4, SECOND)])

    rows(5).write.parquet(lake.table_folder("db", "flat"))
    rows(6).write.parquet(f"{lake.table_folder('db', 'flat')}/more")
    assert_rows(lake.latest("db", "flat"), [(5, None), (6, None)])
    assert_rows(lake.history("db", "flat"), [(5, None), (6, None)])


@pytest.mark.parametrize("table", ["absent", "no_files", "no_snapshot"])
def test_reading_table_without_data_raises(lake, table):
    Path(lake.table_folder("db", "no_files")).mkdir(parents=True)
    Path(lake.table_folder("db", "no_snapshot"), f"run_date={FIRST}").mkdir(
        parents=True
    )
    for read in (lake.latest, lake.history):
        with pytest.raises(FileNotFoundError):
            read("db", table)


def test_invalid_run_date_raises(lake, rows):
    with pytest.raises(ValueError):
        lake.replace(rows(1), "db", "t", "../elsewhere")
