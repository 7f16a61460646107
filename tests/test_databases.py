"""Tests for the SQLite source, the JDBC sink and cross-source SQL queries."""

from __future__ import annotations

import sqlite3
from collections import Counter
from contextlib import closing
from datetime import date, datetime

import pytest

from starloom.sources import sqlite
from starloom.sources.sql import query_sources
from starloom.sources.sqlite import read_sqlite, read_sqlite_database
from tests.comparing import assert_rows, get_executed_plan


def write_database(path, script: str) -> str:
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


@pytest.fixture
def typed_file(tmp_path):
    return write_database(
        tmp_path / "landed #1 (50%).db",
        """
        CREATE TABLE "Order ""Details" (id INTEGER, "unit price" NUMERIC(10, 2), at DATETIME, day DATE,
                                        photo BLOB, note);
        INSERT INTO "Order ""Details" VALUES (1, 14, '2024-03-10 02:30:00.5', '2024-03-10', x'00ff', 'Zoë');
        INSERT INTO "Order ""Details" VALUES (NULL, NULL, NULL, NULL, NULL, NULL);
        INSERT INTO "Order ""Details" VALUES ('junk', 'junk', 'junk', 'junk', NULL, 7);
        """,
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_read_preserves_declared_types_and_does_not_modify_file(
    spark, typed_file, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(sqlite, "_is_mounted", lambda location: mounted)
    original_contents = {path: path.read_bytes() for path in tmp_path.iterdir()}
    (df,) = read_sqlite_database(spark, typed_file).values()
    assert [sql_type for _, sql_type in df.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "date",
        "binary",
        "string",
    ]
    first_row = (
        1,
        14.0,
        datetime(2024, 3, 10, 2, 30, 0, 500_000),
        date(2024, 3, 10),
        b"\x00\xff",
        "Zoë",
    )
    assert_rows(df, [first_row, [None] * 6, [None] * 5 + ["7"]])
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_contents


@pytest.mark.parametrize("table", ["plain", "keyed", "seen"])
def test_partitioned_read_does_not_drop_or_duplicate_rows(spark, tmp_path, table):
    for filename, offset in (("a.db", -500), ("b.db", 10**12)):
        script = f"""
            CREATE TABLE plain (id INTEGER PRIMARY KEY);
            WITH RECURSIVE n(i) AS (SELECT 0 UNION ALL SELECT i + 1 FROM n WHERE i < 999)
            INSERT INTO plain SELECT {offset} + i * i FROM n;
            CREATE TABLE keyed (id INTEGER PRIMARY KEY) WITHOUT ROWID;
            INSERT INTO keyed SELECT * FROM plain;
            CREATE VIEW seen AS SELECT * FROM plain;
        """
        write_database(tmp_path / filename, script)
    df = read_sqlite(spark, f"{tmp_path}/*.db", table, bytes_per_task=10_000)
    assert df.rdd.getNumPartitions() > 4
    assert_rows(
        df, [(offset + i * i,) for offset in (-500, 10**12) for i in range(1000)]
    )


def test_remote_files_are_read_in_ranges_without_filename_collisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sqlite, "_is_mounted", lambda location: False)
    for folder, first_id in (("a", 0), ("b", 100)):
        (tmp_path / folder).mkdir()
        values = ", ".join(f"({first_id + n})" for n in range(100))
        write_database(
            tmp_path / folder / "remote.db",
            f"CREATE TABLE t (id INTEGER); INSERT INTO t VALUES {values};",
        )
    partitioned_df = read_sqlite(
        spark, f"{tmp_path}/a/remote.db", "t", bytes_per_task=2048
    )
    assert (
        partitioned_df.rdd.getNumPartitions() == 4
        and "content:binary" not in get_executed_plan(partitioned_df)
    )
    assert_rows(partitioned_df, zip(range(100)))
    assert_rows(
        read_sqlite(spark, f"{tmp_path}/b/remote.db", "t"), zip(range(100, 200))
    )
    assert_rows(read_sqlite(spark, f"{tmp_path}/*/remote.db", "t"), zip(range(200)))


def test_without_rowid_table_is_partitioned_evenly(spark, tmp_path):
    script = """
        CREATE TABLE t (id INTEGER, kind TEXT, PRIMARY KEY (kind COLLATE NOCASE DESC, id)) WITHOUT ROWID;
        WITH RECURSIVE n(i) AS (SELECT 0 UNION ALL SELECT i + 1 FROM n WHERE i < 159)
        INSERT INTO t SELECT i, substr('aAb', i % 3 + 1, 1) FROM n;
    """
    df = read_sqlite(
        spark, write_database(tmp_path / "keyed.db", script), "t", bytes_per_task=450
    )
    rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted((row.id, row.kind) for row in rows) == [
        (n, "aAb"[n % 3]) for n in range(160)
    ]
    assert max(Counter(row.task for row in rows).values()) == 10


def test_multi_file_read_splits_oversized_remote_files_into_ranges(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(sqlite, "_is_mounted", lambda location: False)
    configure("spark.sql.sources.binaryFile.maxLength", 10_000)
    for filename, ids in (("slim.db", range(10)), ("bulky one.db", range(10, 3000))):
        values = ", ".join(f"({n})" for n in ids)
        write_database(
            tmp_path / filename,
            f"CREATE TABLE t (id INTEGER); INSERT INTO t VALUES {values};",
        )
    assert_rows(
        read_sqlite(spark, str(tmp_path), "t", bytes_per_task=12_000), zip(range(3000))
    )


def test_reads_rows_from_write_ahead_log(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "open.db")) as writer:
        writer.executescript(
            "PRAGMA journal_mode = WAL; CREATE TABLE t (id INTEGER); INSERT INTO t VALUES (1);"
        )
        assert_rows(read_sqlite(spark, f"{tmp_path}/open.db", "t"), [(1,)])


def test_missing_file_or_table_raises(spark, typed_file, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sqlite(spark, f"{tmp_path}/absent.db", "t")
    with pytest.raises(LookupError):
        read_sqlite(spark, typed_file, "absent")


def test_query_sources_resolves_aliases_and_leaves_no_temp_views(spark, frame):
    sources = {
        "a": {"Order Details": frame("id int", [(1,), (2,)])},
        "b": {"orders": frame("id int", [(2,), (3,)])},
    }
    query = """
        WITH both AS (SELECT id FROM a_order_details UNION SELECT id FROM b_orders)
        SELECT id, '{braces}' AS text FROM both ORDER BY id DESC; """
    assert [tuple(row) for row in query_sources(spark, sources, query).collect()] == [
        (n, "{braces}") for n in (3, 2, 1)
    ]
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]
