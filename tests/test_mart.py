"""Tests for loading typed, keyed mart tables."""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.sources.mart import BatchRejected, Mart, MartTable
from tests.comparing import assert_rows, list_input_files, get_executed_plan
from tests.faults import FAULT_MESSAGE, with_failing_partition

ITEMS_TABLE = MartTable("items", {"id": "bigint", "label": "string"}, key=("id",))
PARTITIONED_ITEMS_TABLE = replace(ITEMS_TABLE, partition="id DIV 2")


@pytest.fixture
def items(frame):
    return lambda *rows: frame(ITEMS_TABLE.ddl, rows)


def test_create_makes_empty_typed_table_and_is_idempotent(mart, items):
    assert not mart.exists(ITEMS_TABLE)
    mart.create(ITEMS_TABLE)
    assert mart.exists(ITEMS_TABLE) and mart.read(ITEMS_TABLE).dtypes == list(
        ITEMS_TABLE.columns.items()
    )
    mart.insert(ITEMS_TABLE, items((1, "a"), (1, "a")))
    mart.create(ITEMS_TABLE)
    assert_rows(mart.read(ITEMS_TABLE), [(1, "a"), (1, "a")])


def test_insert_resolves_columns_by_name_and_casts_types(mart, frame):
    mart.insert(ITEMS_TABLE, frame("label int, id string", [(5, "1"), (None, "2")]))
    assert_rows(mart.read(ITEMS_TABLE), [(1, "5"), (2, None)])


@pytest.mark.parametrize(
    ("layout", "rows"),
    [
        ("id bigint", [(2,)]),
        ("id bigint, label string, other int", [(2, "b", 0)]),
        ("id bigint, label string", [(2, "b"), (None, "c")]),
        ("id string, label string", [("2", "b"), ("junk", "c")]),
    ],
    ids=["missing column", "unknown column", "null key", "wrong type"],
)
def test_invalid_batch_is_rejected_without_partial_writes(
    mart, items, frame, layout, rows
):
    mart.insert(ITEMS_TABLE, items((1, "a")))
    for load in (mart.insert, mart.upsert, mart.replace):
        with pytest.raises(BatchRejected):
            load(ITEMS_TABLE, frame(layout, rows).repartition(2))
    assert_rows(mart.read(ITEMS_TABLE), [(1, "a")])


@pytest.mark.parametrize(
    "table", [ITEMS_TABLE, PARTITIONED_ITEMS_TABLE], ids=["whole", "partitioned"]
)
def test_upsert_keeps_latest_record_and_is_idempotent(mart, items, frame, table):
    mart.upsert(table, items((1, "a"), (2, "z"), (4, "z")))
    batch_df = frame(
        "id bigint, label string, seq int",
        [(2, "c", 1), (3, "e", 2), (3, "d", 3), (4, None, 4)],
    )
    for _ in range(2):
        mart.upsert(table, batch_df, order_by=["seq"])
        assert_rows(mart.read(table), [(1, "a"), (2, "c"), (3, "d"), (4, None)])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 5), st.none() | st.text("ab ", max_size=2)),
        min_size=2,
        max_size=4,
    )
)
def test_upsert_sequence_matches_dict_updates(spark, frame, tmp_path_factory, batches):
    mart = Mart(spark, tmp_path_factory.mktemp("mart"))
    expected = {}
    for batch in batches:
        mart.upsert(
            PARTITIONED_ITEMS_TABLE, frame(ITEMS_TABLE.ddl, [*batch.items()] * 2)
        )
        expected |= batch
    assert_rows(mart.read(ITEMS_TABLE), expected.items())


@pytest.mark.parametrize("broadcast_limit", ["10mb", "-1"])
def test_versioned_upsert_ignores_arrival_order(
    mart, items, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    versioned_table = replace(ITEMS_TABLE, version="label")
    mart.upsert(versioned_table, items((1, "b"), (2, "b"), (3, "b")))
    mart.upsert(versioned_table, items((1, "c"), (2, "a"), (4, "a")))
    assert_rows(mart.read(versioned_table), [(1, "c"), (2, "b"), (3, "b"), (4, "a")])


def test_upsert_rewrites_only_changed_partitions(mart, items, as_if_large):
    rows = {n: str(n) for n in range(10)}
    mart.upsert(PARTITIONED_ITEMS_TABLE, items(*rows.items()))
    for batch in ({7: "changed"}, rows | {7: "changed"}):
        mart.upsert(PARTITIONED_ITEMS_TABLE, items(*batch.items()))
    stored_df = mart.read(PARTITIONED_ITEMS_TABLE)
    assert_rows(stored_df, (rows | {7: "changed"}).items())
    assert "Exchange" not in get_executed_plan(stored_df)
    partition_dirs = {path.parts[-3:-1] for path in list_input_files(stored_df)}
    assert partition_dirs == {
        ("load=000002" if n == 3 else "load=000001", f"part={n}") for n in range(5)
    }
    assert [
        Path(path).parts[-2:] for path in mart.obsolete(PARTITIONED_ITEMS_TABLE)
    ] == [("load=000001", "part=3")]
    assert_rows(
        mart.read(PARTITIONED_ITEMS_TABLE, near=items((6, None), (99, None))),
        [(6, "6"), (7, "changed")],
    )
    assert_rows(mart.row_counts([ITEMS_TABLE]), [("items", 10)])


def test_mismatched_key_scheme_is_rejected(mart, items):
    mart.replace(replace(ITEMS_TABLE, key_scheme="other"), items((1, "a")))
    for load in (mart.insert, mart.upsert):
        with pytest.raises(BatchRejected, match="other"):
            load(ITEMS_TABLE, items((2, "b")))


def test_multi_table_transaction_is_atomic(spark, mart, items):
    tables = [ITEMS_TABLE, replace(ITEMS_TABLE, name="others")]
    union_query = "SELECT label FROM items UNION ALL SELECT label FROM others"
    with mart.together() as transaction:
        for table in tables:
            transaction.upsert(table, items((1, "a")))
        assert mart.tables() == []
    with pytest.raises(Exception, match=FAULT_MESSAGE), mart.together() as transaction:
        transaction.upsert(tables[0], items((1, "b")))
        transaction.upsert(tables[1], with_failing_partition(items((1, "b"))))
    reopened_mart = Mart(spark.newSession(), mart.root)
    assert reopened_mart.tables() == tables
    assert_rows(reopened_mart.sql(union_query), [("a",), ("a",)])


def test_reads_are_isolated_from_failed_and_later_loads(mart, items):
    mart.upsert(ITEMS_TABLE, items((1, "a")))
    snapshot_df = mart.read(ITEMS_TABLE)
    for load in (mart.upsert, mart.replace):
        with pytest.raises(Exception, match=FAULT_MESSAGE):
            load(ITEMS_TABLE, with_failing_partition(items((1, "b"))))
    assert_rows(mart.read(ITEMS_TABLE), [(1, "a")])
    mart.replace(ITEMS_TABLE, items((2, "c")))
    assert_rows(snapshot_df, [(1, "a")])


def test_replace_changes_schema_and_sorts_by_key(mart, items, frame, as_if_large):
    mart.insert(ITEMS_TABLE, items((-1, "old")))
    id_only_table = MartTable(ITEMS_TABLE.name, {"id": "bigint"}, ITEMS_TABLE.key)
    ids = [n * 37 % 50 for n in range(200)]
    mart.replace(id_only_table, frame("id bigint", [(n,) for n in ids]))
    stored_parts = [
        pq.ParquetFile(path).read()
        for path in list_input_files(mart.read(id_only_table))
    ]
    assert len(stored_parts) > 1 and all(
        part.column_names == ["id"] for part in stored_parts
    )
    assert [n for part in stored_parts for n in part["id"].to_pylist()] == sorted(ids)


def test_published_tables_reflect_new_loads_with_relative_mart_path(
    spark, tmp_path, items
):
    mart = Mart(spark, os.path.relpath(tmp_path / "team's mart"))
    mart.publish("published_mart", [PARTITIONED_ITEMS_TABLE])
    assert spark.table("published_mart.items").dtypes == list(
        ITEMS_TABLE.columns.items()
    )
    for label in "ab":
        Mart(spark, mart.root).upsert(
            PARTITIONED_ITEMS_TABLE, items((1, label), (2, "same"))
        )
        assert_rows(
            spark.sql("SELECT * FROM published_mart.items"), [(1, label), (2, "same")]
        )
