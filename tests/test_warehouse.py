"""Tests for warehouse jobs, including reruns, failures and restarts."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.plans.audited_ingest import (
    AUDIT_LOG_TABLE,
    ingest_with_audit,
    recover_ingest,
    read_run_log,
)
from starloom.plans.incremental import (
    LOAD_LOG,
    IncrementalFact,
    Load,
    join_stored_headers,
)
from starloom.plans.queries import fact_orders
from starloom.plans.schema import (
    DIM_CUSTOMERS,
    FACT_ORDERS,
    ORDER_HEADERS,
    ORDERS_PER_PARTITION,
    STAR_TABLES,
)
from starloom.plans.star import NumberedStarSchema, StarSchema, build_date_dimension
from starloom.quality.rule_sets import TableRules
from starloom.quality.rules import expression_rule, fill_unknown
from starloom.sources.mart import Mart
from starloom.sources.raw import RawZone
from tests.comparing import assert_rows, list_input_files, get_executed_plan, to_tuples
from tests.faults import FAULT_MESSAGE, with_failing_partition

NOVEMBER = date(2024, 11, 30)
DECEMBER = date(2024, 12, 31)
THREE_TABLE_RULES = [
    TableRules("db", name, {"x": [fill_unknown]})
    for name in ("first", "second", "third")
]


def collect_star_tables(mart: Mart) -> dict[str, list[tuple]]:
    return {table.name: to_tuples(mart.read(table).toArrow()) for table in STAR_TABLES}


def test_date_dimension_includes_start_and_end_dates(spark):
    dates_df = build_date_dimension(spark, date(2024, 2, 28), date(2024, 3, 1))
    assert dates_df.count() == 3 and build_date_dimension(spark).count() == 11_323
    assert_rows(
        dates_df.filter("day_of_month = 29"),
        [(20240229, date(2024, 2, 29), 29, "Thursday", 2, "February", 1, 2024)],
    )
    assert build_date_dimension(spark, date(2024, 3, 1), date(2024, 2, 1)).isEmpty()


def test_star_schemas_have_expected_source_system_and_product_labels(spark, tiny_dir):
    read_source = RawZone(spark, tiny_dir).current
    music_source = (1, "Chinook", "Digital Media Store")
    assert_rows(
        StarSchema(spark, read_source).source_systems(),
        [music_source, (2, "Northwind", "Food and Beverage")],
    )
    assert_rows(
        NumberedStarSchema(spark, read_source).source_systems(),
        [music_source, (2, "Northwind", "Food and Beverage Distributor")],
    )
    labels_df = (
        NumberedStarSchema(spark, read_source)
        .products()
        .select("category_name", "genre_name")
        .distinct()
    )
    assert_rows(labels_df, [("Music", "N/A"), ("N/A", "N/A")])


def test_missing_optional_columns_use_defaults(spark, tiny_dir):
    missing_columns = {
        "music_tracks": ["composer", "unit_price", "genre_id"],
        "music_customers": ["support_rep_id", "company", "email"],
        "food_products": ["unit_price", "supplier_id"],
        "food_order_details": ["discount"],
    }
    raw = RawZone(spark, tiny_dir)
    star = StarSchema(
        spark, lambda name: raw.current(name).drop(*missing_columns.get(name, []))
    )
    assert_rows(
        star.products().select("composer_supplier", "unit_price").distinct(),
        [("N/A", 0.99), ("N/A", 0.0)],
    )
    assert_rows(
        star.customers().select("email", "support_rep_id").distinct(), [("N/A", "N/A")]
    )
    assert_rows(star.order_lines().select("discount").distinct(), [(0.0,)])


def test_sales_key_maps_one_to_one_to_fact_key(spark, tiny_dir, awkward_dir):
    keys_df = (
        fact_orders(spark, tiny_dir)
        .union(fact_orders(spark, awkward_dir))
        .select("sales_key", *FACT_ORDERS.key)
    )
    distinct_keys = set(to_tuples(keys_df.toArrow()))
    assert (
        len(distinct_keys)
        == len({row[0] for row in distinct_keys})
        == len({row[1:] for row in distinct_keys})
    )
    assert min(distinct_keys)[0] >= 0


def test_fact_plan_avoids_expensive_operators_and_prunes_unused_columns(
    spark, tiny_dir
):
    plan = get_executed_plan(fact_orders(spark, tiny_dir))
    assert not any(
        term in plan
        for term in (
            "Python",
            "Window",
            "NestedLoop",
            "Cartesian",
            "landed_at",
            "first_name",
        )
    )


def test_audited_ingest_skips_missing_and_unreadable_tables(lake, frame):
    df = frame("x string", [(None,)])
    outcomes = ingest_with_audit(
        {"second": with_failing_partition(df), "third": df}.__getitem__,
        THREE_TABLE_RULES,
        lake,
        DECEMBER,
    )
    assert [result.outcome for result in outcomes] == ["skipped", "skipped", "loaded"]
    assert "KeyError" in outcomes[0].error and FAULT_MESSAGE in outcomes[1].error
    assert_rows(
        lake.latest(*AUDIT_LOG_TABLE).select("table_name", "status", "value"),
        [("third", "success", "UNKNOWN")],
    )


def test_only_audit_log_is_written_without_parquet_statistics(lake, frame):
    ingest_with_audit(
        lambda name: frame("x string", [("a",)]), THREE_TABLE_RULES[:1], lake, DECEMBER
    )
    for table, has_statistics in ((AUDIT_LOG_TABLE, False), (("db", "first"), True)):
        row_group = pq.read_metadata(
            list_input_files(lake.latest(*table))[-1]
        ).row_group(0)
        assert {
            row_group.column(i).is_stats_set for i in range(row_group.num_columns)
        } == {has_statistics}
    assert_rows(
        lake.latest(*AUDIT_LOG_TABLE)
        .filter("status = 'failed' AND row_key = 'a'")
        .select("value"),
        [("a",)],
    )


def test_failed_audit_leaves_no_partial_output_and_recovery_is_idempotent(lake, frame):
    df = frame("x string", [(None,)])
    read_counts = Counter()

    def read_flaky_source(name):
        read_counts[name] += 1
        return (
            with_failing_partition(df)
            if name == "first" and read_counts[name] < 3
            else df
        )

    broken_rules = {
        "x": [
            expression_rule(
                "broken",
                lambda column: F.raise_error(FAULT_MESSAGE).cast("boolean"),
                "",
            )
        ]
    }
    ingest_with_audit(
        read_flaky_source,
        [THREE_TABLE_RULES[0], TableRules("db", "second", broken_rules)],
        lake,
        DECEMBER,
    )
    assert ("db", "second") not in lake.tables() and not any(
        Path(lake.root, "_drafts").iterdir()
    )
    assert [
        len(recover_ingest(read_flaky_source, THREE_TABLE_RULES, lake, DECEMBER))
        for _ in range(2)
    ] == [1, 0]
    run_log = [
        (row.run_no, row.table_name, row.extract_attempts, row.outcome)
        for row in read_run_log(lake, DECEMBER)
    ]
    assert run_log == [
        (1, "first", 3, "loaded"),
        (1, "second", 1, "skipped"),
        (2, "second", 1, "loaded"),
    ]
    assert_rows(
        lake.latest(*AUDIT_LOG_TABLE).select("table_name"), [("first",), ("second",)]
    )
    assert (
        lake.latest("db", "first").count() == lake.latest("db", "second").count() == 1
    )


def test_incremental_load_reads_and_rewrites_only_affected_partitions(
    spark, raw_zone, frame, mart
):
    january = datetime(2024, 1, 1)
    february = datetime(2024, 2, 1)
    late_order_id = 2 * ORDERS_PER_PARTITION
    orders = [
        {"order_id": n * ORDERS_PER_PARTITION, "landed_at": january} for n in range(3)
    ]
    lines = [
        order | {"line_id": n}
        for n, order in enumerate([*orders, {"order_id": 5, "landed_at": january}])
    ]
    lines.append({"line_id": 9, "order_id": late_order_id, "landed_at": february})
    read_source = RawZone(
        spark, raw_zone(food_orders=orders, food_order_details=lines)
    ).current
    IncrementalFact(mart).run(read_source, [Load("january", february.date())])

    # Corrupt all other partitions so that the next load fails if it reads any of them.
    for path in Path(mart.root).glob("*/*/part=*[01]/*.parquet"):
        path.write_bytes(b"not Parquet")
    IncrementalFact(mart).run(read_source, [Load("february", None)])
    input_files = list_input_files(
        join_stored_headers(mart, frame("order_id bigint", [(late_order_id,)]))
    )
    assert [path.parts[-4::2] for path in input_files] == [
        (ORDER_HEADERS.name, "part=2")
    ]
    assert [
        Path(path).name for table in mart.tables() for path in mart.obsolete(table)
    ] == ["part=2", "part=2_2"]


def test_incremental_loads_wait_for_headers_and_resume_after_a_failure(
    spark, raw_zone, mart, monkeypatch
):
    def make_line(line_id, order_id, month):
        return {
            "line_id": line_id,
            "order_id": order_id,
            "product_id": 1,
            "landed_at": datetime(2024, month, 1),
        }

    # Order 2's header arrives after its line. For order 1, line 5 is followed by an older version and then an update.
    data_dir = raw_zone(
        food_orders=[
            {"order_id": 1, "landed_at": datetime(2024, 1, 1)},
            {"order_id": 2, "landed_at": datetime(2024, 3, 1)},
        ],
        food_order_details=[
            make_line(5, 1, 1),
            make_line(6, 2, 1),
            make_line(4, 1, 2),
            make_line(7, 1, 3),
            make_line(8, 9, 1),
            make_line(9, None, 1),
        ],
    )
    read_source = RawZone(spark, data_dir).current
    loader = IncrementalFact(mart)
    loads = [
        Load("january", date(2024, 2, 1)),
        Load("february", date(2024, 3, 1)),
        Load("rest", None),
    ]
    loader.run(read_source, loads[:2])
    assert_rows(loader.fact().select("line_id"), [(5,)])
    assert_rows(loader.waiting_lines().select("line_id"), [(6,), (8,)])

    with monkeypatch.context() as patch, pytest.raises(Exception, match=FAULT_MESSAGE):
        patch.setattr(
            mart,
            "insert",
            lambda table, batch_df: Mart.insert(
                mart, LOAD_LOG, with_failing_partition(batch_df)
            ),
        )
        loader.run(read_source, loads)
    assert loader.finished_loads() == loads[:2]
    for _ in range(2):
        IncrementalFact(mart).run(read_source, loads)
    assert_rows(loader.fact().select("line_id"), [(6,), (7,)])
    assert_rows(
        loader.entered_lines().select("line_id", "load_no"),
        [(5, 1), (4, 2), (6, 3), (7, 3)],
    )
    with pytest.raises(ValueError):
        loader.run(read_source, [Load("too early", date(2024, 1, 15))])
