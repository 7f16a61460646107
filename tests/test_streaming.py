"""Tests for streaming jobs restarted after every delivery, with late, duplicate and replayed rows."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, datetime, timedelta

import pytest

from starloom.plans.incremental import store_headers
from starloom.plans.schema import LIVE_FACT_ORDERS
from starloom.quality.rule_sets import COLUMN_RULES, get_rule_set
from starloom.sources.raw import RawZone
from starloom.streaming.daily_totals import (
    DAILY_QUALITY,
    DAILY_SALES,
    monitor_quality,
    track_daily_sales,
)
from starloom.streaming.deliveries import (
    DELIVERY_SCHEMAS,
    run_available_now,
    read_delivery_stream,
)
from starloom.streaming.ingest import (
    INVOICE_LINES,
    clean_extracts,
    store_deduplicated,
    upsert_food_fact,
)
from starloom.streaming.order_matching import (
    LINE_MATCHES,
    match_lines,
    read_matched_lines,
)
from starloom.streaming.prices import LAST_PRICES, PRICE_CHANGES, track_price_changes
from tests.comparing import assert_matches_sql, assert_rows
from tests.faults import FAULT_MESSAGE

NAN = float("nan")
START = datetime(2024, 3, 9)


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


class StreamHarness:
    """Writes input rows (omitted columns default to null) and runs a streaming job from its checkpoint."""

    def __init__(self, spark, frame, folder):
        self.spark = spark
        self.frame = frame
        self.folder = folder

    def deliver(self, table, *rows):
        schema = DELIVERY_SCHEMAS[table]
        columns = self.frame(schema, []).columns
        self.send(
            table,
            self.frame(
                schema, [[row.get(column) for column in columns] for row in rows]
            ),
        )

    def send(self, table, df):
        df.coalesce(1).write.mode("append").parquet(f"{self.folder}/inbox/{table}")

    def stream(self, table, bytes_per_batch=None):
        return read_delivery_stream(
            self.spark, f"{self.folder}/inbox", table, bytes_per_batch
        )

    def run(self, job):
        run_available_now(job, f"{self.folder}/checkpoint")


@pytest.fixture
def feed(spark, frame, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)
    return StreamHarness(spark, frame, tmp_path)


def test_cleaned_extracts_can_be_read_from_the_lake(feed, lake):
    (rules,) = get_rule_set("music_customers")
    for extract_date, first_name in (
        (date(2024, 2, 1), "Ana"),
        (date(2024, 1, 1), " "),
    ):
        feed.deliver(
            rules.table,
            {"customer_id": 1, "first_name": first_name, "extract_date": extract_date},
        )
        feed.run(clean_extracts(feed.stream(rules.table), rules, lake))
    columns = ["run_date", "first_name", "company", "failed_checks"]
    latest_row = ("2024-02-01", "Ana", "UNKNOWN", 1)
    assert_rows(
        lake.history(rules.database, rules.table).select(columns),
        [latest_row, ("2024-01-01", " ", "UNKNOWN", 2)],
    )
    assert_rows(lake.latest(rules.database, rules.table).select(columns), [latest_row])
    assert_rows(
        lake.snapshot(rules.database, rules.table, date(2024, 2, 1)).select(columns),
        [latest_row],
    )
    with pytest.raises(ValueError, match="A stream writes"):
        lake.replace(
            lake.latest(rules.database, rules.table),
            rules.database,
            rules.table,
            date(2024, 3, 1),
        )


def test_duplicates_are_dropped_regardless_of_arrival_delay(feed, mart):
    first_line, second_line, later_line = (
        {"invoice_line_id": line_id, "landed_at": hours_after_start(hours)}
        for line_id, hours in ((1, 0), (2, 0), (3, 900))
    )
    for delivery in (
        [first_line, first_line],
        [first_line, second_line, later_line],
        [first_line, later_line],
    ):
        feed.deliver("music_invoice_lines", *delivery)
        feed.run(store_deduplicated(feed.stream("music_invoice_lines"), mart))
    assert_rows(mart.read(INVOICE_LINES).select("invoice_line_id"), [(1,), (2,), (3,)])


def run_on_unordered_files(feed, data_dir, tables, build_job):
    """Split each table into four files spanning its full time range; stream one per micro-batch, restarting halfway."""
    for buckets in ((0, 1), (2, 3)):
        for name, df in RawZone(feed.spark, data_dir).tables(tables).items():
            for bucket in buckets:
                feed.send(name, df.filter(f"pmod(hash(landed_at), 4) = {bucket}"))
        feed.run(build_job(*(feed.stream(name, bytes_per_batch=1) for name in tables)))


def test_deduplication_keeps_all_line_ids_when_files_arrive_out_of_order(
    feed, mart, small_dir
):
    run_on_unordered_files(
        feed,
        small_dir,
        ["music_invoice_lines"],
        lambda lines_df: store_deduplicated(lines_df, mart),
    )
    assert_matches_sql(
        mart.read(INVOICE_LINES),
        "SELECT DISTINCT * FROM music_invoice_lines",
        small_dir,
    )


def test_line_matching_is_independent_of_file_order(feed, mart, small_dir):
    tables = ["food_order_details", "food_orders"]
    run_on_unordered_files(
        feed,
        small_dir,
        tables,
        lambda lines_df, headers_df: match_lines(lines_df, headers_df, mart),
    )
    expected_sql = """
        SELECT line_id, d.order_id, o.order_id IS NOT NULL AS matched, customer_id, order_date
        FROM food_order_details d
        LEFT JOIN food_orders o ON d.order_id = o.order_id AND abs(epoch(d.landed_at - o.landed_at)) <= 48 * 3600
    """
    assert_matches_sql(read_matched_lines(mart), expected_sql, small_dir)


def test_upsert_keeps_highest_line_id_regardless_of_arrival_order(feed, frame, mart):
    store_headers(
        mart,
        frame(
            "order_id bigint, customer_id string, order_date timestamp_ntz",
            [(1, None, START)],
        ),
    )
    for line_ids in ([2], [3, 3], [1]):
        lines = [
            {"line_id": line_id, "order_id": 1, "quantity": line_id}
            for line_id in line_ids
        ]
        feed.deliver("food_order_details", *lines, {"line_id": 9, "order_id": 404})
        feed.run(upsert_food_fact(feed.stream("food_order_details"), mart))
    fact_df = mart.read(LIVE_FACT_ORDERS).select(
        "source_order_id", "product_id", "customer_id", "date_key", "quantity"
    )
    assert_rows(fact_df, [("NW_1", "UNKNOWN", "UNKNOWN", 20240309, 3)])


def test_late_invoices_are_not_dropped_after_far_future_invoice(feed, mart):
    future_date = datetime(2044, 1, 1)
    deliveries = [
        [(START, 1.0, 168), (future_date, 5.0, 168), (None, 9.0, 168)],
        [(START, NAN, 169), (START, -0.25, 5000)],
    ]
    for invoices in deliveries:
        feed.deliver(
            "music_invoices",
            *(
                {"invoice_date": d, "total": t, "landed_at": hours_after_start(h)}
                for d, t, h in invoices
            ),
        )
        feed.run(track_daily_sales(feed.stream("music_invoices"), mart))
    assert_rows(
        mart.read(DAILY_SALES),
        [(START.date(), 3, 0.75, 2), (future_date.date(), 1, 5.0, 0)],
    )


def test_quality_alert_clears_when_valid_rows_lower_failure_rate(feed, mart):
    table = "food_order_details"
    valid_row = {
        "order_id": 1,
        "product_id": 1,
        "unit_price": 0.0,
        "quantity": 1,
        "landed_at": START,
    }
    invalid_row = valid_row | {"unit_price": NAN, "quantity": -1}
    for delivery, expected_count, expected_alert in (
        ([invalid_row] + [valid_row] * 48, 49, True),
        ([valid_row], 50, False),
    ):
        feed.deliver(table, *delivery)
        feed.run(monitor_quality(feed.stream(table), COLUMN_RULES[table], mart))
        assert_rows(
            mart.read(DAILY_QUALITY),
            [(START.date(), expected_count, 1, 1, 1, expected_alert)],
        )


@pytest.fixture
def crash_after(mart, monkeypatch):
    """Provide a context manager that fails a job right after it upserts the given table, forcing a batch replay."""
    original_upsert = mart.upsert

    @contextmanager
    def inject_failure(target_table):
        def upsert_then_fail(table, batch_df):
            original_upsert(table, batch_df)
            if table is target_table:
                raise RuntimeError(FAULT_MESSAGE)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match=FAULT_MESSAGE
        ):
            patch.setattr(mart, "upsert", upsert_then_fail)
            yield

    return inject_failure


def test_lines_match_within_exactly_48_hours_across_dst_change_and_replay(
    feed, mart, configure, crash_after
):
    configure("spark.sql.session.timeZone", "America/New_York")
    tables = ("food_order_details", "food_orders")

    def deliver_and_run(lines, orders):
        feed.deliver(
            tables[0],
            *(
                {
                    "line_id": line_id,
                    "order_id": order_id,
                    "landed_at": hours_after_start(h),
                }
                for line_id, order_id, h in lines
            ),
        )
        feed.deliver(
            tables[1],
            *(
                {
                    "order_id": order_id,
                    "customer_id": "AB",
                    "landed_at": hours_after_start(h),
                }
                for order_id, h in orders
            ),
        )
        feed.run(match_lines(*map(feed.stream, tables), mart))

    with crash_after(LINE_MATCHES):
        deliver_and_run([(1, 7, -0.01), *[(2, 7, 0)] * 5000, (3, None, 0)], [])
    deliver_and_run([(2, 7, 0), (4, 7, 96), (5, 7, 96.01), (6, 404, 97)], [(7, 48)])
    matched = [(line_id, 7, True, "AB", None) for line_id in [2] * 5001 + [4]]
    unmatched = [
        (line_id, order_id, False, None, None)
        for line_id, order_id in ((1, 7), (3, None), (5, 7), (6, 404))
    ]
    assert_rows(read_matched_lines(mart), matched + unmatched)


def test_price_events_are_stored_once_even_if_a_batch_is_replayed(
    feed, mart, crash_after
):
    extract_dates = [date(2024, month, 1) for month in (1, 2, 3)]
    prices_by_product = {1: [1.0, ..., 2.0], 2: [None, NAN, NAN], 3: [..., 5.0, 5.0]}
    for i, extract_date in enumerate(extract_dates):
        rows = [
            {
                "product_id": product_id,
                "unit_price": prices[i],
                "extract_date": extract_date,
            }
            for product_id, prices in prices_by_product.items()
            if prices[i] is not ...
        ]
        feed.deliver("food_products", *rows)
        if i == 1:
            with crash_after(LAST_PRICES):
                feed.run(track_price_changes(feed.stream("food_products"), mart))
        feed.run(track_price_changes(feed.stream("food_products"), mart))
    assert_rows(
        mart.read(PRICE_CHANGES),
        [
            (1, extract_dates[2], extract_dates[0], 1.0, 2.0),
            (2, extract_dates[1], extract_dates[0], None, NAN),
        ],
    )
