"""Tests that check profiles on a worked example and compare approximate statistics with exact values."""

from __future__ import annotations

import bisect
from collections import defaultdict
from datetime import date
from decimal import Decimal

from starloom.profiling import expected_sql, queries
from starloom.profiling.counts import (
    count_duplicate_rows,
    build_column_inventory,
    missing_rate_drift,
)
from starloom.profiling.estimates import find_hot_keys
from starloom.profiling.outliers import compute_outlier_stats, find_outlier_rows
from starloom.profiling.profile import profile_tables
from starloom.reports import expected_sql as reports_sql
from starloom.reports.customers import approx_active_customers
from tests.comparing import assert_rows, run_sql, to_tuples

NAN = float("nan")


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) if exact else estimate == 0


def test_profile_metrics_match_worked_example(frame):
    tables = {
        "t": frame(
            "x double", [(x,) for x in (1.0, 2.0, 2.0, 3.0, 4.0, 100.0, None, NAN)]
        )
    }
    assert_rows(count_duplicate_rows(tables), [("t", 8, 2, 25.0)])
    assert_rows(
        compute_outlier_stats(tables), [("t", "x", 8, 6, 2.0, 3.75, -0.625, 6.375, 1)]
    )
    assert_rows(
        profile_tables(tables),
        [("t", "x", "double", 2, "25.00%", "25.00%", "1", "12.50%")],
    )
    assert_rows(find_outlier_rows(tables["t"], "x"), [(100.0,)])


def test_profile_supports_arbitrary_column_names_and_types(frame):
    schema = "`unit.price` decimal(5,2), value boolean, count bigint, `column name` array<int>"
    df = frame(
        schema, [(Decimal("1.50"), True, None, [1]), (Decimal("1.50"), None, None, [2])]
    )
    assert_rows(
        profile_tables({"t": df}).drop("table_name", "data_type"),
        [
            ("unit.price", 0, "0.00%", "50.00%", "0", "0.00%"),
            ("value", 1, "50.00%", "0.00%", "N/A", "N/A"),
            ("count", 2, "100.00%", "50.00%", "0", "0.00%"),
            ("column name", 0, "0.00%", "0.00%", "N/A", "N/A"),
        ],
    )


def test_empty_table_is_listed_but_not_profiled(frame):
    tables = {"t": frame("x int, y string", [])}
    assert_rows(
        build_column_inventory(tables),
        [("t", "x", 1, "int", 0, 0), ("t", "y", 2, "string", 0, 0)],
    )
    assert_rows(
        compute_outlier_stats(tables), [("t", "x", 0, 0, None, None, None, None, 0)]
    )
    assert (
        profile_tables(tables).isEmpty()
        and count_duplicate_rows(tables).isEmpty()
        and find_outlier_rows(tables["t"], "x").isEmpty()
    )


def test_missing_rate_change_equal_to_tolerance_is_not_drift(frame):
    null_counts = {date(2024, 1, 1): 5, date(2024, 2, 1): 7, date(2024, 3, 1): 10}
    df = frame(
        "x int, day date",
        [
            (None if n < count else n, day)
            for day, count in null_counts.items()
            for n in range(100)
        ],
    )
    assert_rows(
        missing_rate_drift({"t": df}, "day").select("day", "drifted"),
        zip(null_counts, [False, False, True]),
    )


def test_finds_hot_key_among_nulls_and_rare_keys(spark):
    keys_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 10 = 0 THEN id END AS k"
    )
    assert_rows(
        find_hot_keys({"t": keys_df}, {"t": ["k"]}), [("t", "k", "-1", 20_000, 200)]
    )


def test_approx_distinct_counts_are_within_tolerance(spark, small_dir, awkward_dir):
    for data_dir in (small_dir, awkward_dir):
        exact_counts = {
            (r["table_name"], r["column_name"]): r
            for r in run_sql(expected_sql.COLUMN_COUNTS, data_dir).to_pylist()
        }
        estimates = queries.approx_column_distinct(spark, data_dir).collect()
        assert len(estimates) == len(exact_counts)
        for table, column, row_count, missing_count, estimate in estimates:
            expected = exact_counts[table, column]
            assert (row_count, missing_count) == (
                expected["row_count"],
                expected["missing_count"],
            )
            assert is_within_tolerance(estimate, expected["distinct_count"]), (
                table,
                column,
            )


def test_approx_quartiles_are_within_rank_error_bound(spark, small_dir, awkward_dir):
    for data_dir in (small_dir, awkward_dir):
        values_by_column = defaultdict(list)
        for table, column, value in to_tuples(
            run_sql(
                f"FROM ({expected_sql.NUMERIC_CELLS}) WHERE value IS NOT NULL", data_dir
            )
        ):
            values_by_column[table, column].append(value)
        for row in queries.approx_iqr_outliers(spark, data_dir).collect():
            values = sorted(values_by_column[row.table_name, row.column_name])
            assert row.value_count == len(values)
            assert row.outlier_count == sum(
                not row.lower_bound <= value <= row.upper_bound for value in values
            )
            for p, estimate in ((0.25, row.q1), (0.75, row.q3)):
                assert (
                    bisect.bisect_left(values, estimate)
                    <= (p + 0.001) * len(values) + 1
                )
                assert (
                    bisect.bisect_right(values, estimate)
                    >= (p - 0.001) * len(values) - 1
                )


def test_approx_active_customer_counts_are_within_tolerance(
    spark, small_dir, awkward_dir
):
    for data_dir in (small_dir, awkward_dir):
        exact_counts = {
            row[:3]: row[3]
            for row in to_tuples(run_sql(reports_sql.EXACT_ACTIVE_CUSTOMERS, data_dir))
        }
        estimates = {
            row[:3]: row[3]
            for row in to_tuples(approx_active_customers(spark, data_dir).toArrow())
        }
        assert estimates.keys() == exact_counts.keys()
        assert all(
            is_within_tolerance(estimates[period], exact_counts[period])
            for period in exact_counts
        )
