"""Tests for data quality rules, rule chains and audit logs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starloom.operators.conform import prepend_literal_columns, union_by_name
from starloom.quality import expected_sql
from starloom.quality.audit import build_audit_log, count_check_results, sample_failures
from starloom.quality.chain import clean, clean_with_status
from starloom.quality.quarantine import quarantine
from starloom.quality.queries import dq_failure_sample
from starloom.quality.rules import (
    TRANSFORMER,
    expression_rule,
    constant_fallback,
    fallback,
    fill_unknown,
    fill_zero,
    is_positive,
    not_null,
    python_rule,
    validator,
)
from tests.comparing import assert_rows, get_executed_plan, run_sql, to_tuples

NAN = float("nan")


@pytest.fixture
def prices(frame):
    return frame("id int, x double", [(1, None), (2, -1.0), (3, 0.0), (4, NAN)])


def get_logged_statuses(df, rules, **options):
    """Map each row key to its space-separated audit log statuses, in step order."""
    records = sorted(
        build_audit_log(df, rules, **options)
        .select("row_key", "step", "status")
        .collect()
    )
    return {
        key: " ".join(status for k, _, status in records if k == key)
        for key, _, _ in records
    }


def test_failed_rule_preserves_value_and_skips_remaining_rules(prices):
    rules = {"x": [not_null, is_positive]}
    assert get_logged_statuses(prices, rules) == {
        "1": "failed skipped",
        "2": "passed failed",
        "3": "passed passed",
        "4": "failed skipped",
    }
    assert_rows(
        clean_with_status(prices, rules),
        [
            (1, None, "dirty", "not_null", "Value cannot be null"),
            (2, -1.0, "dirty", "is_positive", "Value must be non-negative"),
            (3, 0.0, "valid", None, None),
            (4, NAN, "dirty", "not_null", "Value cannot be null"),
        ],
    )


def test_transformer_ends_chain_on_success_or_failure(prices):
    rules = {"x": [fill_zero, is_positive]}
    assert get_logged_statuses(prices, rules) == {
        "1": "success skipped",
        "2": "failed skipped",
        "3": "failed skipped",
        "4": "success skipped",
    }
    expected = [
        (1, 0.0, "success"),
        (2, -1.0, "error"),
        (3, 0.0, "error"),
        (4, 0.0, "success"),
    ]
    assert_rows(
        clean_with_status(prices, rules).select("id", "x", "x_status"), expected
    )


def test_failure_skips_fallback_without_rescue(prices):
    rules = {"x": [not_null, constant_fallback(9)]}
    assert get_logged_statuses(prices.filter("id < 3"), rules) == {
        "1": "failed skipped",
        "2": "passed recovered",
    }


def test_rescue_applies_fallback_only_to_failed_values(prices):
    rules = {"x": [not_null, constant_fallback(9), is_positive]}
    assert get_logged_statuses(prices.filter("id < 3"), rules, rescue=True) == {
        "1": "failed recovered skipped",
        "2": "passed skipped failed",
    }
    assert_rows(
        clean(prices, rules, rescue=True), [(1, 9.0), (2, -1.0), (3, 0.0), (4, 9.0)]
    )


def test_next_fallback_applies_when_fallback_raises(prices):
    rules = {"x": [not_null, is_positive, fallback(abs), constant_fallback(9)]}
    columns = ["id", "x", "x_status", "x_failed_rule"]
    rescued_df = clean_with_status(prices.filter("id < 4"), rules, rescue=True).select(
        columns
    )
    assert_rows(
        rescued_df,
        [
            (1, 9.0, "recovered", "not_null"),
            (2, 1.0, "recovered", "is_positive"),
            (3, 0.0, "valid", None),
        ],
    )


def test_clean_is_idempotent_and_avoids_shuffles_and_python_udfs(frame):
    df = frame("name string, `a.b` int", [(None, 1), (" ", None), (" x ", 2)])
    rules = {"name": [fill_unknown], "a.b": [fill_unknown], "absent": [fill_unknown]}
    expected = [("UNKNOWN", "1"), ("UNKNOWN", "UNKNOWN"), (" x ", "2")]
    assert_rows(clean(df, rules), expected)
    assert_rows(clean(clean(df, rules), rules), expected)
    assert "Exchange" not in get_executed_plan(
        clean(df, rules)
    ) and "Python" not in get_executed_plan(clean(df, rules))


def test_empty_rules_return_input_and_produce_no_checks(prices):
    assert clean(prices, {}) is prices
    assert (
        build_audit_log(prices, {"x": []}).dtypes
        == build_audit_log(prices, {"x": [not_null]}).dtypes
    )
    assert (
        build_audit_log(prices, {}).isEmpty()
        and count_check_results(prices, {}).isEmpty()
    )


def test_untagged_function_acts_as_validator_and_propagates_result(frame):
    def stripped(value):
        return value.strip()

    rules = {"x": [stripped, not_null]}
    df = frame("id int, x string", [(1, " a "), (2, None)])
    audit_df = build_audit_log(df, rules).filter("step = 1").drop("column_name", "step")
    null_error = "'NoneType' object has no attribute 'strip'"
    assert_rows(
        audit_df,
        [
            ("1", "unknown", "stripped", "passed", "a", None),
            ("2", "unknown", "stripped", "failed", None, null_error),
        ],
    )


def test_python_rule_changes_type_only_with_explicit_return_type(frame):
    df = frame("x string", [("12",), ("junk",)])
    converted_df = clean_with_status(
        df, {"x": [python_rule(int, TRANSFORMER, returns=LongType())]}
    )
    assert_rows(
        converted_df.select("x", "x_status"), [(12, "success"), (None, "error")]
    )
    type_mismatch_df = clean_with_status(df, {"x": [validator(len)]})
    assert_rows(
        type_mismatch_df.select("x", "x_status"), [("12", "dirty"), ("junk", "dirty")]
    )


def test_python_rules_are_not_called_after_chain_short_circuits(frame, tmp_path):
    def make_spy_rule(step: str):
        def short(value):
            (tmp_path / f"{step} saw {value}").touch()
            if len(value) > 2:
                raise ValueError("Too long")
            return value

        return short

    rules = {
        "x": [
            not_null,
            make_spy_rule("first"),
            make_spy_rule("second"),
            fill_unknown,
            make_spy_rule("third"),
        ]
    }
    result = clean_with_status(
        frame("x string", [(None,), ("long",), ("ok",)]), rules
    ).select("x", "x_failed_rule")
    assert_rows(result, [(None, "not_null"), ("long", "short"), ("ok", "fill_unknown")])
    assert {path.name for path in tmp_path.iterdir()} == {
        "first saw long",
        "first saw ok",
        "second saw ok",
    }


def test_long_expression_rule_chain_avoids_plan_explosion(spark):
    rules = [
        expression_rule(f"not_{n}", lambda x, n=n: x != n, f"Is {n}") for n in range(30)
    ]
    rules.append(
        expression_rule(
            "negate", lambda x: x.isNotNull(), "Missing", becomes=lambda x: -x
        )
    )
    result = clean_with_status(spark.range(29, 31), {"id": rules})
    assert_rows(
        result, [(29, "dirty", "not_29", "Is 29"), (-30, "success", None, None)]
    )


def test_check_counts_match_audit_log(prices):
    rules = {"id": [not_null], "x": [not_null, is_positive, fill_zero]}
    audit_df = build_audit_log(prices, rules).replace("success", "passed", "status")
    expected_df = (
        audit_df.groupBy("column_name", "step")
        .pivot("status", ["passed", "failed", "skipped"])
        .count()
        .fillna(0)
    )
    assert_rows(
        count_check_results(prices, rules).drop("role_type", "rule_name"),
        to_tuples(expected_df.toArrow()),
    )


def test_quarantine_stores_every_row_once_and_unchanged(frame, tmp_path):
    lines_df = frame(
        "parent int, x double", [(1, 2.0), (1, 2.0), (9, -1.0), (None, NAN)]
    )
    rules = {"parent": [not_null], "x": [not_null, is_positive, fill_zero]}
    result = quarantine(
        lines_df, rules, str(tmp_path), parents={"parent": frame("id int", [(1,)])}
    )
    assert_rows(result.accepted, [(1, 2.0), (1, 2.0)])
    assert_rows(
        result.quarantined,
        [
            (9, -1.0, "x:is_positive,parent:orphan"),
            (None, NAN, "parent:not_null,x:not_null"),
        ],
    )


def test_failure_sample_contains_up_to_twenty_actual_failures_per_check(
    spark, small_dir
):
    sampled_tables = {
        "music_invoices",
        "music_invoice_lines",
        "food_orders",
        "food_order_details",
    }
    failed_checks = to_tuples(run_sql(expected_sql.FAILED_CHECKS, small_dir))
    failures = {
        (table, column, rule, int(key))
        for table, key, column, rule, _ in failed_checks
        if table in sampled_tables
    }
    counts = Counter(failure[:3] for failure in failures)
    sample = to_tuples(dq_failure_sample(spark, small_dir).toArrow())
    assert all(row[:4] in failures and row[4] == counts[row[:3]] for row in sample)
    assert Counter(row[:3] for row in set(sample)) == {
        check: min(count, 20) for check, count in counts.items()
    }


def test_failure_sample_is_deterministic_per_seed_and_unbiased(spark):
    failures_df = prepend_literal_columns(
        spark.range(10).toDF("row_key"), table_name="t", column_name="c", rule_name="r"
    )
    reordered_df = (
        failures_df.union(failures_df).orderBy(F.desc("row_key")).repartition(3)
    )
    assert_rows(
        sample_failures(reordered_df, 5, seed=1),
        to_tuples(sample_failures(failures_df, 5, seed=1).toArrow()),
    )
    sample_counts = Counter(
        row.row_key
        for row in union_by_name(
            sample_failures(failures_df, 5, seed) for seed in range(24)
        ).collect()
    )
    assert len(sample_counts) == 10 and all(
        5 <= count <= 19 for count in sample_counts.values()
    )
