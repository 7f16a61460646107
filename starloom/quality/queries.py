"""Data quality jobs over the raw zone. Each takes a SparkSession and the directory of the raw tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.conform import prepend_literal_columns, union_by_name
from starloom.quality.audit import (
    audit_tables,
    build_audit_log,
    count_check_results,
    build_quality_report,
    sample_failures,
    store_report,
)
from starloom.quality.chain import (
    FAILED,
    PASSED,
    SKIPPED,
    SUCCESS,
    build_checks,
    clean,
    clean_with_status,
)
from starloom.quality.email_rules import EMAIL_RULES
from starloom.quality.quarantine import ACCEPTED, QUARANTINED, quarantine
from starloom.quality.rule_sets import AUDIT_RULES, COLUMN_RULES, get_rule_set
from starloom.quality.rules import (
    VALIDATOR,
    Rule,
    constant_fallback,
    fill_unknown,
    fill_zero,
    is_positive,
    not_null,
)
from starloom.sources.catalog import DATED_TABLES, DEFAULT_TRACK_PRICE, YEAR_END
from starloom.sources.lake import Lake
from starloom.sources.raw import EXTRACT_DATE, RawZone
from starloom.workspace import new_scratch_path


def dq_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all food customer extracts. The ``email`` rule is ignored because this source has no such column."""
    rules = {**COLUMN_RULES["food_customers"], "email": [fill_unknown], "city": []}
    return clean(RawZone(spark, data_dir).table("food_customers"), rules)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that track names, invoice totals and food order employee IDs are not missing."""
    columns = {
        "music_tracks": "name",
        "music_invoices": "total",
        "food_orders": "employee_id",
    }
    return _validate(RawZone(spark, data_dir), columns, not_null)


def dq_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that track lengths, invoice totals and phone extensions (stored as strings) are non-negative numbers."""
    columns = {
        "music_tracks": "milliseconds",
        "music_invoices": "total",
        "food_employees": "extension",
    }
    return _validate(RawZone(spark, data_dir), columns, is_positive)


def dq_fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current music customer's company, filling and flagging missing or blank values."""
    customers = clean_with_status(
        RawZone(spark, data_dir).current("music_customers"), {"company": [fill_unknown]}
    )
    return customers.select(
        "customer_id", "company", (F.col("company_status") == SUCCESS).alias("filled")
    )


def dq_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing invoice totals with zero and flag them to distinguish them from free orders."""
    invoices = clean_with_status(
        RawZone(spark, data_dir).table("music_invoices"), {"total": [fill_zero]}
    )
    return invoices.select(
        "invoice_id", "total", (F.col("total_status") == SUCCESS).alias("filled")
    )


def dq_rule_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final value and status of each food order line measure. The order of a column's rules matters."""
    rules = {
        "unit_price": [not_null, is_positive],
        "quantity": [is_positive, fill_zero],
        "discount": [fill_zero, is_positive],
        "product_id": [],
    }
    lines = clean_with_status(
        RawZone(spark, data_dir).table("food_order_details"), rules
    )
    return lines.select(
        "line_id", *(name + suffix for name in rules for suffix in ("", "_status"))
    )


def dq_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines with missing or negative prices replaced by the default track price."""
    rules = {
        "unit_price": [not_null, is_positive, constant_fallback(DEFAULT_TRACK_PRICE)]
    }
    lines = clean_with_status(
        RawZone(spark, data_dir).table("music_invoice_lines"), rules, rescue=True
    )
    return lines.selectExpr(
        "invoice_line_id",
        "unit_price",
        "unit_price_status AS status",
        "unit_price_failed_rule AS failed_rule",
    )


def dq_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply custom Python rules to current music customers' emails and include any exception messages."""
    customers = clean_with_status(
        RawZone(spark, data_dir).current("music_customers"), EMAIL_RULES
    )
    return customers.selectExpr(
        "customer_id", "email", "email_status AS status", "email_details AS details"
    )


def dq_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of all checks on food order lines, invoices and current music customers."""
    rule_set = get_rule_set("food_order_details", "music_invoices", "music_customers")
    return audit_tables(
        spark, RawZone(spark, data_dir).current, rule_set, build_audit_log
    )


def filter_audit_status(
    spark: SparkSession, data_dir: str, status: str = FAILED
) -> DataFrame:
    """Filter both sources' audit records by ``status``. A failed transformer means the value needed no repair."""
    records = audit_tables(
        spark,
        RawZone(spark, data_dir).current,
        AUDIT_RULES,
        partial(build_audit_log, status=status),
    )
    return records.select(
        "table_name", "row_key", "column_name", "rule_name", "role_type"
    )


def dq_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_date: date = YEAR_END,
) -> DataFrame:
    """Write the quality report for both sources to the lake under the run date and return the stored report."""
    lake = Lake(spark, lake_dir or new_scratch_path(spark, "lake"))
    return store_report(_current_check_counts(spark, data_dir), lake, run_date)


def dq_check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, passed and failed check counts in one row. The total includes skipped checks."""
    return _current_check_counts(spark, data_dir).agg(
        F.sum(F.col(PASSED) + F.col(FAILED) + F.col(SKIPPED)).alias("total_checks"),
        F.sum(PASSED).alias("passed_checks"),
        F.sum(FAILED).alias("failed_checks"),
    )


def dq_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checks per status, for use in a bar chart."""
    report = build_quality_report(_current_check_counts(spark, data_dir))
    return report.filter("section = 'status'").select("status", "check_count")


def dq_failure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed checks per table and rule, for use in a heat map."""
    report = build_quality_report(_current_check_counts(spark, data_dir))
    return report.filter("section = 'failure'").select(
        "table_name", "rule_name", "check_count"
    )


def dq_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each validated column's failure rate between consecutive extracts to detect declining data quality."""
    count_per_extract = partial(count_check_results, by=[EXTRACT_DATE])
    counts = audit_tables(
        spark,
        RawZone(spark, data_dir).table,
        get_rule_set(*DATED_TABLES),
        count_per_extract,
    )
    extract_window = Window.partitionBy("table_name", "column_name").orderBy(
        EXTRACT_DATE
    )
    return (
        counts.filter(F.col("role_type") == VALIDATOR)
        .groupBy("table_name", EXTRACT_DATE, "column_name")
        .agg(
            F.max(F.col(PASSED) + F.col(FAILED) + F.col(SKIPPED)).alias("row_count"),
            F.sum(FAILED).alias("failed_count"),
        )
        .withColumn("failure_rate", F.col("failed_count") / F.col("row_count"))
        .withColumn("previous_rate", F.lag("failure_rate").over(extract_window))
        .withColumn(
            "worse",
            F.coalesce(F.col("failure_rate") > F.col("previous_rate"), F.lit(False)),
        )
    )


def dq_failure_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of failing orders and order lines per check, for manual review."""
    rule_set = get_rule_set(
        "music_invoices", "music_invoice_lines", "food_orders", "food_order_details"
    )
    failures = audit_tables(
        spark,
        RawZone(spark, data_dir).table,
        rule_set,
        partial(build_audit_log, status=FAILED),
    )
    return sample_failures(
        failures.withColumn("row_key", F.col("row_key").cast("bigint")), size, seed
    )


def dq_quarantine(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split food order lines into accepted and quarantined tables, and return each line's outcome and reasons."""
    raw = RawZone(spark, data_dir)
    result = quarantine(
        raw.table("food_order_details"),
        COLUMN_RULES["food_order_details"],
        target_dir or new_scratch_path(spark, "quarantine"),
        parents={"order_id": raw.table("food_orders").select("order_id")},
    )
    outcomes = union_by_name(
        [
            prepend_literal_columns(result.accepted, outcome=ACCEPTED),
            prepend_literal_columns(result.quarantined, outcome=QUARANTINED),
        ]
    )
    return outcomes.select("line_id", "outcome", "reasons")


def _current_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_tables(
        spark, RawZone(spark, data_dir).current, AUDIT_RULES, count_check_results
    )


def _validate(raw: RawZone, column_by_table: dict[str, str], rule: Rule) -> DataFrame:
    results = []
    for name, table in raw.tables(column_by_table).items():
        (check,) = build_checks(table, {column_by_table[name]: [rule]})
        results.append(
            prepend_literal_columns(
                table.select(table[0].alias("row_key"), check.held.alias("passed")),
                table_name=name,
            )
        )
    return union_by_name(results)
