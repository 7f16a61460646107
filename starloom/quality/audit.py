"""Data quality auditing: the audit log, check counts computed without building the log, and failure samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import column
from starloom.functions.measures import sum_or_zero
from starloom.operators.conform import (
    prepend_literal_columns,
    literal_frame,
    union_by_name,
)
from starloom.operators.ordering import first_rows_per_group
from starloom.operators.sizing import repartition_if_small
from starloom.quality.chain import FAILED, PASSED, SKIPPED, Check, build_checks
from starloom.quality.rule_sets import RuleSet, TableRules
from starloom.quality.rules import ColumnRules
from starloom.sources.catalog import TableReader
from starloom.sources.lake import RUN_DATE, Lake
from starloom.steps import run_concurrently

ALL = "ALL"
REPORT_TABLE = ("quality", "report")

_CHECK_SCHEMA = "column_name string, step int, role_type string, rule_name string"


def build_audit_log(
    df: DataFrame,
    rules: ColumnRules,
    *,
    row_key: str | None = None,
    status: str | None = None,
    rescue: bool = False,
) -> DataFrame:
    """Return one audit record per row, checked column and rule, optionally filtered by ``status``.

    DataFrames have no row index, so records identify their source row by ``row_key`` (default: the first column).
    ``value`` is the value after the step, and ``details`` is the failure message.
    """
    checks = build_checks(df, rules, rescue)
    if not checks:
        schema = f"row_key string, {_CHECK_SCHEMA}, status string, value string, details string"
        return literal_frame(df.sparkSession, [], schema)
    statuses = [check.status for check in checks]
    records = (
        F.struct(
            *_build_check_labels(check),
            check_status.alias("status"),
            check.value_after.cast("string").alias("value"),
            F.when(check.failed, check.message).alias("details"),
        )
        for check, check_status in zip(checks, statuses)
    )
    # Failures are rare, so filter out rows with no matching status before exploding them.
    source_df = (
        repartition_if_small(df)
        if status is None
        else df.filter(F.lit(status).isin(*statuses))
    )
    audit_df = source_df.select(
        column(row_key or df.columns[0]).cast("string").alias("row_key"),
        F.inline(F.array(*records)),
    )
    return audit_df if status is None else audit_df.filter(F.col("status") == status)


def count_check_results(
    df: DataFrame, rules: ColumnRules, by: Sequence[str] = (), rescue: bool = False
) -> DataFrame:
    """Count the ``passed``, ``failed`` and ``skipped`` values for each check in a single aggregation.

    A transformer or fallback that replaced a value counts as passed.
    """
    checks = build_checks(df, rules, rescue)
    if not checks:
        schema = f"{_CHECK_SCHEMA}, {PASSED} bigint, {FAILED} bigint, {SKIPPED} bigint"
        return union_by_name(
            [df.select(*by).limit(0), literal_frame(df.sparkSession, [], schema)]
        )
    count_structs, row_count = [], F.count("*")
    for check in checks:
        passed = F.count_if(check.held)
        failed = F.count_if(check.failed)
        skipped = row_count - passed - failed
        count_structs.append(
            F.struct(
                *_build_check_labels(check),
                passed.alias(PASSED),
                failed.alias(FAILED),
                skipped.alias(SKIPPED),
            )
        )
    return (
        df.groupBy(*by)
        .agg(F.array(*count_structs).alias("_tallies"))
        .select(*by, F.inline("_tallies"))
    )


def audit_tables(
    spark: SparkSession,
    read_table: TableReader,
    rule_set: RuleSet,
    audit_fn: Callable[[DataFrame, ColumnRules], DataFrame],
) -> DataFrame:
    """Apply ``audit_fn`` to each table in a rule set and union the results, adding ``db_name`` and ``table_name``.

    ``audit_fn`` is typically ``build_audit_log`` or ``count_check_results``.
    """

    def audit_table(entry: TableRules) -> DataFrame:
        return prepend_literal_columns(
            audit_fn(read_table(entry.table), entry.columns),
            db_name=entry.database,
            table_name=entry.table,
        )

    return union_by_name(run_concurrently(spark, audit_table, rule_set))


def build_quality_report(counts: DataFrame) -> DataFrame:
    """Summarize a run's check counts in three sections: the total, checks per status, and failures per table and rule.

    A fill rule fails on every value that needs no filling, so its failures represent valid values.
    """
    group_columns = ["table_name", "rule_name", "status"]
    by_status = counts.unpivot(
        ["table_name", "rule_name"], [PASSED, FAILED, SKIPPED], "status", "checks"
    )
    is_total = F.grouping("status") == 1
    is_per_status = F.grouping("rule_name") == 1
    section = (
        F.when(is_total, "total").when(is_per_status, "status").otherwise("failure")
    )
    return (
        by_status.groupingSets([[], ["status"], group_columns], *group_columns)
        .agg(section.alias("section"), sum_or_zero("checks").alias("check_count"))
        .filter(
            f"section = 'total' OR check_count > 0 AND (section = 'status' OR status = '{FAILED}')"
        )
        .select("section", *group_columns, "check_count")
        .fillna(ALL)
    )


def store_report(counts: DataFrame, lake: Lake, run_date: date) -> DataFrame:
    """Overwrite the ``run_date`` snapshot of the lake's ``REPORT_TABLE`` with the quality report and read it back."""
    lake.replace(build_quality_report(counts), *REPORT_TABLE, run_date)
    return lake.snapshot(*REPORT_TABLE, run_date).drop(RUN_DATE)


def sample_failures(
    failures: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per check from failed audit records.

    Rows are ranked by a seeded hash of their key, so the sample is uniform and independent of input order.
    ``failure_count`` is the exact number of distinct failing rows for the check, before sampling.
    """
    check_keys = ["table_name", "column_name", "rule_name"]
    distinct_failures = failures.select(*check_keys, "row_key").distinct()
    sample_df = first_rows_per_group(
        distinct_failures,
        check_keys,
        [F.xxhash64(F.lit(seed), *check_keys, "row_key"), "row_key"],
        sample_size,
        "_draw",
    )
    counts_per_check = distinct_failures.groupBy(*check_keys).agg(
        F.count("*").alias("failure_count")
    )
    return sample_df.drop("_draw").join(F.broadcast(counts_per_check), check_keys)


def _build_check_labels(check: Check) -> list[Column]:
    labels = {
        "column_name": check.column_name,
        "step": check.step,
        "role_type": check.rule.role,
        "rule_name": check.rule.name,
    }
    return [F.lit(value).alias(name) for name, value in labels.items()]
