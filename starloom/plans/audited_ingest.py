"""Fault-tolerant ingestion that skips failing tables, audits every check, and can recover skipped tables later."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from starloom.operators.conform import prepend_literal_columns, literal_frame
from starloom.plans.ingest import EXTRACT_RETRY
from starloom.quality.audit import build_audit_log
from starloom.quality.chain import clean
from starloom.quality.rule_sets import RuleSet, TableRules
from starloom.sources.catalog import TableReader
from starloom.sources.lake import Lake, StagedSnapshot
from starloom.steps import RetryPolicy, run_concurrently, summary
from starloom.workspace import cleanup_materialized_on_exit, materialize

AUDIT_LOG_TABLE = ("quality", "audit_log")
RUN_LOG_TABLE = ("quality", "run_log")

LOADED, SKIPPED = "loaded", "skipped"
OUTCOME_SCHEMA = "db_name string, table_name string, extract_attempts int, outcome string, error string"

# The audit log has several records per source row, mostly low-cardinality labels. Dictionary filtering already lets
# readers skip row groups, so statistics would only add two comparisons per value. row_key has too many distinct values
# for dictionary encoding.
_AUDIT_LOG_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.enable.dictionary#row_key": "false",
}

logger = logging.getLogger(__name__)


class TableOutcome(NamedTuple):
    db_name: str
    table_name: str
    extract_attempts: int
    outcome: str
    error: str | None = None


class _StagedTable(NamedTuple):
    outcome: TableOutcome
    rows: StagedSnapshot | None = None
    records: StagedSnapshot | None = None


def ingest_with_audit(
    read_table: TableReader,
    rule_set: RuleSet,
    lake: Lake,
    run_date: date,
    retry: RetryPolicy = EXTRACT_RETRY,
) -> list[TableOutcome]:
    """Clean every readable table, append it under ``run_date``, and write one combined audit log.

    Failed extracts are retried. A table that is missing, exhausts its retries, or fails during cleaning or auditing is
    skipped, with no rows or audit records written. Each table's outcome is appended to ``RUN_LOG_TABLE`` in the lake.
    Not idempotent: a rerun appends the rows again and, if it loads anything, overwrites that date's audit log in
    ``AUDIT_LOG_TABLE``.
    """
    return _run_ingest(
        read_table, rule_set, lake, run_date, retry, starts_audit_log=True
    )


def recover_ingest(
    read_table: TableReader,
    rule_set: RuleSet,
    lake: Lake,
    run_date: date,
    retry: RetryPolicy = EXTRACT_RETRY,
) -> list[TableOutcome]:
    """Ingest only the tables whose latest outcome for ``run_date`` is skipped, appending to that date's audit log."""
    latest_outcomes = {
        (row.db_name, row.table_name): row.outcome
        for row in read_run_log(lake, run_date)
    }
    skipped = [
        rules
        for rules in rule_set
        if latest_outcomes.get((rules.database, rules.table)) == SKIPPED
    ]
    return _run_ingest(
        read_table,
        skipped,
        lake,
        run_date,
        retry,
        starts_audit_log=LOADED not in latest_outcomes.values(),
    )


def read_run_log(lake: Lake, run_date: date) -> list[Row]:
    """Return each table's outcome for every run on ``run_date``, ordered by ``run_no``, which starts at 1."""
    try:
        return sorted(
            lake.snapshot(*RUN_LOG_TABLE, run_date).collect(),
            key=lambda row: row.run_no,
        )
    except FileNotFoundError:
        return []


def _run_ingest(
    read_table: TableReader,
    rule_set: RuleSet,
    lake: Lake,
    run_date: date,
    retry: RetryPolicy,
    starts_audit_log: bool,
) -> list[TableOutcome]:
    """Stage all output before publishing any, so a run that crashes in a Spark job leaves the lake unchanged."""
    if not rule_set:
        return []
    staged_tables = run_concurrently(
        lake.spark,
        lambda rules: _stage_table(read_table, rules, lake, run_date, retry),
        rule_set,
    )
    outcomes = [table.outcome for table in staged_tables]
    run_no = max((row.run_no for row in read_run_log(lake, run_date)), default=0) + 1
    run_log_df = prepend_literal_columns(
        literal_frame(lake.spark, outcomes, OUTCOME_SCHEMA), run_no=run_no
    )
    staged_run_log = lake.stage(run_log_df.coalesce(1), *RUN_LOG_TABLE, run_date)

    for position, table in enumerate(table for table in staged_tables if table.rows):
        table.rows.append()
        if starts_audit_log and position == 0:
            table.records.replace()
        else:
            table.records.append()
    staged_run_log.append()
    return outcomes


@cleanup_materialized_on_exit()
def _stage_table(
    read_table: TableReader,
    rules: TableRules,
    lake: Lake,
    run_date: date,
    retry: RetryPolicy,
) -> _StagedTable:
    """Read the source once, and stage its cleaned rows and audit records from the same materialized copy."""
    attempts = 0

    def extract() -> DataFrame:
        nonlocal attempts
        attempts += 1
        return materialize(read_table(rules.table))

    try:
        with ExitStack() as on_failure:
            source_df = retry.run(f"Extract of {rules.database}.{rules.table}", extract)
            staged_rows = lake.stage(
                clean(source_df, rules.columns), rules.database, rules.table, run_date
            )
            on_failure.callback(staged_rows.discard)
            audit_log_df = prepend_literal_columns(
                build_audit_log(source_df, rules.columns),
                db_name=rules.database,
                table_name=rules.table,
            )
            staged_audit_log = lake.stage(
                audit_log_df, *AUDIT_LOG_TABLE, run_date, **_AUDIT_LOG_OPTIONS
            )
            on_failure.pop_all()
    except Exception as error:
        logger.warning("Skipped %s.%s: %s", rules.database, rules.table, summary(error))
        return _StagedTable(
            TableOutcome(rules.database, rules.table, attempts, SKIPPED, summary(error))
        )
    return _StagedTable(
        TableOutcome(rules.database, rules.table, attempts, LOADED),
        staged_rows,
        staged_audit_log,
    )
