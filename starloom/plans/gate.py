"""Ingestion with a quality gate that quarantines degraded extracts, so readers keep using the last good snapshot."""

from __future__ import annotations

import logging
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import functions as F

from starloom.operators.conform import prepend_literal_columns, literal_frame
from starloom.plans.ingest import EXTRACT_RETRY
from starloom.quality.chain import build_checks, clean
from starloom.quality.rule_sets import RuleSet, TableRules
from starloom.sources.catalog import TableReader
from starloom.sources.lake import RUN_DATE, Lake
from starloom.steps import run_concurrently
from starloom.workspace import cleanup_materialized_on_exit, materialize

DECISION_LOG_TABLE = ("quality", "gate_log")
DEFAULT_DIRTY_RATE_LIMIT = Fraction(1, 100)

PUBLISHED, HELD = "published", "held"
DECISION_SCHEMA = "db_name string, table_name string, row_count bigint, dirty_rows bigint, outcome string"

logger = logging.getLogger(__name__)


class GateDecision(NamedTuple):
    db_name: str
    table_name: str
    row_count: int
    dirty_rows: int
    outcome: str


def ingest_with_quality_gate(
    sources: TableReader,
    rule_set: RuleSet,
    lake: Lake,
    run_date: date,
    max_rate_increase: Fraction = DEFAULT_DIRTY_RATE_LIMIT,
) -> list[GateDecision]:
    """Publish each table's extract as its clean snapshot for ``run_date`` if it passes the quality gate.

    A row is dirty if it fails a validator. An extract is quarantined if its dirty row rate exceeds that of the table's
    last published extract by more than ``max_rate_increase``. A table's first extract always passes, and an empty
    extract has a rate of 0. Quarantined extracts are written unmodified to the database named by
    ``get_quarantine_database``, and every decision is appended to ``DECISION_LOG_TABLE``.
    """
    baseline_rates = _get_last_published_dirty_rates(lake, run_date)

    @cleanup_materialized_on_exit()
    def ingest_table(rules: TableRules) -> GateDecision:
        table_id = rules.database, rules.table
        extract = EXTRACT_RETRY.run(
            f"Extract of {rules.table}", lambda: materialize(sources(rules.table))
        )
        failure_conditions = [
            check.failed
            for check in build_checks(extract, rules.columns)
            if check.validates
        ]
        row_count, dirty_count = extract.agg(
            F.count("*"), F.count_if(F.lit(True).isin(failure_conditions))
        ).first()
        if (
            table_id in baseline_rates
            and _compute_dirty_rate(dirty_count, row_count) - baseline_rates[table_id]
            > max_rate_increase
        ):
            lake.replace(
                extract, get_quarantine_database(rules.database), rules.table, run_date
            )
            logger.warning(
                "Held %s.%s for %s: %d of %d rows are dirty",
                *table_id,
                run_date,
                dirty_count,
                row_count,
            )
            return GateDecision(*table_id, row_count, dirty_count, HELD)
        lake.replace(clean(extract, rules.columns), *table_id, run_date)
        return GateDecision(*table_id, row_count, dirty_count, PUBLISHED)

    decisions = run_concurrently(lake.spark, ingest_table, rule_set)
    log_entries = prepend_literal_columns(
        literal_frame(lake.spark, decisions, DECISION_SCHEMA),
        decided_at=F.current_timestamp(),
    )
    lake.append(log_entries.coalesce(1), *DECISION_LOG_TABLE, run_date)
    return decisions


def get_quarantine_database(database: str) -> str:
    """Return the name of the lake database that stores a source's quarantined extracts for review."""
    return f"{database}_held"


def _get_last_published_dirty_rates(
    lake: Lake, run_date: date
) -> dict[tuple[str, str], Fraction]:
    try:
        decision_log = lake.history(*DECISION_LOG_TABLE)
    except FileNotFoundError:
        return {}
    published = decision_log.filter(
        (F.col("outcome") == PUBLISHED) & (F.col(RUN_DATE) <= str(run_date))
    )
    counts = F.max_by(
        F.struct("dirty_rows", "row_count"), F.struct(RUN_DATE, "decided_at")
    )
    latest_counts = published.groupBy("db_name", "table_name").agg(counts).collect()
    return {
        (database, table): _compute_dirty_rate(*counts)
        for database, table, counts in latest_counts
    }


def _compute_dirty_rate(dirty_count: int, row_count: int) -> Fraction:
    return Fraction(dirty_count, row_count or 1)
