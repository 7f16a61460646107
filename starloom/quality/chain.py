"""Compile a column's ordered rules into Spark expressions, so cleaning a table is one projection with no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom.functions.columns import column
from starloom.quality.rules import (
    FALLBACK,
    TRANSFORMER,
    ColumnRules,
    Rule,
    as_rule,
    build_rule_input,
)

# Statuses of a single check, as recorded in the audit log.
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
SUCCESS = "success"
RECOVERED = "recovered"
# Final statuses of a value. It can also end as SUCCESS or RECOVERED.
PENDING = "pending"
VALID = "valid"
DIRTY = "dirty"
ERROR = "error"

_TERMINAL_STATUS_BY_ROLE = {TRANSFORMER: SUCCESS, FALLBACK: RECOVERED}


@dataclass(frozen=True)
class Check:
    """One step in a column's rule chain. A value is skipped if neither ``held`` (passed) nor ``failed`` is true."""

    column_name: str
    step: int
    rule: Rule
    held: Column
    failed: Column
    message: Column | str
    value_after: Column

    @property
    def validates(self) -> bool:
        """Whether a failure means the value is invalid, rather than that it needed no repair."""
        return self.rule.role not in _TERMINAL_STATUS_BY_ROLE

    @property
    def held_status(self) -> str:
        return _TERMINAL_STATUS_BY_ROLE.get(self.rule.role, PASSED)

    @property
    def status(self) -> Column:
        return (
            F.when(self.held, self.held_status)
            .when(self.failed, FAILED)
            .otherwise(SKIPPED)
        )


@dataclass(frozen=True)
class RuleChain:
    """The ordered checks for one column, with the resulting value and status for each row."""

    checks: tuple[Check, ...]
    value: Column

    @property
    def status(self) -> Column:
        terminal_cases = [
            (check.held, check.held_status)
            for check in self.checks
            if not check.validates
        ]
        failure_cases = [
            (check.failed, ERROR if check.rule.role == TRANSFORMER else DIRTY)
            for check in self.checks
        ]
        valid_cases = [(check.held, VALID) for check in self.checks if check.validates]
        return _first_match(terminal_cases + failure_cases + valid_cases, PENDING)

    @property
    def failed_rule(self) -> Column:
        """The name of the first failed rule, even if a fallback later recovered the value."""
        return _first_match((check.failed, check.rule.name) for check in self.checks)

    @property
    def details(self) -> Column:
        """The message of the first failed rule."""
        return _first_match((check.failed, check.message) for check in self.checks)


def build_chains(
    df: DataFrame, rules: ColumnRules, rescue: bool = False
) -> dict[str, RuleChain]:
    """Build a rule chain for each column in ``rules``, ignoring columns that are not in ``df``.

    Rules apply in order until one fails or replaces the value, so by default a failure skips all later rules,
    including fallbacks. With ``rescue``, fallbacks apply to failed values, and only to those.
    """
    types = {field.name: field.dataType for field in df.schema}
    return {
        name: _build_chain(
            name, types[name], [as_rule(rule) for rule in column_rules], rescue
        )
        for name, column_rules in rules.items()
        if name in types
    }


def build_checks(
    df: DataFrame, rules: ColumnRules, rescue: bool = False
) -> list[Check]:
    """Return the checks from all rule chains as a flat list, in rule order."""
    return [
        check
        for chain in build_chains(df, rules, rescue).values()
        for check in chain.checks
    ]


def clean(df: DataFrame, rules: ColumnRules, rescue: bool = False) -> DataFrame:
    """Replace each value with the output of its rule chain. No rows are dropped, and failed values are left as is."""
    modifying_rules = {
        name: chain
        for name, chain in rules.items()
        if any(as_rule(rule).changes_values for rule in chain)
    }
    cleaned_columns = {
        name: chain.value
        for name, chain in build_chains(df, modifying_rules, rescue).items()
    }
    return df.withColumns(cleaned_columns) if cleaned_columns else df


def clean_with_status(
    df: DataFrame, rules: ColumnRules, rescue: bool = False
) -> DataFrame:
    """Clean the table and add ``<column>_status``, ``<column>_failed_rule`` and ``<column>_details``."""
    columns = {}
    for name, chain in build_chains(df, rules, rescue).items():
        columns[name] = chain.value
        columns[f"{name}_status"] = chain.status
        columns[f"{name}_failed_rule"] = chain.failed_rule
        columns[f"{name}_details"] = chain.details
    return df.withColumns(columns) if columns else df


def _build_chain(
    column_name: str, data_type: DataType, rules: Sequence[Rule], rescue: bool
) -> RuleChain:
    # Active rows have passed every earlier rule, so active_value needs no CASE. Passing it to the next rule instead
    # of the all-rows value keeps the expression tree from growing exponentially with chain length.
    # For the same reason, a selective rule reuses the input forwarded by the previous rule instead of rebuilding it.
    value = active_value = column(column_name)
    is_active = F.lit(True)
    needs_rescue = F.lit(False)
    next_input = None
    checks = []
    for step, rule in enumerate(rules, start=1):
        is_rescue_step = rescue and rule.role == FALLBACK
        should_apply = needs_rescue if is_rescue_step else is_active
        rule_input = value if is_rescue_step else active_value
        if rule.selective:
            rule_input = (
                build_rule_input(rule_input, should_apply)
                if is_rescue_step or next_input is None
                else next_input
            )
        result = rule.judge(rule_input, data_type)
        passed = should_apply & ~result.failed
        failed = should_apply & result.failed
        if result.value_type not in (None, data_type):
            data_type = result.value_type
            value = value.try_cast(data_type)
            active_value = active_value.try_cast(data_type)
            next_input = None
        if result.value is not None:
            value = F.when(passed, result.value).otherwise(value)
        if is_rescue_step:
            needs_rescue = failed
        else:
            needs_rescue = needs_rescue | failed
            if result.value is not None:
                active_value = result.value
                next_input = result.onward
            is_active, next_input = (
                (F.lit(False), None)
                if rule.role in _TERMINAL_STATUS_BY_ROLE
                else (passed, next_input)
            )
        checks.append(
            Check(column_name, step, rule, passed, failed, result.message, value)
        )
    return RuleChain(tuple(checks), value)


def _first_match(
    cases: Iterable[tuple[Column, Column | str]], default: str | None = None
) -> Column:
    return F.coalesce(
        *(F.when(condition, text) for condition, text in cases),
        F.lit(default).cast("string"),
    )
