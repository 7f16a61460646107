"""Built-in data quality rules, and factories for custom rules based on Spark expressions or Python functions.

For each value, a rule either passes or fails with a message. Its role determines the effect:

* a *validator* passes valid values to the next rule and marks invalid ones dirty;
* a *transformer* replaces the value, or fails if it does not apply, and ends the chain in both cases;
* a *fallback* substitutes a value and marks it recovered.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from starloom.functions.missing import UNKNOWN, is_missing, is_missing_or_blank
from starloom.functions.text import parse_number

# Role names used in the audit log. A function without a role is logged as unknown and acts as a validator.
VALIDATOR = "validator"
TRANSFORMER = "transformer"
FALLBACK = "fallback"
UNTAGGED = "unknown"

# Audit log messages for the built-in rules.
NULL_MESSAGE = "Value cannot be null"
NEGATIVE_MESSAGE = "Value must be non-negative"
NOTHING_TO_FILL_MESSAGE = "Valid value"


class RuleResult(NamedTuple):
    """A rule's result for a column: a failure flag (never null), a failure message and the new value for passing rows.

    A selective rule also sets ``onward``, the input struct for the next rule (see ``build_rule_input``).
    """

    failed: Column
    message: Column | str
    value: Column | None = None
    value_type: DataType | None = None
    onward: Column | None = None


@dataclass(frozen=True)
class Rule:
    """A named check. If ``selective``, ``judge`` receives a ``build_rule_input`` struct instead of the plain column."""

    name: str
    role: str
    judge: Callable[[Column, DataType], RuleResult]
    changes_values: bool = True
    selective: bool = False


# Maps each column name to its ordered rules. A plain single-argument function is treated as an untagged rule.
ColumnRules = Mapping[str, Sequence[Rule | Callable[[Any], Any]]]


def build_rule_input(column: Column, should_evaluate: Column) -> Column:
    """Build a struct of the column's ``value`` and a ``due`` flag that marks the rows to evaluate."""
    return F.struct(column.alias("value"), should_evaluate.alias("due"))


def _not_null(column: Column, data_type: DataType) -> RuleResult:
    return RuleResult(is_missing_or_blank(column, data_type), NULL_MESSAGE)


def _is_positive(column: Column, data_type: DataType) -> RuleResult:
    if isinstance(data_type, NumericType):
        return RuleResult(column.isNotNull() & (column < 0), NEGATIVE_MESSAGE)
    return RuleResult(
        F.coalesce(parse_number(column.cast("string")) < 0, F.lit(True)),
        NEGATIVE_MESSAGE,
    )


def _fill_unknown(column: Column, data_type: DataType) -> RuleResult:
    return RuleResult(
        ~is_missing_or_blank(column, data_type),
        NOTHING_TO_FILL_MESSAGE,
        F.lit(UNKNOWN),
        StringType(),
    )


def _fill_zero(column: Column, data_type: DataType) -> RuleResult:
    return RuleResult(
        ~is_missing(column, data_type),
        NOTHING_TO_FILL_MESSAGE,
        F.lit(0).cast(data_type),
    )


# Rejects null, NaN and blank strings.
not_null = Rule("not_null", VALIDATOR, _not_null, changes_values=False)
# Rejects negative numbers; zero and missing numeric values pass. Strings must parse as a non-negative number.
is_positive = Rule("is_positive", VALIDATOR, _is_positive, changes_values=False)
# Replaces null, NaN and blank strings with UNKNOWN, casting the column to string. Fails on values that need no filling.
fill_unknown = Rule("fill_unknown", TRANSFORMER, _fill_unknown)
# Replaces null and NaN with 0. Fails on values that need no filling.
fill_zero = Rule("fill_zero", TRANSFORMER, _fill_zero)


def constant_fallback(value: object, name: str = "fallback") -> Rule:
    """Create a fallback rule that substitutes a constant."""
    return Rule(
        name,
        FALLBACK,
        lambda column, data_type: RuleResult(
            F.lit(False), "", F.lit(value).cast(data_type)
        ),
    )


def expression_rule(
    name: str,
    predicate: Callable[[Column], Column],
    message: str,
    becomes: Callable[[Column], Column] | None = None,
) -> Rule:
    """Create a rule from Spark expressions (faster than a Python rule). Passing ``becomes`` makes it a transformer.

    A value fails if ``predicate`` is false or null. An expression that raises fails the job, so use ``try_`` functions.
    """

    def evaluate(column: Column, data_type: DataType) -> RuleResult:
        return RuleResult(
            ~F.coalesce(predicate(column), F.lit(False)),
            message,
            becomes(column) if becomes else None,
        )

    return Rule(
        name,
        TRANSFORMER if becomes else VALIDATOR,
        evaluate,
        changes_values=becomes is not None,
    )


def python_rule(
    function: Callable[[Any], Any],
    role: str = UNTAGGED,
    returns: DataType | None = None,
) -> Rule:
    """Create a rule from a Python function that returns the new value or raises. It runs as an Arrow UDF.

    An exception marks the value as failed with the error message and never fails the job. The same applies to a result
    that does not match ``returns``, which defaults to the column's type. The function is skipped for values whose chain
    an earlier rule has ended. If that was an expression rule between two Python rules, the function is still called
    but its result is ignored.
    """

    def evaluate(rule_input: Column, data_type: DataType) -> RuleResult:
        value_type = returns or data_type
        arrow_type = to_arrow_type(value_type)

        def try_apply(value: Any) -> tuple[Any, str | None]:
            try:
                return pa.scalar(function(value), arrow_type), None
            except Exception as error:
                return None, str(error)

        def evaluate_batch(batch: pa.Array) -> pa.Array:
            inputs = zip(
                batch.field("value").to_pylist(), batch.field("due").to_pylist()
            )
            outputs = [
                try_apply(value) if should_evaluate else (None, None)
                for value, should_evaluate in inputs
            ]
            values = pa.array([value for value, _ in outputs], arrow_type)
            errors = pa.array([error for _, error in outputs], pa.string())
            passed = pc.and_(batch.field("due"), errors.is_null())
            return pa.StructArray.from_arrays(
                [values, passed, errors], ["value", "due", "error"]
            )

        result_schema = (
            StructType()
            .add("value", value_type)
            .add("due", BooleanType())
            .add("error", StringType())
        )
        result = F.arrow_udf(evaluate_batch, result_schema)(rule_input)
        return RuleResult(
            result["error"].isNotNull(),
            result["error"],
            result["value"],
            value_type,
            result,
        )

    return Rule(getattr(function, "__name__", UNTAGGED), role, evaluate, selective=True)


def validator(function: Callable[[Any], Any]) -> Rule:
    """Decorate a Python function as a validator."""
    return python_rule(function, VALIDATOR)


def transformer(function: Callable[[Any], Any]) -> Rule:
    """Decorate a Python function as a transformer."""
    return python_rule(function, TRANSFORMER)


def fallback(function: Callable[[Any], Any]) -> Rule:
    """Decorate a Python function as a fallback."""
    return python_rule(function, FALLBACK)


def as_rule(rule: Rule | Callable[[Any], Any]) -> Rule:
    return rule if isinstance(rule, Rule) else python_rule(rule)
