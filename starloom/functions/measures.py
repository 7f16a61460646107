"""Expressions for monetary amounts and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import as_column
from starloom.functions.missing import NOT_APPLICABLE

MONEY_PLACES = 4


def gross_amount(
    unit_price: Column | str = "unit_price", quantity: Column | str = "quantity"
) -> Column:
    """Return the line item amount before discount."""
    return as_column(unit_price) * as_column(quantity)


def sales_amount(
    unit_price: Column | str = "unit_price",
    quantity: Column | str = "quantity",
    discount: Column | str = "discount",
) -> Column:
    """Return the unrounded line item amount after discount, or null if any input is null."""
    return gross_amount(unit_price, quantity) * (1 - as_column(discount))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum and round amounts so that floating-point summation order does not affect rankings or comparisons."""
    return F.round(sum_or_zero(amount), MONEY_PLACES)


def _format_percent(count: Column | str, total: Column | str) -> Column:
    # format_number rounds the double's exact value, half to even. bround and format_string use its
    # shortest decimal representation instead, so they round values like 2.675 incorrectly.
    return F.format_number(F.try_divide(count, total) * 100, 2)


def percent(count: Column | str, total: Column | str) -> Column:
    """Return ``count`` as a percentage (0-100) of ``total`` with two decimal places, or null if ``total`` is 0."""
    return _format_percent(count, total).cast("double")


def percent_text(count: Column | str, total: Column | str) -> Column:
    """Format ``count`` as a percentage of ``total``, e.g. ``12.50%``, or ``N/A`` if undefined."""
    return F.coalesce(
        F.concat(_format_percent(count, total), F.lit("%")), F.lit(NOT_APPLICABLE)
    )
