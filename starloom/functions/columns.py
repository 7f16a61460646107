"""Helpers for referencing columns when the schema is only known at runtime."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with the literal name ``name``."""
    return F.col(quote_identifier(name))


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as built-in Spark functions do."""
    return F.col(value) if isinstance(value, str) else value


def snake_case(name: str) -> str:
    """Convert to snake case, e.g. ``SupportRepId`` to ``support_rep_id`` and ``Customer ID`` to ``customer_id``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\s+", "_", name.strip()).lower()
