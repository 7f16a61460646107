"""Missing-value checks and placeholder strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from starloom.functions.text import is_blank

# Warehouse placeholders for values that are expected but missing, and for values that do not apply.
UNKNOWN = "UNKNOWN"
NOT_APPLICABLE = "N/A"


def can_be_nan(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def is_missing(value: Column, data_type: DataType) -> Column:
    """Check for null or NaN. Blank strings are not considered missing."""
    return value.isNull() | F.isnan(value) if can_be_nan(data_type) else value.isNull()


def is_missing_or_blank(value: Column, data_type: DataType) -> Column:
    """Check for null, NaN, or an empty or whitespace-only string."""
    return (
        value.isNull() | is_blank(value)
        if isinstance(data_type, StringType)
        else is_missing(value, data_type)
    )


def nan_to_null(value: Column, data_type: DataType = DoubleType()) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return F.nanvl(value, F.lit(None)) if can_be_nan(data_type) else value
