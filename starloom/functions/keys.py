"""Warehouse keys derived from the natural keys of the source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import as_column
from starloom.functions.missing import NOT_APPLICABLE


def prefixed_key(
    prefix: str, natural_key: Column | str, missing: str | None = None
) -> Column:
    """Prepend a source prefix to the key to avoid collisions across sources. Null keys map to ``missing``."""
    key = F.concat(F.lit(prefix), as_column(natural_key).cast("string"))
    return key if missing is None else F.coalesce(key, F.lit(missing))


def numeric_foreign_key(prefix: str, natural_key: Column | str, missing: str) -> Column:
    """Build a prefixed key from a nullable integer id. Exports often store these as floats, so 3.0 is read as 3."""
    return prefixed_key(prefix, as_column(natural_key).try_cast("bigint"), missing)


def padded_key(prefix: str, natural_key: Column | str, width: int = 4) -> Column:
    """Prefix and zero-pad an id without truncating it, e.g. 7 to ``C0007``. Invalid or negative ids map to ``N/A``."""
    numeric_id = as_column(natural_key).try_cast("bigint")
    digits = numeric_id.cast("string")
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(
        digits
    )
    return F.when(numeric_id >= 0, F.concat(F.lit(prefix), padded)).otherwise(
        NOT_APPLICABLE
    )


def hash_key(*cols: Column | str) -> Column:
    """Hash the columns into a deterministic, non-negative 63-bit key.

    Spark's hash skips nulls, so their positions are hashed too. Collisions become likely near three billion
    keys, so use the hash only as a label and rely on the original columns for uniqueness.
    """
    return F.shiftrightunsigned(F.xxhash64(*cols, *(F.isnull(col) for col in cols)), 1)
