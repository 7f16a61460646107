"""Text expressions for names, contact details and numbers stored as text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import as_column

# Unicode whitespace and the four ASCII separator control characters. Spark's trim() only strips U+0020.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_MIN_PHONE_DIGITS = 7


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or whitespace-only. Returns null for null input."""
    return as_column(text).rlike(rf"\A{_SPACE}*+\z")


def parse_number(text: Column | str) -> Column:
    """Parse a decimal string as a double, or null if invalid. Unlike a cast, this rejects ``NaN`` and ``1d``."""
    return F.regexp_extract(text, rf"\A{_SPACE}*+({_DECIMAL}){_SPACE}*+\z", 1).try_cast(
        "double"
    )


def split_name(name: Column | str, missing: str) -> tuple[Column, Column]:
    """Split a name on the first space, leaving the remainder unchanged. Absent parts default to ``missing``."""
    parts = F.split(name, " ", 2)
    return F.coalesce(F.get(parts, 0), F.lit(missing)), F.coalesce(
        F.get(parts, 1), F.lit(missing)
    )


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last names with a space and trim the result. Nulls are treated as empty."""
    return F.trim(F.concat_ws(" ", first_name, last_name))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: Column | str) -> Column:
    """Normalize text for matching: lowercase A-Z, collapse repeated spaces and trim. Empty results become null."""
    return F.nullif(
        F.trim(F.regexp_replace(ascii_lower(text), " {2,}", " ")), F.lit("")
    )


def phone_key(phone: Column | str) -> Column:
    """Extract a phone number's digits. Partial numbers and all-zero placeholders are not identifying and give null."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(
        (F.length(digits) >= _MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), digits
    )


def email_key(email: Column | str) -> Column:
    """Normalize an email address for matching, or return null if it has no ``@``."""
    return F.when(as_column(email).contains("@"), ascii_lower(F.trim(email)))
