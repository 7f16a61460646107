"""Customer email rules, written as plain Python functions to show how to define custom rules."""

from __future__ import annotations

import string

from starloom.quality.rules import not_null, transformer
from starloom.workspace import register_module_by_value

register_module_by_value(__name__)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def well_formed_email(email: str) -> str:
    local_part, _, domain = email.partition("@")
    if not local_part or not domain or "@" in domain or " " in email:
        raise ValueError("Bad email")
    return email


@transformer
def lower_email(email: str) -> str:
    return email.translate(_TO_LOWER)


EMAIL_RULES = {"email": [not_null, well_formed_email, lower_email]}
