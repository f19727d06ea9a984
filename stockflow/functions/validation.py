"""Field checks for submitted master data, as Spark column predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing phone extension: optional blank, 'ext', 'ext.' or 'x' in any case,
# optional blank, digits.
PHONE_EXTENSION = r"(?i)[ ]?(ext\.|ext|x)[ ]?[0-9]+\z"
# What a phone may hold once the extension is removed. Patterns end in \z,
# not $, which would also accept a trailing line break.
PHONE_CHARS = r"^[0-9 +\-.()]*\z"
# Exactly one '@' with text on both sides.
EMAIL = r"^[^@]+@[^@]+\z"
# ASCII letters, digits and underscores only.
USER_NAME = r"^[A-Za-z0-9_]+\z"


def phone_ok(phone: Column) -> Column:
    """True for null or empty phones and well-formed numbers."""
    core = F.regexp_replace(phone, PHONE_EXTENSION, "")
    well_formed = core.rlike(PHONE_CHARS) & core.rlike("[0-9]")
    return phone.isNull() | (phone == "") | well_formed


def email_ok(email: Column) -> Column:
    """True for a null email and one with exactly one '@' and text on both sides."""
    return email.isNull() | email.rlike(EMAIL)


def user_name_ok(name: Column) -> Column:
    return name.isNotNull() & name.rlike(USER_NAME)


def blank_to_null(col: Column) -> Column:
    """Empty strings become null."""
    return F.when(col != "", col)
