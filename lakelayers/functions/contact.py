"""Column expressions for emails and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The project's address pattern. ``(?d)`` makes ``$`` ignore a trailing
# carriage return, which Java's default line terminators would otherwise accept.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
_EMAIL_REGEX = "(?d)" + EMAIL_PATTERN[:-1] + r"\z"


def email_is_valid(c: Column) -> Column:
    """True when the whole value matches the address pattern; null for null."""
    return c.rlike(_EMAIL_REGEX)


def email_domain(c: Column) -> Column:
    """Text after the first '@', lower-cased."""
    return F.lower(F.substring_index(c, "@", -1))


def digits_only(c: Column) -> Column:
    """Keep decimal digits only (Unicode Nd, as Python's \\d)."""
    return F.regexp_replace(c, r"(?U)\D", "")


def format_phone(c: Column) -> Column:
    """Exactly ten digits become (AAA) BBB-CCCC; other text is unchanged."""
    return F.regexp_replace(c, r"(?U)^(\d{3})(\d{3})(\d{4})\z", "($1) $2-$3")


def normalize_phone(c: Column) -> Column:
    """Digits only, then ten digits formatted; idempotent; null stays null."""
    return format_phone(digits_only(c))


def phone_link_key(c: Column) -> Column:
    """Ten-digit phone used to link records of one person; null otherwise."""
    d = digits_only(c)
    return F.when(F.length(d) == 10, d)
