"""Column expressions for raw text fields.

Every function maps ``Column -> Column`` and stays inside Spark's JVM
expressions, so it runs under whole-stage code generation.

White space follows Python's ``str.isspace``: Unicode White_Space plus the
information separators U+001C..U+001F, which Java's ``(?U)\\s`` lacks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character, as Python's str.strip() and re's \s see it (listed
# out, so no Unicode-class lookups are needed).
WS = r"[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# The same characters listed out, for trimming without a regular expression:
# tab to carriage return, the separators U+001C..U+001F, space, next line,
# no-break space, ogham space, the U+2000..U+200A spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WS_CHARS = "".join(chr(c) for c in (
    *range(0x09, 0x0E), *range(0x1C, 0x20), 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))

# CSV null words a pandas-style reader turns into null, besides the empty field.
NULL_WORDS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def null_if_token(c: Column, tokens: tuple[str, ...] = NULL_WORDS) -> Column:
    """Null when the value is empty or exactly one of ``tokens``; else unchanged."""
    return F.when((c == F.lit("")) | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spacing is kept."""
    return F.btrim(c, F.lit(WS_CHARS))


def collapse_whitespace(c: Column) -> Column:
    """Replace every run of Unicode white space by one space."""
    return F.regexp_replace(c, rf"{WS}+", " ")


def is_blank(c: Column) -> Column:
    """True when the value is empty or made only of white space; null for null."""
    return strip(c) == F.lit("")


def capitalize(c: Column) -> Column:
    """Upper-case the first character and lower-case the rest (not title case)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def fill_missing(c: Column, default: str = "Unknown") -> Column:
    """Null or empty becomes ``default``."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def clean_address(c: Column) -> Column:
    """Blank becomes Unknown; otherwise white-space runs collapse and ends are stripped."""
    return F.when(is_blank(c), F.lit("Unknown")).otherwise(strip(collapse_whitespace(c)))


def clean_status(c: Column) -> Column:
    """Strip, capitalise the first character only, null or empty becomes Unknown."""
    return fill_missing(capitalize(strip(c)))
