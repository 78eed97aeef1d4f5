"""Column expressions for mixed-format date text.

Signup dates arrive as ISO ``yyyy-MM-dd``, unpadded ``D/M/YYYY``, ``yyyy/MM/dd``
and junk. After '/' becomes '-', the text must be three dash-separated numbers;
it is read as the first valid calendar date among a list of field orders. The
default order is month-first (so 5/3/2021 is 3 May); ``dayfirst``
drops the month-first reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three dash-separated numbers with a four-digit year first or last (year 0000 does not exist).
_YEAR_FIRST = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_YEAR_LAST = r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
# The raw D/M/YYYY shape (before any separator change).
SLASH_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _dashed(c: Column) -> Column:
    return F.replace(c, F.lit("/"), F.lit("-"))


def parse_mixed_date(c: Column, dayfirst: bool = False) -> Column:
    """Parse date text as the first valid of y-M-d, M-d-y, d-M-y (or y-M-d, d-M-y).

    The shape is checked with a regular expression first; each field order is
    then a strict calendar parse that returns null for impossible dates.
    """
    s = _dashed(c)
    ymd = F.when(s.rlike(_YEAR_FIRST), F.try_to_date(s, "yyyy-M-d"))
    orders = ["d-M-yyyy"] if dayfirst else ["M-d-yyyy", "d-M-yyyy"]
    last = F.when(s.rlike(_YEAR_LAST), F.coalesce(*[F.try_to_date(s, f) for f in orders]))
    return F.coalesce(ymd, last)


def read_day_first(c: Column) -> Column:
    """Read raw D/M/YYYY text as day, month, year; null when not a calendar date."""
    return F.when(c.rlike(SLASH_DMY), F.try_to_date(_dashed(c), "d-M-yyyy"))


def iso_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def date_format_class(c: Column) -> Column:
    """Textual shape of a signup date: null, iso, slash_dmy, slash_ymd, iso_time or other."""
    return (
        F.when(c.isNull(), "null")
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), "iso")
        .when(c.rlike(SLASH_DMY), "slash_dmy")
        .when(c.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"), "slash_ymd")
        .when(c.rlike(r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}T"), "iso_time")
        .otherwise("other")
    )
