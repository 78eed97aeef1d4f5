"""Column expressions for numeric text: coercion, clamping and binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakelayers.functions.text import WS

# A decimal number with optional padding, sign, fraction and exponent.
_NUMBER = rf"^{WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){WS}*\z"


def coerce_number(c: Column) -> Column:
    """Parse decimal text to a double; anything else is null.

    ``regexp_extract`` yields the empty string when the text is not a number,
    and the empty string casts to null.
    """
    return F.regexp_extract(c, _NUMBER, 1).try_cast("double")


def coerce_whole(c: Column, default: int = -1) -> Column:
    """Decimal text truncated toward zero to a bigint; not a number (or infinite) gives ``default``."""
    return F.coalesce(coerce_number(c).try_cast("bigint"), F.lit(default).cast("bigint"))


def strict_integer(c: Column, what: str = "salary") -> Column:
    """Integer text to bigint; null stays null; other text fails the job."""
    v = c.try_cast("bigint")
    return F.when(
        c.isNotNull() & v.isNull(),
        F.raise_error(F.concat(F.lit(f"{what} is not integer text: "), c)),
    ).otherwise(v).cast("bigint")


def clamp(c: Column, lo: int, hi: int) -> Column:
    """Clamp to [lo, hi]; null stays null (``least``/``greatest`` alone would turn null into a bound)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


# Age groups of the reports: edges and labels.
AGE_EDGES = (18, 25, 35, 45, 55, 65, 75, 110)
AGE_LABELS = ("18-24", "25-34", "35-44", "45-54", "55-64", "65-74", "75+")


def bin_right_closed(c: Column, edges: Sequence[int] = AGE_EDGES,
                     labels: Sequence[str] = AGE_LABELS) -> Column:
    """Label ``edges[i] < c <= edges[i+1]``; outside every bin gives null."""
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        out = F.when((c > lo) & (c <= hi), F.lit(label)).otherwise(out)
    return out


def bin_left_closed(c: Column, edges: Sequence[int] = AGE_EDGES,
                    labels: Sequence[str] = AGE_LABELS) -> Column:
    """Label ``edges[i] <= c < edges[i+1]``; outside every bin gives null."""
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        out = F.when((c >= lo) & (c < hi), F.lit(label)).otherwise(out)
    return out
