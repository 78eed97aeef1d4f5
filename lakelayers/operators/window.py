"""Window operators over ordered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def pct_change(value: str, order_by: Sequence[str], partition_by: Sequence[str] = ()) -> Column:
    """Percent change from the previous row present: ``(v / previous - 1) * 100``.

    The first row of each partition is null; gaps in the order are not filled.
    Without ``partition_by`` the window runs in one task, so use it only on
    aggregates with few rows (one per year, say).
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    prev = F.lag(value).over(w)
    return ((F.try_divide(F.col(value).cast("double"), prev.cast("double")) - F.lit(1.0)) * F.lit(100.0))


def running_total(value: str, order_by: Sequence[str], partition_by: Sequence[str] = ()) -> Column:
    """Sum of ``value`` over this row and every earlier row of the partition."""
    w = (Window.partitionBy(*partition_by).orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(value).over(w)
