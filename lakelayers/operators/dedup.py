"""Order-aware deduplication.

"Keep the first row per key" needs an explicit order: a distributed table has
no row position. ``keep_first`` uses ``row_number() == 1``, which Catalyst
plans as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it. Each map task therefore sends at most one row per key, so a key held
by a third of all rows costs the same shuffle as any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key group under ``order`` (ties: any one of the tied rows)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")
