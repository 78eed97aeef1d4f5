"""Consecutive ranges of rows, equal in number of rows however the ordering values are spread.

Arrival numbers can be dense or have gaps of any size, so a range is not a fixed span of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.sources import lake


def range_count(rows: int, rows_per_range: int) -> int:
    return max(1, -(-rows // rows_per_range))


def in_ranges(df: DataFrame, order: str, ranges: int) -> DataFrame:
    """Store ``df`` with ``_range``, which grows with ``order``; rows of equal ``order`` share a range."""
    return lake.stored(df.repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id()), "ranges")
