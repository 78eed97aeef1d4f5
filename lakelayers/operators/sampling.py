"""Reproducible random draws, exact sampling and consecutive numbering.

Draws are hashes, not ``rand()``: ``u = pmod(xxhash64(seed, tag, key), 2^53)``
depends only on the seed, a tag naming the draw and the row's key, so the same
seed gives the same rows at any partitioning or cluster size.

``smallest_k`` selects exactly the ``k`` rows with the smallest draw (ties by
key). It narrows the cut-off with histograms of the draw: each level is one
aggregate of at most ``BUCKETS`` counts, collected as a summary, until the
bucket holding the cut-off is small enough to rank. No step gathers the rows
in one task, whatever ``k`` is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = 1 << 53          # draws are integers in [0, SPAN)
BUCKETS = 4096          # histogram width per narrowing level
RANK_LIMIT = 200_000    # rows ranked directly once the cut-off bucket is this small
NUMBER_BUCKET = 1_000_000  # target rows per bucket when numbering rows consecutively


def draw(seed: int, tag: str, *keys: Column | str) -> Column:
    """A reproducible integer draw, uniform on [0, 2^53)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols), F.lit(SPAN))


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A reproducible uniform draw on [0, 1)."""
    return draw(seed, tag, *keys).cast("double") / float(SPAN)


def smallest_k(df: DataFrame, k: int, u: str, key: str) -> DataFrame:
    """Exactly the ``min(k, n)`` rows with the smallest ``(u, key)``, as a plain filter of ``df``.

    ``u`` holds integer draws in [0, 2^53); with uniform draws every k-subset is
    equally likely. ``key`` is unique. Only these two columns are read to find the cut-off.
    """
    if k <= 0:
        return df.limit(0)
    drawn = df.select(u, key)
    lo, hi, below = 0, SPAN, 0
    while True:
        width = max(1, -(-(hi - lo) // BUCKETS))
        bucket = F.floor((F.col(u) - F.lit(lo)) / F.lit(width)).cast("bigint")
        hist = (drawn.where((F.col(u) >= lo) & (F.col(u) < hi))
                .groupBy(bucket.alias("b")).count().orderBy("b").collect())
        total = below + sum(r["count"] for r in hist)
        if total <= k:
            return df.where(F.col(u) < hi)
        cum = below
        for r in hist:
            if cum + r["count"] >= k:
                cut, inside = r["b"], r["count"]
                break
            cum += r["count"]
        lo, hi, below = lo + cut * width, min(hi, lo + (cut + 1) * width), cum
        if inside <= RANK_LIMIT or width == 1:
            break
    last = drawn.where((F.col(u) >= lo) & (F.col(u) < hi)).orderBy(u, key).offset(k - below - 1).first()
    return df.where((F.col(u) < last[u]) | ((F.col(u) == last[u]) & (F.col(key) <= F.lit(last[key]))))


def number_rows(df: DataFrame, u: str, key: str, start: int = 0) -> DataFrame:
    """Add ``_n``: consecutive numbers ``start..`` in ``(u, key)`` order.

    Rows are cut into ranges of ``u`` of about ``NUMBER_BUCKET`` rows; the
    per-range counts (one row for each million rows) give each
    range its offset, and rows are ranked inside their range only.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.max(u).alias("top")).first()
    n, top = stats["n"], stats["top"]
    if not n:
        return df.withColumn("_n", F.lit(None).cast("bigint")).limit(0)
    width = min(SPAN, max(1, (int(top) + 1) * NUMBER_BUCKET // n + 1))
    ranged = df.withColumn("_b", F.floor(F.col(u) / F.lit(width)).cast("bigint"))
    offsets = (ranged.groupBy("_b").count()
               .withColumn("_off", F.sum("count").over(
                   Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
               .select("_b", F.coalesce("_off", F.lit(0)).alias("_off")))
    inner = F.row_number().over(Window.partitionBy("_b").orderBy(u, key)) - 1
    return (ranged.join(offsets, "_b")
            .withColumn("_n", (F.col("_off") + inner + F.lit(start)).cast("bigint"))
            .drop("_b", "_off"))
