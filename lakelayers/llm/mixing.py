"""Mixing sources to target weights by capped water-filling.

Every source wants ``level * weight``. Where that is more than its allowed epochs give, it
is clamped and the level rises for the others, until no source is above its limit. The
state of this search is the level alone; each step is one small aggregate of the sources.
A document is then taken whole ``floor(target / size)`` times, and some once more: of those with a
large part of their source's words, fewer than twenty, the choice that best reaches the words still missing, and of the others
those whose seeded draw lies below the source's threshold, which two histograms of the draws place where the rest is reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.operators.sampling import SPAN, draw
from lakelayers.sources import lake

LARGE_PART = 0.05   # a document with this part of its source's words would overshoot the threshold by too much
BUCKET_BITS = 12    # draws are narrowed by so many bits in each of two histograms
BROADCAST_SOURCES = 100_000     # a plan of so many sources at most is sent to every task


def _large(source_size: str = "source_size") -> Column:
    return F.col("size") > F.col(source_size) * LARGE_PART


def choose(sizes: np.ndarray, missing: float, others: float) -> np.ndarray:
    """Which of fewer than twenty documents to take, so that they and a part of ``others`` words come nearest to ``missing``.

    Of equally good choices it is that in which they have most nearly their own part of the missing words.
    """
    sums = np.zeros(1)
    for size in sizes:
        sums = np.concatenate([sums, sums + size])
    wrong = np.maximum(sums - missing, 0) + np.maximum(missing - others - sums, 0)
    unfair = np.abs(sums - missing * sizes.sum() / (sizes.sum() + others))
    best = int(np.where(wrong <= wrong.min() + 1e-6, unfair, np.inf).argmin())
    return (best >> np.arange(len(sizes))) & 1 == 1


def _choose_large(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        picked, words = [], []
        for row in batch.to_pylist():
            draws, sizes = (np.array([d[c] for d in row["large"]]) for c in ("draw", "size"))
            taken = choose(sizes, row["missing"], row["source_size"] - sizes.sum())
            picked.append(draws[taken].tolist())
            words.append(int(sizes[taken].sum()))
        yield pa.RecordBatch.from_arrays([batch.column("_source"), pa.array(picked, pa.list_(pa.int64())), pa.array(words, pa.int64())],
                                         ["_source", "_picked", "_large"])


def targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size, weight``; the targets add up to all sizes."""
    wanted = lake.stored(sources, "sources")
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, before = 0.0, -1.0
    while level > before:
        clamped = F.col("weight") * F.lit(level) >= limit
        left, weights = wanted.agg(
            F.sum("source_size") - F.sum(F.when(clamped, limit).otherwise(0.0)),
            F.sum(F.when(clamped, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, max(level, left / weights) if weights else level
    return wanted.withColumn("target", F.least(F.col("weight") * F.lit(level), limit).cast("double"))


def plan_copies(sized: DataFrame, weigh: Column, max_epochs: float) -> DataFrame:
    """From rows of ``source, size, draw`` to one row a source: ``source, source_size, target, whole, picked, below``.

    ``weigh`` gives a source's weight, and may use ``place``, its position by code point, null last.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1     # a row for each source
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", place).withColumn("weight", weigh.cast("double")).drop("place"))
    plan = targets(sources, max_epochs)
    epochs = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    plan = (plan.withColumn("whole", F.floor(epochs + 1e-9).cast("int"))
            .withColumn("missing", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
            .withColumn("low", F.lit(0).cast("long")))
    known = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    known = known.select(F.col("source").alias("_source"), "source_size", "missing")
    # Rows that repeat a document share its draw and are taken together.
    large = (sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).where(_large())
             .groupBy("_source", "source_size", "missing", "draw").agg(F.sum("size").alias("size"))
             .groupBy("_source", "source_size", "missing").agg(F.sort_array(F.collect_list(F.struct("draw", "size"))).alias("large"))
             .mapInArrow(_choose_large, "_source string, _picked array<long>, _large long"))
    plan = lake.stored(plan.join(large, F.col("source").eqNullSafe(F.col("_source")), "left")
                       .withColumns({"missing": F.col("missing") - F.coalesce("_large", F.lit(0)),
                                     "picked": F.coalesce("_picked", F.array().cast("array<long>"))}).drop("_source", "_picked", "_large"), "plan")
    for step in (1, 2):
        shift = 53 - step * BUCKET_BITS
        bucket = F.shiftright("draw", shift)
        known = plan.select(F.col("source").alias("_source"), "source_size", "missing", "low")
        counted = (sized.join(known, F.col("source").eqNullSafe(F.col("_source")))
                   .where(~_large() & (F.shiftright("draw", shift + BUCKET_BITS) == F.col("low")))
                   .groupBy("_source", "missing", bucket.alias("bucket")).agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("_source").orderBy("bucket"))      # 4096 buckets at most
        fits = F.col("upto") <= F.col("missing") if step == 1 else F.col("upto") - F.col("size") / 2 <= F.col("missing")
        cut = (counted.withColumn("upto", upto).groupBy("_source")
               .agg(F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.max("bucket") + 1).alias("_low"),     # buckets between may be empty
                    F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("_taken")))
        plan = (plan.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left")
                .withColumn("missing", F.col("missing") - F.coalesce("_taken", F.lit(0)))
                .withColumn("low", F.coalesce("_low", F.shiftleft("low", BUCKET_BITS))).drop("_source", "_low", "_taken"))
    return lake.stored(plan.select("source", "source_size", "target", "whole", "picked",
                                   F.shiftleft("low", 53 - 2 * BUCKET_BITS).alias("below")), "mix")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have ``source``, ``size`` and ``draw``; they replace columns of these names."""
    known = plan.select(F.col("source").alias("_source"), F.struct(*plan.columns).alias("_plan"))
    known = F.broadcast(known) if plan.count() <= BROADCAST_SOURCES else known
    once_more = F.when(_large("_plan.source_size"), F.array_contains("_plan.picked", F.col("draw"))).otherwise(F.col("draw") < F.col("_plan.below"))
    return (rows.join(known, F.col("source").eqNullSafe(F.col("_source")))
            .withColumns({"source_size": F.col("_plan.source_size"), "target": F.col("_plan.target"),
                          "copies": F.col("_plan.whole") + once_more.cast("int")}).drop("_source", "_plan"))


def document_draw(seed: int) -> Column:
    """A document's draw follows from its id and text, so reruns agree; repeated rows share it."""
    return draw(seed, "mix", F.col("doc_id"), F.col("text"))
