"""Contiguous shards of near-equal size from one global prefix sum.

Rows are put in order over range partitions and written once with their position. Adding up
the partitions' totals tells in which partitions the equal targets fall; only those are read to
find the row at which each shard begins. Every row's shard and slot then follow from its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.sources import lake

PARTITION_BITS = 33     # monotonically_increasing_id() holds the partition above these bits


def assign_shards(rows: DataFrame, shards: int, size: Column, order: list[Column]) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (the gapless position in its shard, from 0).

    Shards are contiguous in ``order`` and differ from equal shares by about half a row at each end.
    Rows that tie in ``order``, repeated rows included, are all kept and may fall to either side of
    a border. A null size counts as 0; nulls come first in ``order``. If there are fewer
    rows than shards, some shards are empty. Input columns called ``size``, ``shard`` or ``slot`` are replaced.
    """
    keys = {f"_order{i}": c for i, c in enumerate(order)}
    kept = [c for c in rows.columns if c not in ("size", "shard", "slot")]
    placed = (rows.withColumns({**keys, "_size": F.coalesce(size, F.lit(0)).cast("long"), "_tie": F.monotonically_increasing_id()})
              .select(*kept, F.col("_size").alias("size"), *keys, "_tie")
              .repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie")
              .drop(*keys, "_tie").withColumn("_at", F.monotonically_increasing_id()))
    placed = lake.stored(placed, "shards")

    partition = F.shiftright("_at", PARTITION_BITS)
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)   # a row for each partition
    totals = (placed.groupBy(partition.alias("_partition")).agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
              .withColumns({"_bytes_before": F.coalesce(F.sum("_bytes").over(before), F.lit(0)),
                            "_rows_before": F.coalesce(F.sum("_rows").over(before), F.lit(0))}))
    everything = placed.agg(F.sum("size")).first()[0] or 1

    def share(at: Column) -> Column:
        return F.floor(at * shards / F.lit(everything))
    holding = (totals.withColumn("_shard", F.explode(F.expr("sequence(0, 0)") if shards < 2 else F.filter(
        F.sequence(share(F.col("_bytes_before")), share(F.col("_bytes_before") + F.col("_bytes"))),
        lambda k: (k > 0) & (k < shards) & (k * everything > F.col("_bytes_before") * shards)))))
    running = F.sum("size").over(Window.partitionBy("_partition", "_shard").orderBy("_at"))
    reached = (placed.withColumn("_partition", partition).join(F.broadcast(holding), "_partition")
               .withColumn("_middle", 2 * (F.col("_bytes_before") + running) - F.col("size"))
               .groupBy("_shard", "_partition", "_rows", "_rows_before")
               .agg(F.min(F.when(F.col("_middle") * shards >= 2 * F.col("_shard") * everything, F.col("_at"))).alias("_at")))
    inside = F.col("_at").bitwiseAND(F.lit((1 << PARTITION_BITS) - 1))
    starts = {r[0]: r[1] for r in reached.select(                          # a row for each shard at most
        "_shard", F.col("_rows_before") + F.coalesce(inside, F.col("_rows"))).collect() if r[0]}
    firsts = [0]
    for k in range(1, shards):
        firsts.append(max(firsts[-1], starts.get(k, firsts[-1])))

    borders = F.lit(firsts)
    ranked = (placed.withColumn("_partition", partition).join(totals.select("_partition", "_rows_before"), "_partition")
              .withColumn("_rank", F.col("_rows_before") + inside)
              .withColumn("shard", (F.size(F.filter(borders, lambda first: first <= F.col("_rank"))) - 1).cast("int")))
    return ranked.select(*kept, "size", "shard", (F.col("_rank") - F.element_at(borders, F.col("shard") + 1)).cast("long").alias("slot"))
