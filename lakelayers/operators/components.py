"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph given as ``(node, key)`` edges; a key
shared by many records is one star, never all pairs of its records. Labels
start as the node's own id and only fall, until they are the smallest node id
of the component.

Most records are linked through a single key, or none. So every key first stands for
its smallest node, its anchor, and every record falls to the smallest anchor of its keys.
Only records with several anchors link components any further, and the search runs
over these anchors alone.

In each round a node takes the smallest label that its keys offer, hands that
offer on to the node it was labelled with, and follows its label one step
further. Label paths so shrink by half or more, and the rounds grow with the
logarithm of the longest chain of links. The search ends when a round changes nothing.

Every round's labels are written as a Parquet table in a folder this run owns
under the shared checkpoint directory and read back: lineage stays one round
long, and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.sources import lake


def _checksum(labels: DataFrame) -> int:
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0] or 0


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def anchored(edges: DataFrame) -> DataFrame:
    """``node, anchor, first``: the smallest node of each key that a node shares with others, and the smallest of these."""
    anchors = (edges.groupBy("key").agg(F.min("node").alias("anchor"), F.max("node").alias("_last"))
               .where(F.col("anchor") < F.col("_last")).drop("_last"))
    links = edges.join(anchors, "key").select("node", "anchor").distinct()
    return links.withColumn("first", F.min("anchor").over(Window.partitionBy("node")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(node, key)`` to ``(node, label)``: the smallest node of its component."""
    spark = nodes.sparkSession
    work = lake.new_run_dir(spark, "components")
    edges = _stored(edges.where(F.col("key").isNotNull()).select("node", "key"), f"{work}/edges")
    links = _stored(anchored(edges), f"{work}/links")
    between = links.where(F.col("anchor") != F.col("first")).select(F.col("anchor").alias("node"), F.col("first").alias("key"))
    between = _stored(between.union(between.select("key", "key")).distinct(), f"{work}/between")
    labels = _smallest_labels(between, work)

    firsts = links.where(F.col("anchor") == F.col("first")).select("node", "first")     # a row for each node
    labelled = (nodes.select("node").distinct().join(firsts, "node", "left")
                .join(labels.select(F.col("node").alias("first"), "label"), "first", "left"))
    return _stored(labelled.select("node", F.coalesce("label", "first", "node").alias("label")), f"{work}/labels")


def _smallest_labels(edges: DataFrame, work: str) -> DataFrame:
    """Rounds of falling labels over ``edges(node, key)``, for every node that has an edge."""
    spark = edges.sparkSession
    labels = _stored(edges.select("node").distinct().withColumn("label", F.col("node")), f"{work}/round-0")
    before, after, done = None, _checksum(labels), 0
    while after != before:
        step = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        ahead = labels.join(step, "label")
        offered = (edges.join(edges.join(ahead, "node").groupBy("key").agg(F.min("further").alias("offer")), "key")
                   .groupBy("node").agg(F.min("offer").alias("offer")))
        both = ahead.join(offered, "node", "left").withColumn("offer", F.least("further", "offer"))
        done += 1
        labels = _stored(both.select("node", "offer").union(both.select(F.col("label").alias("node"), "offer"))
                         .groupBy("node").agg(F.min("offer").alias("label")), f"{work}/round-{done}")
        lake.remove_own(spark, f"{work}/round-{done - 1}")
        before, after = after, _checksum(labels)
    return labels
