"""Approximate nearest neighbours by largest cosine, in a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is assigned to a leaf. A query walks the tree best bin first: a
priority queue gives the nearest unvisited node, and the walk goes on until it has visited enough leaves.
How many are enough is calibrated: visits widen until held-out queries find the wanted part of their true neighbours.

Leaves with many vectors or queries are dealt out in blocks, so no task grows with one leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.operators.sampling import SPAN
from lakelayers.sources import lake

SAMPLE_ROWS = 20_000    # vectors that the tree is fitted on at most, drawn by hash
BRANCHES = 8
LEAF_SAMPLE = 60        # a node with so few sampled vectors is not split
CALIBRATION_QUERIES = 300
RECALL = 0.97           # aimed at on the sample
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


@dataclass
class Tree:
    """``centres[n]`` are the centres of node ``n``'s children, whose numbers are ``children[n]``; a leaf has none."""
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, unit: np.ndarray, draws: np.random.Generator) -> int:
        number = len(self.centres)
        self.centres.append(np.zeros((0, unit.shape[1])))
        self.children.append([])
        if len(unit) > LEAF_SAMPLE and (unit != unit[0]).any():
            centres = unit[draws.choice(len(unit), BRANCHES, replace=False)]
            for _ in range(8):
                nearest = (unit @ centres.T).argmax(1)
                sums = np.zeros_like(centres)
                np.add.at(sums, nearest, unit)
                norms = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
            nearest = (unit @ centres.T).argmax(1)
            used = np.flatnonzero(np.bincount(nearest, minlength=BRANCHES))
            if len(used) > 1:
                self.centres[number] = centres[used]
                self.children[number] = [self.grow(unit[nearest == c], draws) for c in used]
        return number

    def assign(self, unit: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child, from the root down."""
        leaf = np.zeros(len(unit), np.int64)
        waiting = [(0, np.arange(len(unit)))]
        while waiting:
            node, rows = waiting.pop()
            leaf[rows] = node
            if self.children[node] and len(rows):
                nearest = (unit[rows] @ self.centres[node].T).argmax(1)
                waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return leaf

    def walk(self, unit: np.ndarray) -> Iterator[int]:
        """The leaves for one query, best bin first."""
        queue = [(-1.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if not self.children[node]:
                yield node
            for nearness, child in zip(self.centres[node] @ unit, self.children[node]):
                heapq.heappush(queue, (-float(nearness), child))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit(sample: np.ndarray, k: int, recall: float) -> tuple[Tree, int]:
    """A tree, and the fewest leaves to visit at which held-out queries find ``recall`` of their true nearest in the sample.

    The queries are drawn from the whole sample and take no part in growing the tree, unless the sample is very small.
    """
    draws = np.random.default_rng(5)
    order = draws.permutation(len(sample))
    held = min(CALIBRATION_QUERIES, len(sample) // 4)
    tree = Tree()
    tree.grow(sample[np.sort(order[held:])], draws)
    return tree, calibrate(tree, sample, order[:held] if held else order, k, recall)


def calibrate(tree: Tree, sample: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """The fewest leaves to visit at which the given rows of the sample find ``recall`` of their true nearest in it."""
    leaf = tree.assign(sample)
    ranks = []
    for i in queries.tolist():
        nearness = sample @ sample[i]
        nearness[i] = -2
        order = {node: at for at, node in enumerate(tree.walk(sample[i]))}
        ranks += [order[int(leaf[j])] for j in np.argsort(-nearness)[:min(k, len(sample) - 1)]]
    return 1 if not ranks else int(np.quantile(ranks, recall, method="higher")) + 1


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest found for each query, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows that are not ``usable`` take no part, nor do those
    of another length than most. A query is never its own neighbour; rows that repeat its id are not either.
    A query has fewer neighbours only if there are fewer rows.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", is_query.alias("is_query"))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == length["n"])
    share = min(1.0, SAMPLE_ROWS / length["count"])
    drawn = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(SPAN)) < F.lit(share * SPAN))
    sample = drawn.select("vec_id", "embedding").toArrow().sort_by("vec_id")
    sample = _unit(_matrix(sample.column("embedding"))) if len(sample) else np.ones((1, length["n"]))
    tree, visits = fit(sample, k, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.assign(_unit(_matrix(batch.column("embedding"))))
                yield batch.append_column("leaf", pa.array(leaf))

    placed = lake.stored(rows.mapInArrow(assign, rows.select("*").schema.add("leaf", "long")), "vectors")
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}      # bounded by the sample

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_of, leaves = [], []
            for i, unit in enumerate(_unit(_matrix(batch.column("embedding"))) if batch.num_rows else ()):
                seen = 0
                for n, leaf in enumerate(tree.walk(unit)):
                    if n >= visits and seen > k:
                        break
                    seen += sizes.get(leaf, 0)
                    rows_of.append(i)
                    leaves.append(leaf)
            picked = batch.take(pa.array(rows_of, pa.int64()))
            yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(leaves, pa.int64())], ["query_id", "embedding", "leaf"])

    queries = placed.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding")
    visited = lake.stored(queries.mapInArrow(visit, queries.select("*").schema.add("leaf", "long")), "visits")
    blocks = (visited.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks"))
              .join(placed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("vector_blocks")), "leaf"))

    def dealt(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return side.join(blocks, "leaf").select(
            key, "embedding", "leaf", F.pmod(F.xxhash64(key), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)).select(key, "embedding", "leaf", "query_blocks", "vector_blocks")
    keys = ["leaf", "query_blocks", "vector_blocks"]
    left = dealt(visited, "query_id", "query_blocks", "vector_blocks").groupBy(*keys)
    right = dealt(placed.select("vec_id", "embedding", "leaf"), "vec_id", "vector_blocks", "query_blocks").groupBy(*keys)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _search(asked, held, k)
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")      # k rows for each visited block
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest in one block for each query, scored in double precision."""
    out: tuple[list, list, list] = ([], [], [])
    if len(asked) and len(held):
        ids, vectors = held.column("vec_id").to_numpy(), _matrix(held.column("embedding"))
        norms = np.linalg.norm(vectors, axis=1)
        for query, one in zip(asked.column("query_id").to_numpy(), _matrix(asked.column("embedding")), strict=True):
            rough = vectors @ one / (norms * np.linalg.norm(one))
            rough[ids == query] = -np.inf
            least = np.partition(rough, -k)[-k] if len(rough) > k else -2.0
            near = np.flatnonzero(rough >= max(least - 1e-9, -2.0))
            # Summed row by row, so that equal vectors have equal scores wherever they are.
            exact = (vectors[near] * one).sum(axis=1) / (norms[near] * np.linalg.norm(one))
            best = np.lexsort((ids[near], -exact))[:k]
            for column, values in zip(out, (np.full(len(best), query), ids[near][best], exact[best]), strict=True):
                column.append(values)
    joined = [np.concatenate(c) if c else [] for c in out]
    return pa.table([pa.array(joined[0], pa.int64()), pa.array(joined[1], pa.int64()), pa.array(joined[2], pa.float64())],
                    ["query_id", "vec_id", "score"])
