"""Near-duplicate documents by MinHash sketches, banding and exact verification.

A document is its set of distinct word shingles. The sketch places every shingle in a hashed bin, round after
round, until no bin is empty; a bin keeps its smallest hash of the earliest round, and after as many rounds as there
are bins each round fills one bin for certain. Two documents agree in a bin with the probability of their similarity.

Equal sets are one node from the start. Nodes that agree in a band meet in the group of the band's first node,
so a group of copies is gathered about once and not once a band. In a group, links are confirmed on the full sets
by a breadth-first search that returns one link a node, never all pairs. Groups beyond a fixed amount
of text are split into blocks, and every pair of blocks is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.llm import words
from lakelayers.operators.components import connected_components
from lakelayers.sources import lake

SHINGLE_WORDS = 5
SIMILARITY = (75, 100)      # linked if intersection / union is at least this
BAND_ROWS, BANDS = 3, 24    # two documents at the threshold miss each other in all bands about once in 500,000 times
BINS = BAND_ROWS * BANDS
GROUP_SHINGLES = 4_000_000  # shingles of a group that one task holds


def sketch(flat: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
    """The sketches of many sets at once; ``flat`` holds their elements and ``owner`` the set of each. No set is empty."""
    empty = np.uint64(2**64 - 1)
    bins = np.full((documents, BINS), empty, np.uint64)
    for number in range(2 * BINS):
        hashed = words.mix(flat ^ words.mix(np.array([number + 1], np.uint64)))
        place = (hashed >> np.uint64(40)) * np.uint64(BINS) >> np.uint64(24) if number < BINS else number - BINS
        value = np.uint64(number) << np.uint64(40) | hashed & np.uint64(2**40 - 1)
        np.minimum.at(bins.reshape(-1), owner * BINS + np.asarray(place, np.int64), value)
        unfilled = (bins == empty).any(axis=1)
        if not unfilled.any():
            break
        going_on = unfilled[owner]
        flat, owner = flat[going_on], owner[going_on]
    return bins


def bands(sketches: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :]
    for row in range(BAND_ROWS):
        keys = words.mix(keys ^ sketches[:, row::BAND_ROWS])
    return keys.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the size of its set, a 128-bit key of the set, and the bands of its sketch."""
    for batch in batches:
        column = batch.column("text")
        for start in range(0, batch.num_rows, 500):
            part = column.slice(start, 500)
            sets = list(words.shingle_sets(part, SHINGLE_WORDS))
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            keys, banded = np.zeros((2, len(sets)), np.uint64), [[]] * len(sets)
            if len(full):
                flat = np.concatenate([sets[i] for i in full])
                first = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                keys[0, full] = np.add.reduceat(words.mix(flat + np.uint64(1)), first)
                keys[1, full] = np.add.reduceat(words.mix(flat ^ np.uint64(0x5851F42D4C957F2D)), first)
                found = bands(sketch(flat, np.repeat(np.arange(len(full)), sizes[full]), len(full)))
                for i, row in zip(full.tolist(), found, strict=True):
                    banded[i] = row
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(start, 500) for c in ("doc_id", "_text_a", "_text_b")), pa.array(sizes),
                 pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)), pa.array(banded, pa.list_(pa.int64()))],
                ["doc_id", "_text_a", "_text_b", "n_shingles", "_set_a", "_set_b", "bands"])


def linked(sets: list[np.ndarray], similarity: tuple[int, int] = SIMILARITY) -> np.ndarray:
    """For each set the first set that it is linked with, directly or through others."""
    least, full = similarity
    sizes = np.array([len(s) for s in sets], np.int64)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    first = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(int(codes.max()) + 1, bool)
    root, waiting = np.arange(len(sets)), np.arange(1, len(sets))
    left, starts = codes[first[1]:], first[1:-1] - first[1]
    frontier, current = [0], 0
    while len(waiting):
        if not frontier:
            current = int(waiting[0])
            frontier, waiting = [current], waiting[1:]
            left, starts = left[sizes[current]:], starts[1:] - sizes[current]
            continue
        one = frontier.pop()
        own = codes[first[one]:first[one + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[left], starts, dtype=np.int64)
        marked[own] = False
        hit = full * shared >= least * (sizes[one] + sizes[waiting] - shared)
        if hit.any():
            found = waiting[hit]
            root[found] = current
            frontier.extend(found.tolist())
            left, waiting = left[np.repeat(~hit, sizes[waiting])], waiting[~hit]
            starts = np.concatenate([[0], np.cumsum(sizes[waiting])])[:-1]
    return root


def _link_group(group: pa.Table) -> pa.Table:
    texts = group.column("text").combine_chunks()
    nodes = group.column("node").to_numpy()
    order = np.argsort(nodes, kind="stable")
    sets = list(words.shingle_sets(texts if isinstance(texts, pa.Array) else texts.chunk(0), SHINGLE_WORDS))
    root = linked([sets[i] for i in order])
    nodes = nodes[order]
    joined = root != np.arange(len(root))
    return pa.table({"node": nodes[joined], "key": nodes[root[joined]]})


def text_key() -> list[Column]:
    """Two hashes that stand for a whole text where texts are joined."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("_text_a"), F.xxhash64(F.lit(1), text).alias("_text_b")]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row a document: ``doc_id, n_shingles, component_id, kept`` and the two hashes of its text.

    ``component_id`` is the smallest id of the documents that it is linked with, directly or
    through others, and ``kept`` marks that document. Null and blank texts have no shingles and are
    linked with nothing. Of rows that repeat the smallest id, all are marked as kept. A null id stays alone
    in the result as it is, but links what it is similar to.
    """
    described = docs.select("doc_id", "text", *text_key()).mapInArrow(
        _describe, "doc_id long, _text_a long, _text_b long, n_shingles long, _set_a long, _set_b long, bands array<long>")
    described = lake.stored(described.withColumn("_row", F.monotonically_increasing_id()), "sketches")

    nodes = (described.where("n_shingles > 0").groupBy("_set_a", "_set_b")
             .agg(F.min("_row").alias("node"), F.min("doc_id").alias("first_id")))
    nodes = lake.stored(nodes, "nodes")
    shown = described.join(nodes.select(F.col("node").alias("_row")), "_row").withColumnRenamed("_row", "node")
    banded = shown.select("node", "n_shingles", F.explode("bands").alias("band"))
    firsts = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = lake.stored(banded.join(firsts, "band").select("first", "node", "n_shingles").distinct(), "members")

    blocks = (members.groupBy("first").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.join(blocks, "first").select("first", "node", own.alias("own"), other.alias("other"))
             .select("first", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    wanted = (shown.join(members.select("node").distinct(), "node").select("node", "_text_a", "_text_b"))
    texts = (docs.select("text", *text_key()).join(wanted, ["_text_a", "_text_b"])
             .select("node", "text").dropDuplicates(["node"]))
    links = lake.stored(dealt.join(texts, "node").select("first", "low", "high", "node", "text")
                        .groupBy("first", "low", "high").applyInArrow(_link_group, "node long, key long").distinct(), "links")

    ends = links.select("node").union(links.select(F.col("key").alias("node"))).distinct()
    grouped = connected_components(ends, links.union(links.select("key", "key")))
    labelled = nodes.join(grouped, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = labelled.join(smallest, "label").select("_set_a", "_set_b", "component_id")
    found = (described.withColumn("_set_a", F.when(F.col("n_shingles") > 0, F.col("_set_a")))
             .join(component, ["_set_a", "_set_b"], "left")
             .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                        "_text_a", "_text_b")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, the first by id, with all its columns.

    Documents without words stay. So do rows that repeat the id of the one kept, and rows with a null id
    if their whole component has none.
    """
    found = near_duplicates(docs.select("doc_id", "text")).where("not kept")
    dropped = found.select(F.col("doc_id").alias("_id"), "_text_a", "_text_b").distinct()
    a, b = text_key()
    keyed = docs.withColumns({"_a": a, "_b": b})
    same = (F.col("_a") == F.col("_text_a")) & (F.col("_b") == F.col("_text_b")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return keyed.join(dropped, same, "left_anti").select(*docs.columns)
