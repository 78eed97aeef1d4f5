"""Spelling variants: words one letter apart, each with the more frequent form it probably stands for.

A word is a point of letter counts. One inserted letter raises one count by one; one replaced letter raises one count
and lowers another. So all words within one edit lie in a small box around a word's point, in L1 distance two at most.
K-d trees over the points, one for each word length, find them:

1. trees fitted on a sample of words divide the points of each length into places of similar size;
2. each word goes to its own place, and asks in every place that its box reaches, among words of its length and of one
   letter more;
3. a place has a k-d tree of its own; where the boxes of its leaves are reached, the order of the letters decides.

The sample only balances the places. Every word is in a place and every place in reach is searched, so no pair is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.operators.sampling import uniform
from lakelayers.sources import lake

WORD = re.compile("[a-zÀ-ÿ]+")
HELD_WORDS = 300_000        # a task passes its counts on when it holds so many words
AXES = 64                   # letters are counted by code point modulo this, which keeps every edit as small
SAMPLE_WORDS = 100_000      # words, drawn by hash, that the places are fitted on
PLACE_WORDS = 3_000         # aimed at for a place
PLACE_SAMPLE = 16           # sampled words that a place needs at least
BLOCK_LETTERS = 500_000     # a place with more letters is searched in several blocks
LEAF_WORDS = 40
COMPARED = 4_000_000        # letters compared at a time

HOME, SAME_LENGTH, SHORTER = 0, 1, 2       # why a word is in a place: it lives there, or asks there


def _count(batches: Iterator[pa.RecordBatch], min_letters: int) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return rows

    for batch in batches:
        for text in batch.column("text"):
            lowered = text.as_buffer().to_pybytes().lower().decode() if text.is_valid else ""     # of bytes, lower() changes A-Z alone
            counts.update([w for w in WORD.findall(lowered) if len(w) >= min_letters])
            if len(counts) > HELD_WORDS:
                yield counted()
    yield counted()


def word_counts(docs: DataFrame, min_letters: int = 5, min_uses: int = 3) -> DataFrame:
    """``word, n``: the words of all whole texts, with A-Z in lower case. A null text has none."""
    counted = docs.select("text").mapInArrow(lambda batches: _count(batches, min_letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_uses)


def _letters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def _points(letters: np.ndarray) -> np.ndarray:
    cells = np.arange(len(letters))[:, None] * AXES + letters % AXES
    return np.bincount(cells.ravel().astype(np.int64), minlength=len(letters) * AXES).reshape(-1, AXES)


class Tree:
    """A k-d tree; ``splits`` has an axis, the largest count below the split, and both children, or None for a leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.splits: list[tuple[int, int, int, int] | None] = []
        self.rows: list[np.ndarray] = []
        self._grow(points, np.arange(len(points)), leaf_size)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf_size: int) -> int:
        number = len(self.splits)
        self.splits.append(None)
        self.rows.append(rows)
        if len(rows) > leaf_size:
            own = points[rows]
            most = own.mean(axis=0).astype(np.int64)
            below = own <= most
            axis = int(np.abs(below.mean(axis=0) - 0.5).argmin())
            side = below[:, axis]
            if not side.all():
                self.rows[number] = rows[:0]
                self.splits[number] = (axis, int(most[axis]), self._grow(points, rows[side], leaf_size),
                                       self._grow(points, rows[~side], leaf_size))
        return number

    def reach(self, points: np.ndarray, added: bool, removed: bool) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves whose box holds a point that has at most one letter more, or one less, or both, and who reaches them."""
        waiting = [(0, np.arange(len(points)), np.full(len(points), added), np.full(len(points), removed))]
        while waiting:
            node, rows, more, less = waiting.pop()
            if not len(rows):
                continue
            if self.splits[node] is None:
                yield node, rows
                continue
            axis, most, below, above = self.splits[node]
            count = points[rows, axis]
            inside = count <= most
            down = inside | (less & (count == most + 1))
            up = ~inside | (more & (count == most))
            waiting.append((below, rows[down], more[down], (less & inside)[down]))
            waiting.append((above, rows[up], (more & ~inside)[up], less[up]))


def one_edit_apart(asked: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``asked`` and ``held`` with one letter replaced, or inserted if ``held`` has longer words."""
    found = []
    length = asked.shape[1]
    step = max(1, COMPARED // max(1, held.size))
    for start in range(0, len(asked), step):
        some = asked[start:start + step, None, :]
        if held.shape[1] == length:
            near = (some != held).sum(axis=2) == 1
        else:
            before = np.logical_and.accumulate(some == held[:, :-1], axis=2).sum(axis=2)
            after = np.logical_and.accumulate((some == held[:, 1:])[:, :, ::-1], axis=2).sum(axis=2)
            near = before + after >= length
        a, b = np.nonzero(near)
        found.append((a + start, b))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def fit_places(sample: list[str], share: float) -> dict[int, tuple[int, Tree]]:
    """For each word length the number of its tree's first place, and the tree."""
    trees, first = {}, 0
    for length, rows in _by_length(sample):
        trees[length] = first, Tree(_points(_letters([sample[i] for i in rows])), max(PLACE_SAMPLE, int(PLACE_WORDS * share)))
        first += len(trees[length][1].splits)
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of words one edit apart, both ways. ``words`` has distinct ``word`` and ``n``."""
    spark = words.sparkSession
    share = min(1.0, SAMPLE_WORDS / max(1, words.count()))
    sample = [r["word"] for r in words.where(uniform(0, "places", "word") < share).select("word").collect()]
    trees = fit_places(sample, share)

    def places(length: int, points: np.ndarray, added: bool, removed: bool) -> Iterator[tuple[int, np.ndarray]]:
        if length not in trees:         # lengths that are not in the sample have one place each
            return iter([(-length, np.arange(len(points)))])
        first, tree = trees[length]
        return ((first + leaf, rows) for leaf, rows in tree.reach(points, added, removed))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word").to_pylist()
            for length, members in _by_length(texts):
                points = _points(_letters([texts[i] for i in members]))
                for role, of, added, removed in ((HOME, length, False, False), (SAME_LENGTH, length, True, True), (SHORTER, length + 1, True, False)):
                    for number, rows in places(of, points, added, removed):
                        some = batch.take(pa.array(members[rows]))
                        yield pa.RecordBatch.from_arrays(
                            [*some.columns, pa.array(np.full(len(rows), number)), pa.array(np.full(len(rows), role, np.int32))],
                            ["word", "n", "place", "role"])

    placed = lake.stored(words.select("word", "n").mapInArrow(place, "word string, n long, place long, role int"), "places")
    blocks = (placed.where(F.col("role") == HOME).groupBy("place")
              .agg(F.ceil(F.sum(F.length("word")) / BLOCK_LETTERS).alias("blocks")))
    own = F.array(F.pmod(F.xxhash64("word"), F.col("blocks")))
    dealt = (placed.join(blocks, "place")
             .withColumn("block", F.explode(F.when(F.col("role") == HOME, own).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
             .select("place", "block", "role", "word", "n"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))     # the search is slow for its bytes, so tasks are not joined
    return (dealt.repartition(tasks, "place", "block").sortWithinPartitions("place", "block", "role")
            .mapInArrow(_search, "word string, near string, near_n long"))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each block for the words that ask there, which come after those that live there."""
    here, held, uses, tree = None, [], [], None
    letters = np.zeros((0, 0), np.uint32)
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy() for c in ("place", "block", "role")])
        starts = np.flatnonzero((np.diff(keys, axis=0, prepend=-1 - keys[:1]) != 0).any(axis=1))
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            place, block, role = keys[start].tolist()
            some, counts = (batch.column(c).slice(start, end - start).to_pylist() for c in ("word", "n"))
            if here != (place, block):
                here, held, uses, tree = (place, block), [], [], None
            if role == HOME:
                held += some
                uses += counts
                continue
            if not held:        # by chance none of the place's words is in this block
                continue
            if tree is None:
                letters = _letters(held)
                tree = Tree(_points(letters), LEAF_WORDS)
            asked = _letters(some)
            for leaf, rows in tree.reach(_points(asked), True, role == SAME_LENGTH):
                a, b = one_edit_apart(asked[rows], letters[tree.rows[leaf]])
                a, b = rows[a].tolist(), tree.rows[leaf][b].tolist()
                words, near, n = [some[i] for i in a], [held[i] for i in b], [uses[i] for i in b]
                if role == SHORTER:     # the longer word does not ask for the shorter one
                    words, near, n = words + near, near + words, n + [counts[i] for i in a]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())],
                                                 ["word", "near", "near_n"])


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the end of each chain of forms. Each round doubles the steps taken."""
    spark = forms.sparkSession
    work = lake.new_run_dir(spark, "roots")
    roots, done, moved = forms.select("word", F.col("form").alias("root")), 0, True
    while moved:
        path = f"{work}/round-{done}"
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        (roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
         .write.parquet(path))
        stored = spark.read.parquet(path)
        if done:
            lake.remove_own(spark, f"{work}/round-{done - 1}")
        roots, moved, done = stored.drop("moved"), not stored.where("moved").isEmpty(), done + 1
    return roots


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Add ``form``, ``root``, ``n_near`` and ``form_n`` to distinct words and their counts (``word``, ``n``).

    ``n_near`` counts the words one edit apart. The form is the most frequent of them (of equal ones the first in
    code-point order), if it is ``times`` as frequent as the word or more; else it and ``form_n`` are null. The root is
    where the forms end, or the word itself. No words give no rows; null words are left out; other columns are not read.
    """
    words = lake.stored(words.where(F.col("word").isNotNull()).select("word", "n"), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    counted = words.join(near, "word", "left")
    wins = -F.col("best.less") >= F.col("n") * times
    found = lake.stored(counted.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(wins, F.col("best.near")).alias("form"),
                                       F.when(wins, -F.col("best.less")).alias("form_n")), "variants")
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
