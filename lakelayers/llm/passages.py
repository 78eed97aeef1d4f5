"""Passages that documents share, with small differences, by chaining common seeds.

Seeds are runs of words, thinned out to the smallest hash of each stretch. Every occurrence of a seed is matched with
the first document that has it, so a passage in many documents gives one match each and no pairs. The seeds of one
passage may have their first occurrences in different documents. So where seeds are shared, every run of ``MIN_WORDS``
words is also matched with the first document that has all of it. The matches
of two documents are chained in order: a Fenwick tree holds the best chain that ends before each place, and gaps cost.
Chains are then aligned word by word, which sets their ends and tells how much of them agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm import words
from lakelayers.llm.near_dedup import text_key
from lakelayers.sources import lake

SEED_WORDS, STRETCH = 8, 12     # every 19 equal words in a row share a seed
MIN_WORDS = 50
LONG_RUN = (5, 5, 2)            # a run of MIN_WORDS words is hashed as two runs of five runs of five words
MIN_AGREEMENT = 0.7
GAP_COST = 0.25                 # of a matched word, for each word left out on either side
TEXT = ["_text_a", "_text_b"]
SLACK = SEED_WORDS + STRETCH    # words looked at beyond a chain's ends
LIST_BITS = 10                  # the ranges that chains need of one text are dealt into lists of at most 2 ** 10
LISTS = 50                      # lists of one text that one task reads, about
CUT_WORDS = 1 << 20             # words of ranges held at a time


def _times(found: np.ndarray) -> np.ndarray:
    """How often each value was there before."""
    order = np.argsort(found, kind="stable")
    _, begin, sizes = np.unique(found[order], return_index=True, return_counts=True)
    time = np.zeros(len(found), np.uint64)
    time[order] = np.arange(len(found)) - np.repeat(begin, sizes)
    return time


def seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The thinned-out seeds of one text and the words at which they begin.

    A seed that the text repeats counts as another seed each time, so the second one is matched with a second one.
    """
    every = words.runs(hashes, SEED_WORDS)
    if not len(every):
        return every, np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(every, min(STRETCH, len(every)))
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    found = every[places]
    return words.mix(found + _times(found)), places


def _seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = ["doc_id", "_text_a", "_text_b"]
    for batch in batches:
        for row, data, offsets in words.slices(batch.column("text")):
            hashes, bounds = words.word_hashes(data, offsets)
            found = [seeds(hashes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(row, len(found)) for c in kept),
                 pa.array([s.view(np.int64) for s, _ in found], pa.list_(pa.int64())),
                 pa.array([p.astype(np.int32) for _, p in found], pa.list_(pa.int32())), pa.array(np.diff(bounds).astype(np.int32))],
                [*kept, "seeds", "places", "n_words"])


def long_runs(hashes: np.ndarray) -> np.ndarray:
    """The hash of every ``MIN_WORDS`` consecutive words; one that the text repeats counts as another each time."""
    total, step = hashes, 1
    for size in LONG_RUN:
        n = max(0, len(total) - (size - 1) * step)
        joined = np.zeros(n, np.uint64)
        for j in range(size):
            joined = joined * words.BASE + total[j * step:j * step + n]
        total, step = words.mix(joined), step * size
    return words.mix(total + _times(total))


def _stretches(places: np.ndarray) -> list[tuple[int, int]]:
    """Where runs of ``MIN_WORDS`` words may begin that another text has too, given the places of shared seeds.

    One seed in a row may be missing, since a phrase that the text repeats elsewhere has another seed.
    """
    places = np.sort(places)
    groups = np.split(places, np.flatnonzero(np.diff(places) > 2 * STRETCH) + 1)
    return [(max(0, int(g[0]) - 2 * STRETCH), int(g[-1]) + SEED_WORDS + 2 * STRETCH) for g in groups if len(g) > 1]


def _long_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of ``MIN_WORDS`` words of each text, where it shares seeds."""
    for batch in batches:
        for row, data, offsets in words.slices(batch.column("text")):
            hashes, bounds = words.word_hashes(data, offsets)
            rows, keys, places = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for i in range(len(offsets) - 1):
                every = long_runs(hashes[bounds[i]:bounds[i + 1]])
                for begin, end in _stretches(batch.column("shared")[row + i].values.to_numpy()):
                    keys.append(every[begin:max(begin, end - MIN_WORDS + 1)])
                    places.append(begin + np.arange(len(keys[-1])))
                    rows.append(np.full(len(keys[-1]), batch.column("row")[row + i].as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows)), pa.array(np.concatenate(keys).view(np.int64)),
                                              pa.array(np.concatenate(places).astype(np.int32))], ["row", "seed", "place"])


def chains(places: np.ndarray, first_places: np.ndarray, sizes: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Best chains of matches, as runs of equal words ``(start, start in the first, length)`` in order in both texts."""
    # Matches that overlap on one diagonal are one run.
    order = np.lexsort((places, places - first_places))
    a, b, ends = (x[order].astype(np.int64) for x in (places, first_places, places + sizes))
    other = np.append(True, np.diff(a - b) != 0)
    base = np.cumsum(other) * (int(ends.max()) + 1)
    reached = np.maximum.accumulate(ends + base)
    begin = np.flatnonzero(other | np.append(True, (a + base)[1:] > reached[:-1]))
    lengths = (reached - base)[np.append(begin[1:], len(a)) - 1] - a[begin]
    order = np.lexsort((b[begin], a[begin]))
    a, b, lengths = a[begin][order].tolist(), b[begin][order].tolist(), lengths[order].tolist()
    if len(a) == 1:
        return [[(a[0], b[0], lengths[0])]]
    ranks = {place: i + 1 for i, place in enumerate(sorted(set(b)))}
    tree = [(0.0, -1)] * (len(ranks) + 1)       # prefix maxima of score + cost of having come so far, by place in the first
    scores, before = [], []
    for i, (x, y, n) in enumerate(zip(a, b, lengths)):
        at, best = ranks[y] - 1, (0.0, -1)
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - GAP_COST * (x + y)
        scores.append(n + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        at, entry = ranks[y], (scores[i] + GAP_COST * (x + y + 2 * n), i)
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    used, found = set(), []
    for i in sorted(range(len(a)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append((a[i], b[i], lengths[i]))
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shortest = MIN_WORDS - 2 * STRETCH
    for batch in batches:
        rows, out = [], [[], [], []]
        matched = zip(*(batch.column(c) for c in ("places", "first_places", "sizes")), strict=True)
        for i, match in enumerate(matched):
            for chain in chains(*(m.values.to_numpy() for m in match)):
                if chain[-1][0] + chain[-1][2] - chain[0][0] >= shortest:
                    rows.append(i)
                    for column, values in zip(out, zip(*chain), strict=True):
                        column.append(values)
        kept = batch.select(["row", "first"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(c, pa.list_(pa.int32())) for c in out)],
                                         ["row", "first", "starts", "first_starts", "lengths"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the wanted ranges of each text."""
    schema = pa.schema([("chain", pa.int64()), ("is_first", pa.bool_()), ("begin", pa.int32()), ("words", pa.list_(pa.int32()))])
    for batch in batches:
        for row, data, offsets in words.slices(batch.column("text")):
            hashes, bounds = words.word_hashes(data, offsets)
            short = hashes.astype(np.uint32).view(np.int32)
            out: list[list] = [[], [], [], []]
            held = 0
            for i in range(len(offsets) - 1):
                own = short[bounds[i]:bounds[i + 1]]
                for w in batch.column("wanted")[row + i].as_py():
                    begin = max(0, w["begin"])
                    for column, value in zip(out, (w["chain"], w["is_first"], begin, own[begin:w["end"]]), strict=True):
                        column.append(value)
                    held += len(out[3][-1])
                    if held >= CUT_WORDS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema, strict=True)], schema=schema)
                        out, held = [[], [], [], []], 0
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema, strict=True)], schema=schema)


def _reach(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two texts go on alike from their beginnings: words, and equal words among them."""
    n = min(len(a), len(b))
    if not n:
        return 0, 0
    equal = a[:n] == b[:n]
    gain = np.cumsum(np.where(equal, 1, -2))
    best = int(gain.argmax())
    return (best + 1, int(equal[:best + 1].sum())) if gain[best] > 0 else (0, 0)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Words of a gap that agree in order: the longest common subsequence, a row at a time."""
    if len(a) == len(b) or not len(a) or not len(b):
        return int((a == b).sum()) if len(a) == len(b) else 0
    best = np.zeros(len(b) + 1, np.int32)
    for word in a:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + (b == word)))
    return int(best[-1])


def align(a: np.ndarray, b: np.ndarray, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, float]]:
    """The passages of a chain: begin and end in both texts, and the part of the words that agree.

    A chain of which too little agrees is parted at the gap that costs it most, and so is each part, so what lies
    between two passages, or on one side of a passage, takes nothing from them.
    """
    equal, lost, ends = [], [], []      # of each run and the gap before it
    end, first_end = runs[0][:2]
    for s, t, length in runs:
        skip = max(0, end - s, first_end - t)       # runs may overlap at a repeated phrase
        common = _common(a[end:s], b[first_end:t])
        equal.append((common, max(0, length - skip)))
        lost.append(max(s - end, t - first_end) - common)
        end, first_end = max(end, s + length), max(first_end, t + length)
        ends.append((end, first_end))
    found, waiting = [], [(0, len(runs))]
    while waiting:
        i, j = waiting.pop()
        (x, y, _), (end, first_end) = runs[i], ends[j - 1]
        # Words beyond the neighbouring runs belong to other parts.
        low, first_low = ends[i - 1] if i else (0, 0)
        high, first_high = runs[j][:2] if j < len(runs) else (len(a), len(b))
        back, more = _reach(a[low:x][::-1], b[first_low:y][::-1])
        onward, still_more = _reach(a[end:high], b[first_end:first_high])
        same = more + still_more + sum(map(sum, equal[i:j])) - equal[i][0]
        begin, first_begin, end, first_end = x - back, y - back, end + onward, first_end + onward
        agreement = same / max(1, end - begin, first_end - first_begin)
        if agreement >= MIN_AGREEMENT:
            if end - begin >= MIN_WORDS:
                found.append((begin, end, first_begin, first_end, agreement))
        elif j - i > 1 and end - begin >= MIN_WORDS:
            cut = max(range(i + 1, j), key=lost.__getitem__)
            waiting += [(cut, j), (i, cut)]
    return found


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("row", pa.int64()), ("first", pa.int64()), ("start_word", pa.int32()), ("n_words", pa.int32()),
                        ("first_start_word", pa.int32()), ("agreement", pa.float64())])
    for batch in batches:
        rows = []
        column = {c: batch.column(c) for c in batch.schema.names}
        for i in range(batch.num_rows):
            at, first_at = column["begin"][i].as_py(), column["first_begin"][i].as_py()
            runs = [(s - at, t - first_at, n) for s, t, n in zip(*(column[c][i].as_py() for c in ("starts", "first_starts", "lengths")), strict=True)]
            for begin, end, first_begin, _, agreement in align(column["words"][i].values.to_numpy(), column["first_words"][i].values.to_numpy(), runs):
                rows.append({"row": column["row"][i].as_py(), "first": column["first"][i].as_py(), "start_word": at + begin,
                             "n_words": end - begin, "first_start_word": first_at + first_begin, "agreement": agreement})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _with_first(found: DataFrame) -> DataFrame:
    """Of ``row, seed, place``, those whose seed is in several places, with the first row that has it and the place there."""
    firsts = (found.groupBy("seed").agg(F.min("row").alias("first"), F.min_by("place", "row").alias("first_place"),
                                        F.count("*").alias("n")).where("n > 1").drop("n"))
    return found.join(firsts, "seed").select("row", "place", "first", "first_place")


def shared_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start_word, n_words, first_doc_id, first_start_word, agreement`` of passages that an earlier row has too.

    Every passage of at least ``MIN_WORDS`` words is reported for each document but the first that has it. A whole
    copy is one passage, beside those that its text shares with other texts. Null, blank and short texts have none. Rows are told apart even if they repeat an id.
    """
    seeded = docs.select("doc_id", "text", *text_key()).mapInArrow(
        _seeded, "doc_id long, _text_a long, _text_b long, seeds array<long>, places array<int>, n_words int")
    seeded = lake.stored(seeded.withColumn("row", F.monotonically_increasing_id()), "seeds")
    known = seeded.select("row", "doc_id", "_text_a", "_text_b")
    # Copies are set aside: each text is compared once, as its first row.
    texts = lake.stored(known.groupBy(*TEXT).agg(F.min("row").alias("row"), F.count("*").alias("copies")), "texts")
    found = (seeded.join(texts.select("row"), "row").select("row", F.explode(F.arrays_zip("seeds", "places")).alias("s"))
             .select("row", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place")))
    short = lake.stored(_with_first(found), "matches")
    shared = short.groupBy("row").agg(F.collect_list("place").alias("shared")).where(F.size("shared") > 1).join(texts, "row")
    long = (docs.select("text", *text_key()).dropDuplicates(TEXT).join(shared, TEXT)
            .select("row", "text", "shared").mapInArrow(_long_keys, "row long, seed long, place int"))
    matches = (short.withColumn("size", F.lit(SEED_WORDS)).unionByName(_with_first(long).withColumn("size", F.lit(MIN_WORDS)))
               .where("row != first").groupBy("row", "first")
               .agg(F.collect_list(F.struct("place", "first_place", "size")).alias("m"), F.sum("size").alias("n")).where(F.col("n") > SEED_WORDS)
               .select("row", "first", F.col("m.place").alias("places"), F.col("m.first_place").alias("first_places"), F.col("m.size").alias("sizes")))
    chained = matches.mapInArrow(_chained, "row long, first long, starts array<int>, first_starts array<int>, lengths array<int>")
    chained = lake.stored(chained.withColumn("chain", F.monotonically_increasing_id()), "chains")

    def side(row: str, starts: str, is_first: bool) -> DataFrame:
        reach = F.element_at(starts, -1) + F.element_at("lengths", -1) + SLACK
        wanted = F.struct("chain", F.lit(is_first).alias("is_first"), (F.col(starts)[0] - SLACK).alias("begin"), reach.alias("end"))
        return chained.select(F.col(row).alias("row"), "chain", wanted.alias("wanted")).join(texts, "row")
    sides = side("row", "starts", False).unionByName(side("first", "first_starts", True))
    lists = sides.groupBy(*TEXT, F.shiftright("chain", LIST_BITS).alias("part")).agg(F.collect_list("wanted").alias("wanted"))
    lists = lake.stored(lists, "ranges")
    # A text with many lists is read by several tasks.
    tasks = lists.groupBy(*TEXT).agg(F.ceil(F.count("*") / LISTS).alias("tasks"))
    dealt = lists.join(tasks, TEXT).withColumn("task", F.pmod(F.xxhash64("part"), "tasks")).drop("part", "tasks")
    read = (docs.select("text", *text_key()).dropDuplicates(TEXT).join(tasks, TEXT)
            .withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).drop("tasks"))
    cut = lake.stored(read.join(dealt, [*TEXT, "task"]).select("text", "wanted")
                      .mapInArrow(_cut, "chain long, is_first boolean, begin int, words array<int>"), "cuts")
    first = cut.where("is_first").select("chain", F.col("begin").alias("first_begin"), F.col("words").alias("first_words"))
    both = chained.join(cut.where("not is_first").drop("is_first"), "chain").join(first, "chain")
    aligned = both.mapInArrow(_aligned, "row long, first long, start_word int, n_words int, first_start_word int, agreement double")
    # Every copy has the passages of its text, and all but the first are a passage as a whole.
    whole = (seeded.select("row", *TEXT, "n_words")
             .where(F.col("n_words") >= MIN_WORDS).join(texts.where("copies > 1").withColumnRenamed("row", "first"), TEXT).where("row != first")
             .select("row", "first", F.lit(0).alias("start_word"), "n_words", F.lit(0).alias("first_start_word"), F.lit(1.0).alias("agreement")))
    first_id = seeded.select(F.col("row").alias("first"), F.col("doc_id").alias("first_doc_id"))
    columns = ["doc_id", "start_word", "n_words", "first_doc_id", "first_start_word", "agreement"]
    shared_parts = aligned.join(texts, "row").drop("row").join(known, TEXT).join(first_id, "first").select(columns)
    return shared_parts.unionByName(whole.join(known.select("row", "doc_id"), "row").join(first_id, "first").select(columns))
