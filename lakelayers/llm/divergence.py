"""How far the sources of each language are apart in the words they use.

Every source gives each term of its language a share, smoothed and in whole billionths. Two sources
are as far apart as their shares differ, summed over all terms. Most terms are rare and have one of a
few counts, so the sums are taken over runs instead of terms:

1. the terms of a language are sorted by their counts in all sources, which puts equal counts side by side;
2. each source's counts are run-length encoded, in blocks of consecutive terms;
3. for each two sources of a block, the borders of their runs are merged; between two borders both
   shares are constant, so their difference counts once, times the number of terms.

Spark groups the blocks; a task holds the runs of one block at a time, however many terms there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.sources import lake

TERM = re.compile(rb"[a-z\x80-\xff]+")      # on lower-cased UTF-8: letters, and every character beyond ASCII
UNIT = 1_000_000_000
SMOOTHING = 5
BLOCK_TERMS = 4096
HELD_TERMS = 300_000        # a task passes its counts on when it holds so many


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of terms and the documents that have them, by language and source.

    An empty term stands for the source itself, so that a source without terms is known too.
    """
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    room = HELD_TERMS

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in held.items():
            n = len(uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(uses), pa.binary()).cast(pa.string()),
                 pa.array(uses.values(), pa.int64()), pa.array([docs[t] for t in uses], pa.int64())],
                ["lang", "source", "term", "n", "n_docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
            uses, docs = held.setdefault((lang.as_py(), source.as_py()), (Counter({b"": 0}), Counter()))
            terms = TERM.findall(text.as_buffer().to_pybytes().lower())
            distinct = set(terms)
            uses.update(terms)
            docs.update(distinct)
            room -= len(distinct)
            if room < 0:
                yield from counted()
                room = HELD_TERMS
    yield from counted()


def language_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` documents of their language: ``lang, term, counts`` (source and n, by source).

    One more row for each language has an empty term and lists all its sources.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, n_docs long")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("n_docs").alias("n_docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
            .where((F.col("n_docs") >= min_docs) | (F.col("term") == "")).drop("n_docs"))


def share(count: Column, size: Column, terms: Column) -> Column:
    """The smoothed share of a term in whole billionths, at least 1; exact for any counts."""
    above = (count.cast("decimal(20,0)") + SMOOTHING) * F.lit(UNIT)
    below = size.cast("decimal(20,0)") + terms.cast("decimal(20,0)") * SMOOTHING
    return F.lit(1).cast("long") + F.call_function("div", above, below)


def _encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted terms into blocks and give each source of a block its runs of equal counts."""
    lang, first, counts = None, "", []

    def runs() -> pa.RecordBatch:
        columns: dict[str, np.ndarray] = {}
        for i, entries in enumerate(counts):
            for entry in entries:
                columns.setdefault(entry["source"], np.zeros(len(counts), np.int64))[i] = entry["n"]
        starts = [np.flatnonzero(np.diff(c, prepend=-1)) for c in columns.values()]
        n = len(columns)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * n), pa.array([first] * n), pa.array([len(counts)] * n, pa.int32()), pa.array(list(columns)),
             pa.array([np.diff(s, append=len(counts)) for s in starts], pa.list_(pa.int64())),
             pa.array([c[s] for c, s in zip(columns.values(), starts, strict=True)], pa.list_(pa.int64()))],
            ["lang", "block", "n_terms", "source", "lengths", "counts"])

    for batch in batches:
        for row in batch.to_pylist():
            if counts and (row["lang"] != lang or len(counts) == BLOCK_TERMS):
                yield runs()
                counts = []
            if not counts:
                lang, first = row["lang"], row["term"]
            counts.append(row["counts"])
    if counts:
        yield runs()


def run_columns(terms: DataFrame) -> DataFrame:
    """Every source's run-length encoded counts, by blocks of terms that are sorted by their counts."""
    # The term is the last key, so that many terms with the same counts can lie in several tasks.
    ordered = (terms.where("term != ''").repartitionByRange("lang", "counts", "term")
               .sortWithinPartitions("lang", "counts", "term"))
    return ordered.mapInArrow(_encode_runs, "lang string, block string, n_terms int, source string, lengths array<long>, counts array<long>")


def _distances(block: pa.Table) -> pa.Table:
    """Summed differences of each two sources over one block of terms."""
    block = block.sort_by("source")     # so that every block names a pair in the same order, and its parts add up
    sources = block.column("source").to_pylist()
    ends = [np.cumsum(x.values.to_numpy(False)) for x in block.column("lengths")]
    shares = [x.values.to_numpy(False) for x in block.column("shares")]
    left, right, values = [], [], []
    for i in range(len(sources)):
        for j in range(i):
            borders = np.union1d(ends[i], ends[j])
            apart = np.abs(shares[i][np.searchsorted(ends[i], borders)] - shares[j][np.searchsorted(ends[j], borders)])
            left.append(sources[i])
            right.append(sources[j])
            values.append(int(apart @ np.diff(borders, prepend=0)))
    return pa.table([pa.array([block.column("lang")[0].as_py()] * len(left), pa.string()), pa.array(left, pa.string()),
                     pa.array(right, pa.string()), pa.array(values, pa.int64())], ["lang", "source", "item", "value"])


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: how far each source is from each other one of its language."""
    runs = lake.stored(run_columns(terms), "runs")
    blocks = runs.groupBy("lang", "block").agg(F.max("n_terms").alias("n_terms"))
    none = groups.select("lang", F.lit("").alias("block"), F.lit(0).alias("n_terms")).distinct()    # where no term is left
    columns = (groups.join(blocks.unionByName(none), "lang").join(runs.drop("n_terms"), ["lang", "block", "source"], "left")
               .withColumn("counts", F.coalesce("counts", F.array(F.lit(0).cast("long"))))
               .select("lang", "block", "source", F.coalesce("lengths", F.array(F.col("n_terms").cast("long"))).alias("lengths"),
                       F.transform("counts", lambda n: share(n, F.col("size"), F.greatest("vocabulary", F.lit(1)))).alias("shares")))
    parts = columns.groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    one_way = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return one_way.select("lang", "value", F.explode(ways).alias("way")).select("lang", "way.source", "way.item", "value")


def raised_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """``lang, source, item, value``: terms with a larger share in a source than in its language, the ``top`` furthest."""
    languages = groups.groupBy("lang").agg(F.sum("size").alias("whole"))
    uses = (terms.where("term != ''").withColumn("total", F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x["n"]))
            .select("lang", "term", "total", F.explode("counts").alias("use"))
            .select("lang", F.col("use.source").alias("source"), F.col("term").alias("item"), "total", F.col("use.n").alias("n")))
    above = (share(F.col("n"), F.col("size"), F.col("vocabulary")) - share(F.col("total"), F.col("whole"), F.col("vocabulary")))
    found = (uses.join(groups, ["lang", "source"]).join(languages, "lang")
             .select("lang", "source", "item", above.alias("value")).where("value > 0"))
    return ranked(found).where(F.col("rank") <= top)


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    ``docs`` has ``lang``, ``source`` and ``text``; null in any of them counts as empty, and other columns are not
    read. The result has ``lang, source, part, item, value, rank``. Part ``pair`` ranks the other sources of the
    language by their distance; part ``term`` the terms that the source uses more than its language does.
    A source without terms takes part in the pairs; a single source has none. No documents give no rows.
    """
    terms = lake.stored(language_terms(docs, min_docs), "terms")
    uses = terms.select("lang", "term", F.explode("counts").alias("use"))
    vocabulary = terms.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("vocabulary"))
    groups = lake.stored(uses.groupBy("lang", F.col("use.source").alias("source")).agg(F.sum("use.n").alias("size"))
                         .join(vocabulary, "lang"), "groups")
    parts = {"pair": ranked(source_distances(terms, groups)), "term": raised_terms(terms, groups, top)}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.unionByName(term)
