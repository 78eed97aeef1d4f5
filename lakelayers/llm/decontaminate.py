"""Documents that hold passages of a benchmark.

Benchmark items are cut into windows of normalised words. Documents are read once: every window is hashed
and looked up among the benchmark's window hashes, which Spark broadcasts if they are as small as its threshold
and joins by shuffling otherwise. Texts with a hit are then read again and the words themselves compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.sources import lake

WINDOW_WORDS = 10
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TEXT_KEY = ["_text_a", "_text_b"]


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; a null text has none."""
    def lower(word: Column) -> Column:
        ascii_only = F.octet_length(word) == F.length(word)
        return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, _UPPER, _UPPER.lower()))
    return F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), _BETWEEN), lambda w: w != ""), lower)


def _once(value: Column, then) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _windows(found: Column, size: int, of) -> Column:
    """``of`` each run of ``size`` words; none if there are fewer."""
    starts = F.when(F.size(found) >= size, F.sequence(F.lit(1), F.size(found) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: of(F.slice(found, i, size)))


def _text_key() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("_text_a"), F.xxhash64(F.lit(1), text).alias("_text_b")]


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, gram, length, hash`` of every window; an item of fewer words than a window is one of its own."""
    listed = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    grams = F.transform(starts, lambda i: F.slice("words", i, length))
    return (listed.select("item_id", length.alias("length"), F.explode(grams).alias("gram")).distinct()
            .withColumn("hash", F.xxhash64("gram")))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` (ids as text, in order) to ``docs``, and two hashes of the text.

    A word is hit if it lies in any occurrence of a benchmark window. Null texts, on either side, have no words.
    Rows that repeat a text are found alike. Items with a null id count as hits but are not listed.
    """
    grams = benchmark_windows(benchmark)
    lengths = sorted(r[0] for r in grams.select("length").distinct().collect())     # ten at most
    known = grams.select("length", "hash").distinct()
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "items")]

    def hashed(found: Column) -> Column:
        windows = [_windows(found, n, F.xxhash64) for n in lengths]
        return F.struct(F.size(found).alias("n"), F.concat(*windows, F.array(F.lit(None).cast("long"))).alias("hashes"))
    carried = [c for c in kept if c != "text"]
    scanned = (docs.select(*carried, *_text_key(), _once(words(F.col("text")), hashed).alias("_w"))
               .select(*carried, *_TEXT_KEY, F.col("_w.n").alias("n_words"), F.posexplode("_w.hashes").alias("_at", "hash")))
    # The last, null hash of each document brings its row through, whether or not it has hits.
    scanned = lake.stored(scanned.join(known, "hash", "left").where("hash is null or length is not null"), "windows")
    everything = scanned.where("hash is null").drop("hash", "length", "_at")

    def before(length: int) -> Column:
        smaller = [F.greatest(F.col("n_words") - n + 1, F.lit(0)) for n in lengths if n < length]
        return reduce(lambda a, b: a + b, smaller, F.lit(0))
    start = reduce(lambda rest, n: F.when(F.col("length") == n, F.col("_at") - before(n)).otherwise(rest), lengths, F.col("_at"))
    hits = (scanned.where("hash is not null").select(*_TEXT_KEY, "hash", F.struct((start + 1).alias("start"), "length").alias("at"))
            .distinct())
    places = hits.groupBy(*_TEXT_KEY).agg(F.collect_list("at").alias("at"))

    def compared(found: Column) -> Column:
        return F.transform(F.col("at"), lambda a: F.struct(a.start.alias("start"), F.slice(found, a.start, a.length).alias("gram")))
    read_again = (docs.select("text", *_text_key()).join(places, _TEXT_KEY).dropDuplicates(_TEXT_KEY)
                  .select(*_TEXT_KEY, F.explode(_once(words(F.col("text")), compared)).alias("hit"))
                  .select(*_TEXT_KEY, "hit.start", "hit.gram"))
    items = grams.groupBy("gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        F.col("hits"), lambda h: F.sequence(h.start, h.start + h.n - 1)))))
    found = (read_again.join(items, "gram").groupBy(*_TEXT_KEY)
             .agg(F.collect_list(F.struct("start", F.size("gram").alias("n"))).alias("hits"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("items"))
             .select(*_TEXT_KEY, covered.alias("n_hit"), "items"))
    return (everything.join(found, _TEXT_KEY, "left")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", F.array().cast("array<string>"))}))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns."""
    hit = find_contamination(docs.select("text"), benchmark).where("n_hit > 0").select(*_TEXT_KEY).distinct()
    a, b = _text_key()
    return docs.withColumns({"_text_a": a, "_text_b": b}).join(hit, _TEXT_KEY, "left_anti").select(*docs.columns)
