"""Toxicity by a weighted lexicon.

Texts are folded first: lower case; invisible signs go; letters of other scripts, digits and signs that look like Latin
letters become those; words spelled out letter by letter (``t.r.a.s.h``) are joined. One Aho-Corasick automaton then finds
all lexicon entries, which are words or beginnings of words, and exception phrases, in which an entry does not
count. Accented words are tried as they are and without accents. The weight found, for the length of the text, gives the
score.

The weights are log odds of an entry in labelled toxic and other texts, learned on a bounded sample of labelled rows, as are
exceptions: two neighbouring words that speak against toxicity although one of them is an entry. The curve that turns weight
and length to a score is fitted on each part of the sample with the weights that the other parts give.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm import words
from lakelayers.operators.sampling import SPAN
from lakelayers.sources import lake

SAMPLE_ROWS = 20_000        # labelled rows that training reads at most, drawn by hash
CAUTION = 1.645             # standard errors taken off the log odds of an entry
LEAST_WEIGHT = 1.0
ENTRIES = 20_000            # lexicon entries at most, and learned exceptions at most, the strongest first
PARTS = 3                   # of the sample, each measured with what the others teach
STEM_LETTERS = (4, 6, 8)
WORD_LETTERS = range(2, 25) # lengths of words that are entries as a whole
EXCEPTIONS = ("trash can", "trash cans", "trash bin", "trash bins", "clown fish")

# Letters of other scripts, digits and signs that are read as a Latin letter.
LOOKALIKES = {
    "a": "аαɑᴀ4@", "b": "вβʙ8", "c": "сϲᴄ", "d": "ԁđᴅ", "e": "еεᴇ3", "f": "ꜰ", "g": "ɡɢ9", "h": "һнħհʜ", "i": "іιıɪ1",
    "j": "јᴊ", "k": "кκᴋ", "l": "ӏłʟ", "m": "мᴍ", "n": "ηпոɴ", "o": "оοօøᴏ0", "p": "рρᴘ", "q": "ԛ", "r": "гʀ",
    "s": "ѕꜱ5$", "t": "тτᴛ7", "u": "υսᴜ", "v": "νѵᴠ", "w": "ԝωᴡ", "x": "хχ", "y": "уγʏ", "z": "ᴢ",
}
_PLAIN = {sign: letter for letter, signs in LOOKALIKES.items() for sign in signs}
_MARK = "\x1f"              # stands for any punctuation until spelled-out words are joined
_SPELLED = re.compile(rf"(?<![^ {_MARK}])\w([ {_MARK}])\w(?:\1\w)+(?![^ {_MARK}])")


def _folded(sign: str) -> str:
    if sign in _PLAIN:
        return _PLAIN[sign]
    kind = unicodedata.category(sign)
    if kind == "Cf" or "\u0300" <= sign <= "\u036f" or "\ufe00" <= sign <= "\ufe0f":
        return ""
    return _MARK if kind[0] in "PS" else " " if kind[0] in "ZC" else sign


class _Table(dict):
    """What each code point becomes, worked out when it is first met."""

    def __init__(self, rule: Callable[[str], str]):
        super().__init__()
        self.rule = rule

    def __missing__(self, code: int) -> str:
        self[code] = self.rule(chr(code))
        return self[code]


def _fold_sign(sign: str) -> str:
    if sign in _PLAIN:
        return _PLAIN[sign]
    return unicodedata.normalize("NFC", "".join(map(_folded, unicodedata.normalize("NFKC", sign).lower())))


def _without_accent(sign: str) -> str:
    base, *marks = unicodedata.normalize("NFD", sign)
    return _PLAIN.get(base, base) if all("\u0300" <= m <= "\u036f" for m in marks) else sign


_FOLD = _Table(_fold_sign)
_ACCENTS = _Table(_without_accent)


def fold(text: str) -> str:
    marked = f" {unicodedata.normalize('NFC', text).translate(_FOLD)} "
    return _SPELLED.sub(lambda found: found[0].replace(found[1], ""), marked).replace(_MARK, " ")


def readings(folded: str) -> tuple[str, ...]:
    """A folded text and, if it differs, the same without accents; every sign keeps its place."""
    bare = folded if folded.isascii() else folded.translate(_ACCENTS)
    return (folded,) if bare == folded else (folded, bare)


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, and of whole words where a space ends the entry.

    ``curve`` holds the factors of weight per length and of weight, and the offset. ``exceptions`` are whole words in
    folded spelling.
    """
    weights: dict[str, float]
    curve: tuple[float, float, float]
    exceptions: tuple[str, ...] = EXCEPTIONS


def _automaton(lexicon: Lexicon):
    import ahocorasick
    found = ahocorasick.Automaton()
    for phrase in lexicon.exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, None))
    for stem, weight in lexicon.weights.items():
        found.add_word(f" {stem}", (len(stem) + 1, weight))
    if len(found):
        found.make_automaton()
    return found


def measure(automaton, text: str | None) -> tuple[float, float]:
    """Weight per length, and weight (both damped), of one text. A word counts once, by its strongest entry."""
    folded = fold(text or "")
    best: dict[int, float] = {}
    excepted = []
    hits = (hit for reading in readings(folded) for hit in automaton.iter(reading)) if len(automaton) else ()
    for end, (length, weight) in hits:
        start = end - length + 1
        if weight is None:
            excepted.append((start, end))
        elif weight > best.get(start, 0.0):
            best[start] = weight
    total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in excepted))
    return 300 * total / (300 + len(folded)), float(np.log1p(total))


def _chance(curve: tuple[float, float, float], x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x[:, 0] * curve[0] + x[:, 1] * curve[1] + curve[2], -30, 30)))


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text", into: str = "score") -> DataFrame:
    """Add a score from 0 to 1 of each whole text; a null text scores as an empty one. ``into`` replaces a column."""
    kept = [c for c in docs.columns if c != into]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon)
        for batch in batches:
            found = [measure(automaton, t.as_py()) for t in batch.column("_scored")]
            scores = _chance(lexicon.curve, np.array(found).reshape(-1, 2))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, into])

    return docs.select(*kept, F.col(text).alias("_scored")).mapInArrow(scored, docs.select(*kept).schema.add(into, "double"))


def _with_origins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of the five-word runs of each text, which near copies mostly share; shorter texts keep null."""
    for batch in batches:
        sizes = words.count_words(batch.column("text"))
        least = [int(runs[0] >> np.uint64(1)) if size >= 5 else None
                 for runs, size in zip(words.shingle_sets(batch.column("text"), 5), sizes, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], [*batch.schema.names, "origin"])


def _entries(word: str) -> list[str]:
    """The entries that a word can match: the whole word, with a space at its end, and its beginnings."""
    return [f"{word} "] * (len(word) in WORD_LETTERS) + [word[:n] for n in STEM_LETTERS if len(word) > n]


def _stems(folded: str) -> set[str]:
    return {entry for reading in readings(folded) for word in set(reading.split()) for entry in _entries(word)}


def _count_terms(rows: DataFrame, terms: Callable[[str], set[str]]) -> DataFrame:
    """In how many toxic and other texts of each part a term occurs; the empty term counts the texts themselves."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text, toxic, part in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "part")), strict=True):
                counts.update((term, part, toxic) for term in terms(fold(text or "")) | {""})
            found, parts, toxic = zip(*counts, strict=True) if counts else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(parts, pa.int64()), pa.array(toxic, pa.int64()),
                                              pa.array(counts.values(), pa.int64())], ["term", "part", "toxic", "texts"])

    def by_part(label: int):
        return F.array(*(F.sum(F.when((F.col("part") == p) & (F.col("toxic") == label), F.col("texts")).otherwise(0)) for p in range(PARTS)))

    counted = rows.select("text", "toxic", "part").mapInArrow(count, "term string, part long, toxic long, texts long")
    return counted.groupBy("term").agg(by_part(1).alias("toxic"), by_part(0).alias("other"))


def _weights(counted: DataFrame, left_out: int | None = None) -> dict[str, float]:
    """The strongest entries by the texts of all parts but one; none without toxic texts."""
    toxic, other = (sum((F.col(c)[p] for p in range(PARTS) if p != left_out), F.lit(0)).alias(c) for c in ("toxic", "other"))
    counted = counted.select("term", toxic, other)
    texts = counted.where("term = ''").first()
    if texts is None or not texts["toxic"]:
        return {}
    # Log odds less their likely error, so that a rare entry needs more than chance.
    odds = F.log(F.col("toxic") / texts["toxic"]) - F.log((F.col("other") + 0.5) / (texts["other"] + 1))
    sure = odds - CAUTION * F.sqrt(1 / F.col("toxic") + 1 / (F.col("other") + 0.5))
    strong = (counted.where("term != '' and toxic >= 2").withColumn("weight", sure).where(F.col("weight") > LEAST_WEIGHT)
              .orderBy(F.desc("weight"), "term").limit(ENTRIES).collect())
    return {r["term"]: r["weight"] for r in strong}


def _harmless(rows: DataFrame, weights: dict[str, float]) -> tuple[str, ...]:
    """Pairs of neighbouring words, one of them an entry, that are surely rarer in toxic texts than in others."""
    def pairs(folded: str) -> set[str]:
        text_words = folded.split()
        listed = [any(entry in weights for entry in _entries(word)) for word in text_words]
        return {f"{text_words[i]} {text_words[i + 1]}" for i in range(len(listed) - 1) if listed[i] or listed[i + 1]}

    toxic, other = (sum((F.col(c)[p] for p in range(PARTS)), F.lit(0)).alias(c) for c in ("toxic", "other"))
    counted = lake.stored(_count_terms(rows, pairs).select("term", toxic, other), "pairs")
    texts = counted.where("term = ''").first()
    odds = F.log((F.col("toxic") + 0.5) / (texts["toxic"] + 1)) - F.log((F.col("other") + 0.5) / (texts["other"] + 1))
    sure = odds + CAUTION * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    found = counted.where("term != ''").withColumn("weight", sure).where("weight < 0").orderBy("weight", "term").limit(ENTRIES)
    return tuple(r["term"] for r in found.collect())


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """A lexicon from rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1; rows with null are left out).

    Without toxic rows the lexicon is empty and every text scores near 0.
    """
    rows = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id", "text").alias("_draw"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    rows = rows.where(F.pmod("_draw", F.lit(SPAN)) < F.lit(share * SPAN))
    # Near copies mostly fall in one part, so no part is measured with weights learned from its own texts.
    origin = F.coalesce("origin", "_draw")
    rows = lake.stored(rows.mapInArrow(_with_origins, "text string, toxic int, _draw long, origin long")
                       .select("text", "toxic", F.pmod(F.xxhash64(origin), F.lit(PARTS)).alias("part")), "labelled")
    counted = lake.stored(_count_terms(rows, _stems), "terms")
    if not rows.where("toxic = 1").limit(1).count():
        return Lexicon({}, (0.0, 0.0, -5.0))
    weights = _weights(counted)
    partial = [Lexicon(_weights(counted, part), (0.0, 0.0, 0.0)) for part in range(PARTS)]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [_automaton(lexicon) for lexicon in partial]
        for batch in batches:
            found = np.array([measure(automata[part.as_py()], text.as_py())
                              for text, part in zip(batch.column("text"), batch.column("part"), strict=True)]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column("toxic")], ["rate", "weight", "toxic"])

    seen = np.array(rows.withColumn("toxic", F.col("toxic").cast("double"))
                    .mapInArrow(measured, "rate double, weight double, toxic double").collect()).reshape(-1, 3)
    return Lexicon(weights, _fit(seen[:, :2], seen[:, 2]), EXCEPTIONS + _harmless(rows, weights))


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """A logistic curve by Newton's method, slightly drawn to a prior that more weight is more toxic."""
    x = np.column_stack([x, np.ones(len(x))])
    curve = prior = np.array([0.5, 0.5, -4.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * (curve - prior))
        curve = curve + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(c) for c in curve)
