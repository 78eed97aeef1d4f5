"""A hidden Markov language model: how probable each whole text is.

Behind the words of a text runs a chain of latent states. A state draws a class and the class draws the word. Every word
that makes up at least ``CLASS_SHARE`` of the training tokens is a class of its own, which no corpus can have more than
``1 / CLASS_SHARE`` of. All others fall into ``RARE_CLASSES`` by hash and have their class's share by their own counts.
So the latent states stay small enough for every task, while the counts, which Spark joins to the texts, grow with the corpus.

Baum-Welch trains the states. A few rounds on a bounded draw of documents place them; then every round reads all
training documents, each task adds up expected counts, and Spark adds those by class. Texts are scored whole, by the
scaled forward recursion, many of them side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.llm import words
from lakelayers.operators.sampling import uniform
from lakelayers.sources import lake

STATES = 16
CLASS_SHARE = 1 / 250_000
RARE_CLASSES = 1024
PLACING_DOCS, PLACING_WORDS, PLACING_ROUNDS = 4_000, 2_048, 15      # documents drawn, and words of each, to place the states
ROUNDS = 2              # rounds over all training documents
PRIOR = 0.1            # words that each state is taken to have drawn at the classes' overall shares, as a part of what states draw on average
SEGMENT = 128           # training reads texts in segments of so many words; scoring does not
SEGMENTS = 4_096        # read side by side
HELD_WORDS = 2_000_000  # a task passes its counts on when it holds so many
END = np.uint64(0x9D8A5E61C3B7F245)      # stands for the end of a text among the hashes of words

COUNTED = "word long, n long"


def _hashed(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of some texts, each closed by ``END``, and where each text begins."""
    for _, data, offsets in words.slices(column):
        found, bounds = words.word_hashes(data, offsets)
        yield np.insert(found, bounds[1:], END), bounds + np.arange(len(bounds))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        word, place = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return word, np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)

    for batch in batches:
        for found, _ in _hashed(batch.column("text")):
            held.append(np.unique(found, return_counts=True))
            if sum(len(w) for w, _ in held) > HELD_WORDS:
                held = [merged()]
                if len(held[0][0]) > HELD_WORDS // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["word", "n"])
                    held = []
    if held:
        word, n = merged()
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


@dataclass(frozen=True)
class Classes:
    """Words that are classes of their own (sorted hashes and counts), then the rare classes with their words' counts, one added to each."""
    frequent: np.ndarray
    counts: np.ndarray
    rare: np.ndarray
    tokens: int
    vocabulary: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return (hashes % np.uint64(RARE_CLASSES)).astype(np.int32)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        known = self.frequent[at] == hashes
        return np.where(known, at, len(self.frequent) + (hashes % np.uint64(RARE_CLASSES)).astype(np.int64)).astype(np.int32)

    def shares(self) -> np.ndarray:
        """Each class's share; a rare one has room for one word that training never saw."""
        mass = np.concatenate([self.counts + 1.0, self.rare + 1.0])
        return mass / mass.sum()


def find_classes(counts: DataFrame) -> Classes:
    total = counts.agg(F.sum("n"), F.count("*")).first()
    tokens, vocabulary = int(total[0] or 0), int(total[1])
    least = tokens * CLASS_SHARE
    own = counts.where(F.col("n") >= least).toArrow().sort_by("word")        # 1 / CLASS_SHARE rows at most
    hashes = own.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    rare = np.zeros(RARE_CLASSES)
    low = F.pmod(F.pmod("word", F.lit(RARE_CLASSES)) + RARE_CLASSES, F.lit(RARE_CLASSES))      # as of the unsigned hash
    for r in counts.where(F.col("n") < least).groupBy(low.alias("c")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        rare[r["c"]] = r["n"]
    return Classes(hashes[order], own.column("n").to_numpy()[order], rare, tokens, vocabulary)


@dataclass(frozen=True)
class Model:
    start: np.ndarray       # of each state, at the first word of a text
    usual: np.ndarray       # at any word
    moves: np.ndarray       # from a state (row) to the next
    emits: np.ndarray       # of each class (row) by a state


def log_likelihoods(model: Model, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 of the probability of each whole sequence of classes, by the scaled forward recursion."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    at, lengths = offsets[:-1][order], -lengths[order]
    total, state = np.zeros(len(order)), None
    for t in range(-int(lengths[0]) if len(order) else 0):
        n = int(np.searchsorted(lengths, -t))       # texts that have a word here
        state = (model.start if state is None else state[:n] @ model.moves) * model.emits[classes[at[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    found = np.empty_like(total)
    found[order] = total
    return found


@dataclass
class Expected:
    """Expected counts of Baum-Welch, with the same shapes as the model's parts."""
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def none(cls, model: Model) -> Expected:
        return cls(np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros_like(model.emits))

    def add(self, model: Model, classes: np.ndarray, offsets: np.ndarray) -> None:
        """Read some texts in segments; a segment inside a text is entered in the states as they usually are."""
        pieces = -(-np.diff(offsets) // SEGMENT)
        first = np.repeat(offsets[:-1], pieces)
        part = np.arange(len(first)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = first + part * SEGMENT
        lengths = np.minimum(np.repeat(offsets[1:], pieces) - at, SEGMENT)
        order = np.argsort(-lengths, kind="stable")
        for i in range(0, len(order), SEGMENTS):
            some = order[i:i + SEGMENTS]
            self._add(model, classes, at[some], lengths[some], part[some] == 0)

    def _add(self, model: Model, classes: np.ndarray, at: np.ndarray, lengths: np.ndarray, begins: np.ndarray) -> None:
        steps = int(lengths[0])
        n = np.searchsorted(-lengths, -np.arange(steps + 1))
        ends = np.cumsum(n)
        seen_classes = np.concatenate([classes[at[:n[t]] + t] for t in range(steps)])
        seen = model.emits[seen_classes]
        states = np.empty_like(seen)
        state = np.where(begins[:, None], model.start, model.usual)
        for t in range(steps):
            rows = slice(ends[t] - n[t], ends[t])
            state = (state[:n[t]] @ model.moves if t else state) * seen[rows]
            scale = state.sum(axis=1, keepdims=True)
            state /= scale
            states[rows] = state
            seen[rows] /= scale
        moves = np.zeros_like(self.moves)
        later = np.ones((n[steps - 1], len(self.start)))
        for t in range(steps - 2, -1, -1):
            ahead = seen[ends[t]:ends[t + 1]] * later
            rows = slice(ends[t] - n[t], ends[t])
            moves += states[rows][:n[t + 1]].T @ ahead
            states[ends[t]:ends[t + 1]] *= later
            later = np.concatenate([ahead @ model.moves.T, np.ones((n[t] - n[t + 1], len(self.start)))])
        states[:n[0]] *= later
        self.moves += moves * model.moves
        self.start += states[:n[0]][begins].sum(axis=0)
        for k in range(len(self.start)):
            self.emits[:, k] += np.bincount(seen_classes, states[:, k], len(self.emits))

    def model(self, shares: np.ndarray) -> Model:
        used = self.emits.sum(axis=0)
        prior = 1 + PRIOR * used.mean()
        emits = (self.emits + prior * shares[:, None]) / (used + prior)
        return Model((self.start + 1) / (self.start + 1).sum(), (used + 1) / (used + 1).sum(),
                     (self.moves + 1) / (self.moves + 1).sum(axis=1, keepdims=True), emits)


def place_states(classes: np.ndarray, offsets: np.ndarray, shares: np.ndarray, states: int = STATES) -> Model:
    """States found on a few texts. Each begins with the words of some of them, unevenly.

    Even first moves let the states become kinds of text, uneven ones let them follow the order of words; the likelier result stays.
    """
    draws = np.random.default_rng(11)
    even = np.full(states, 1 / states)
    emits = np.empty((len(shares), states))
    for k in range(states):
        some = draws.choice(len(offsets) - 1, min(5, len(offsets) - 1), replace=False)
        own = np.bincount(np.concatenate([classes[offsets[i]:offsets[i + 1]] for i in some] or [classes]), minlength=len(shares))
        emits[:, k] = (shares + (own + shares) / (own.sum() + 1)) * draws.uniform(0.2, 1.8, len(shares))
    found = []
    for moves in (0.2 * np.eye(states) + 0.8 / states, 0.9 * draws.dirichlet(even * states / 2, states) + 0.1 / states):
        model = Model(even, even, moves, emits / emits.sum(axis=0))
        for _ in range(PLACING_ROUNDS if len(offsets) > 1 else 0):
            expected = Expected.none(model)
            expected.add(model, classes, offsets)
            model = expected.model(shares)
        found.append((log_likelihoods(model, classes, offsets).sum(), len(found), model))
    return max(found)[2]


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy() if len(column) else np.zeros(1, np.int32)
    return column.values.to_numpy(zero_copy_only=False), offsets.astype(np.int64)


def train_round(texts: DataFrame, model: Model, shares: np.ndarray) -> Model:
    """One round of Baum-Welch over all ``texts`` (``classes``)."""
    states = len(model.start)
    names = [f"s{k}" for k in range(states)]

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Expected.none(model)
        for batch in batches:
            found.add(model, *_lists(batch.column("classes")))
        # Classes have numbers from 0; the moves from state k are row -1 - k, and the first states the row before those.
        used = np.flatnonzero(found.emits.any(axis=1))
        table = np.concatenate([found.start[None], found.moves[::-1], found.emits[used]])
        numbers = np.concatenate([np.arange(-1 - states, 0), used])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), *(pa.array(np.ascontiguousarray(table[:, k])) for k in range(states))], ["row", *names])

    summed = (texts.select("classes").mapInArrow(expected, "row long, " + ", ".join(f"{c} double" for c in names))
              .groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).toArrow())       # a row for each class and state
    table = np.zeros((1 + states + len(shares), states))
    table[summed.column("row").to_numpy() + 1 + states] = np.column_stack([summed.column(c).to_numpy() for c in names])
    return Expected(table[0], table[states:0:-1], table[1 + states:]).model(shares)


def _schema(rows: DataFrame, more: str) -> StructType:
    return StructType([*rows.schema.fields, *StructType.fromDDL(more).fields])


def score_texts(docs: DataFrame, training: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows where ``training`` holds and score every row's whole ``text``.

    ``text`` is replaced by ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``; other columns stay,
    unless they have one of these names. Tokens are words between white space, A-Z as a-z, and one end for each text; a
    null text is an empty one. Both scores are log10 of a probability; ``base_score`` takes each word by itself, at its count in
    training and one more. A word unknown to training is one more word, in its rare class. Repeated rows are scored
    alike. Without training rows all is unknown; without rows there is no result.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in ("text", *new)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("doc"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    counts = lake.stored(rows.where("training").select("text").mapInArrow(_count, COUNTED).groupBy("word").agg(F.sum("n").alias("n")), "words")
    known = find_classes(counts)
    own = len(known.frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The classes of each text's words, and its words that are no class of their own, with their number."""
        for batch in batches:
            row = 0
            for hashes, offsets in _hashed(batch.column("text")):
                n = len(offsets) - 1
                classes = known.of(hashes)
                text = np.repeat(np.arange(n), np.diff(offsets))[classes >= own]
                rare = hashes[classes >= own]
                _, first, times = np.unique(rare ^ words.mix(text.astype(np.uint64)), return_index=True, return_counts=True)
                order = np.argsort(text[first], kind="stable")
                ends = np.searchsorted(text[first][order], np.arange(n + 1)).astype(np.int32)
                some = batch.slice(row, n)
                row += n
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc"), some.column("training"), pa.ListArray.from_arrays(offsets.astype(np.int32), classes),
                     pa.ListArray.from_arrays(ends, rare[first][order].view(np.int64)),
                     pa.ListArray.from_arrays(ends, times[order].astype(np.int32))], ["doc", "training", "classes", "rare", "times"])

    schema = _schema(rows.select("doc", "training"), "classes array<int>, rare array<long>, times array<int>")
    texts = lake.stored(rows.mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id()), "texts")
    model = train(texts.where("training"), known.shares(), states, rounds)

    frequent_logs = np.concatenate([np.log10(known.counts + 1.0), np.zeros(RARE_CLASSES)])
    rare_logs = np.concatenate([np.zeros(own), np.log10(known.rare + 1.0)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, offsets = _lists(batch.column("classes"))
            if batch.num_rows:
                base, within, rare = (np.add.reduceat(x[classes], offsets[:-1]) for x in (frequent_logs, rare_logs, np.arange(own + RARE_CLASSES) >= own))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("doc"), pa.array(np.diff(offsets)), pa.array(rare.astype(np.int64)), pa.array(base),
                     pa.array(log_likelihoods(model, classes, offsets) - within)], ["row", "doc", "n_tokens", "n_rare", "base", "forward"])

    schema = _schema(texts.select("row", "doc"), "n_tokens long, n_rare long, base double, forward double")
    scored = texts.select("row", "doc", "classes").mapInArrow(score, schema)
    rare = (texts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), "w.times")
            .join(counts.where(F.col("n") < known.tokens * CLASS_SHARE), "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"), F.sum("times").alias("found")))
    all_words = float(np.log10(known.tokens + known.vocabulary + 1))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        *[F.col(f"doc.`{c}`").alias(c) for c in kept], "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * all_words).alias("base_score"), (F.col("forward") + logs).alias("score"))


def train(texts: DataFrame, shares: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Place the states on a bounded draw of ``texts`` (``row``, ``classes``), then train them on all of them."""
    share = PLACING_DOCS / max(1, texts.count())
    start = F.floor(uniform(1, "part", "row") * F.greatest(F.size("classes") - PLACING_WORDS + 1, F.lit(1))) + 1
    drawn = (texts.where(uniform(0, "placing", "row") < share).select("row", F.slice("classes", start.cast("int"), PLACING_WORDS).alias("classes"))
             .toArrow().sort_by("row"))
    model = place_states(*_lists(drawn.column("classes")), shares, states)
    for _ in range(rounds):
        model = train_round(texts, model, shares)
    return model
