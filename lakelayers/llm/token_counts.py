"""Token counts from a byte-pair vocabulary compiled to a finite-state transducer.

A byte-pair tokenizer's output for a prefix of a text ends in one token, and a token ``t``
may follow a token ``p`` exactly if tokenizing ``p + t`` alone gives ``[p, t]``. So a text can
be read once from left to right. The automaton's nondeterministic states are tokens that have
begun but not ended; ``Transducer`` determinises them on demand. Its transitions carry the
number of tokens that reading one character adds (which may be negative when pieces merge).

No piece has a space after another character, or mixes letters with signs and digits, so the
transducer is back in its start state where a word or a run of signs begins. A chunk of text is therefore summarised by a small state map: the text up to its first
such point, which still needs the state the chunk is entered in, the tokens between its first and
last points, and the text after the last. Maps of neighbouring chunks compose
associatively: Spark composes ``FAN_IN`` neighbours at a time, in rounds, so no task walks through the chunks of a whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 16
SPACE = "▁"             # how the vocabulary writes a space
FAN_IN, ROUNDS = 32, 3      # 32^3 chunks are more than the longest string that Spark holds
KEPT = 500_000              # words, and transitions, remembered per process

_LETTER, _OTHER = r"[^\W\d_²³¹¼½¾]", r"(?:[^\w ]|[\d_²³¹¼½¾])"
# Spaces and then letters, or spaces and then other characters; no piece spans two of these.
_WORD = re.compile(f" *{_LETTER}+| *{_OTHER}+| +")
_BORDER = re.compile(f"{_LETTER}(?:{_OTHER}| )|{_OTHER}(?:{_LETTER}| )")
_TEXT_AND_COUNT = "part int, head string, tokens long, tail string"


class Transducer:
    """Counts the tokens of words; compiled from a SentencePiece byte-pair model file."""

    def __init__(self, model_file: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i).replace(SPACE, " "): model.get_score(i) for i in plain}
        self.prefixes = {piece[:n] for piece in self.scores for n in range(1, len(piece))}
        if any(_BORDER.search(piece) for piece in self.scores):
            raise ValueError("the vocabulary has pieces that span words")
        if any(self.merged(piece)[0] != [piece] for piece in self.scores):
            raise ValueError("the vocabulary has pieces that its merges cannot build")
        self._reset()

    def _reset(self) -> None:
        start = (("", "", 0),)
        self.states, self.numbers, self.steps = [start], {start: 0}, {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, bool], list[tuple[str, float]]] = {}

    def merged(self, text: str) -> tuple[list[str], list[tuple[float, int]]]:
        """Tokens of a short text by the merge rule itself (best score first, then leftmost), and the merges made."""
        parts, made = list(text), []
        while len(parts) > 1:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                break
            cost, i = min(found)
            made.append((cost, i))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts, made

    def _edge(self, token: str, left: bool) -> list[tuple[str, float]]:
        """The parts that stand at one edge of a token while it is built, each with the cost of the merge that ends it."""
        key = token, left
        if key not in self.edges:
            parts, found = list(token), []
            for cost, i in self.merged(token)[1]:
                if i == (0 if left else len(parts) - 2):
                    found.append((parts[0 if left else -1], cost))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.edges[key] = [*found, (token, inf)]
        return self.edges[key]

    def _may_follow(self, last: str, token: str) -> bool:
        """Whether no merge across their border comes before the merges that build the two tokens."""
        if not last:
            return True
        known = self.follows.get((last, token))
        if known is None:
            a, b = iter(self._edge(last, False)), iter(self._edge(token, True))
            (x, x_ends), (y, y_ends) = next(a), next(b)
            known = True
            while known:
                across = -self.scores.get(x + y, -inf)
                if across < x_ends and across <= y_ends:
                    known = False
                elif x_ends == y_ends == inf:
                    break
                elif x_ends <= y_ends:
                    x, x_ends = next(a)
                else:
                    y, y_ends = next(b)
            self.follows[last, token] = known
        return known

    def _step(self, state: int, char: str) -> tuple[int, int]:
        """Compile one transition: the next state and the tokens it adds."""
        still_open, added, last = [], 0, ""
        for begun, before, count in self.states[state]:
            begun += char
            if begun in self.prefixes:
                still_open.append((begun, before, count))
            if not last and (begun in self.scores or len(begun) == 1) and self._may_follow(before, begun):
                last = begun
                added = count + (1 if begun in self.scores else len(begun.encode()))
        target = (("", last, 0), *((b, p, n - added) for b, p, n in still_open))
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
        self.steps[state, char] = number, added
        return number, added

    def count(self, word: str) -> int:
        if len(self.steps) > KEPT:
            self._reset()
        state = total = 0
        for char in word:
            state, added = self.steps.get((state, char)) or self._step(state, char)
            total += added
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to the state it is entered in. ``tail`` is None if no word begins inside it."""
    head: str
    tokens: int
    tail: str | None


class Counter:
    def __init__(self, model_file: str):
        self.transducer = Transducer(model_file)
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > KEPT:
                self.known.clear()
            found = self.transducer.count(word)
            if len(word) < 64:
                self.known[word] = found
        return found

    def chunk(self, text: str) -> ChunkMap:
        words = _WORD.findall(text)
        if len(words) < 2:
            return ChunkMap(text, 0, None)
        known = self.known
        inner = sum([known[w] if w in known else self.word(w) for w in words[1:-1]])
        return ChunkMap(words[0], inner, words[-1])

    def join(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        if left.tail is None and right.tail is None:
            both = self.chunk(left.head + right.head)
            return both
        if left.tail is None:
            first = self.chunk(left.head + right.head)
            if first.tail is None:
                return ChunkMap(first.head, right.tokens, right.tail)
            return ChunkMap(first.head, first.tokens + self.word(first.tail) + right.tokens, right.tail)
        last = self.chunk(left.tail + right.head)
        if right.tail is None:
            if last.tail is None:
                return ChunkMap(left.head, left.tokens, last.head)
            return ChunkMap(left.head, left.tokens + self.word(last.head) + last.tokens, last.tail)
        middle = self.word(last.head) + last.tokens + (self.word(last.tail) if last.tail is not None else 0)
        return ChunkMap(left.head, left.tokens + middle + right.tokens, right.tail)

    def total(self, whole: ChunkMap) -> int:
        """Tokens of a text given its map; a text that is not empty is entered after one space."""
        if not whole.head and whole.tail is None:
            return 0
        first = self.chunk(" " + whole.head)
        count = self.word(first.head) + first.tokens + (self.word(first.tail) if first.tail is not None else 0)
        return count + whole.tokens + (self.word(whole.tail) if whole.tail is not None else 0)


@lru_cache(maxsize=2)
def counter(model_file: str) -> Counter:
    """One compiled transducer per process and vocabulary."""
    return Counter(model_file)


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", into: str = "n_tokens",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Add the number of tokens of each whole text, without begin or end tokens.

    A null or empty text has none. Every row stays, repeated ones too, with all its columns
    (``into`` replaces one of that name). Texts over ``chunk_chars`` characters are cut into
    chunks that are dealt out over the cluster and composed again by text.

    ``model_file`` must be readable at that path on every executor.
    """
    key = F.xxhash64(F.col(text)).alias("_key")
    long = F.length(text) > chunk_chars

    def direct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(model_file)
        for batch in batches:
            found = [counts.total(counts.chunk(_spaced(t))) if t else 0 for t in _texts(batch.column("_text"))]
            kept = [c for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.int64())], [*kept, into])

    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(model_file)
        for batch in batches:
            found = [counts.chunk(_spaced(t)) for t in _texts(batch.column("chunk"))]
            yield _map_rows(batch, found)

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(model_file)
        for batch in batches:
            found = [reduce(counts.join, (ChunkMap(m["head"], m["tokens"], m["tail"]) for m in row)) for row in batch.column("maps").to_pylist()]
            yield _map_rows(batch, found)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(model_file)
        for batch in batches:
            totals = [counts.total(ChunkMap(m["head"], m["tokens"], m["tail"])) for m in batch.select(["head", "tokens", "tail"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(totals, pa.int64())], ["_key", into])

    kept = [c for c in docs.columns if c != into]
    short_texts = docs.where(~F.coalesce(long, F.lit(False))).select(*kept, F.col(text).alias("_text"))
    schema = docs.select(*kept).schema.add(into, "long")
    short_counts = short_texts.mapInArrow(direct, schema)
    long_texts = docs.where(long)
    pieces = (long_texts.select(key, F.col(text).alias("_text")).dropDuplicates(["_key"])
              .select("_key", F.posexplode(F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0)))
                      .alias("part", "chunk"))
              .repartition("_key", "part"))
    schema = f"_key long, {_TEXT_AND_COUNT}"
    composed = pieces.mapInArrow(maps, schema)
    for _ in range(ROUNDS):
        composed = (composed.groupBy("_key", F.floor(F.col("part") / FAN_IN).cast("int").alias("_next"))
                    .agg(F.array_sort(F.collect_list(F.struct("part", "head", "tokens", "tail"))).alias("maps"))
                    .withColumnRenamed("_next", "part").mapInArrow(compose, schema))
    composed = composed.mapInArrow(close, f"_key long, {into} long")
    long_counts = long_texts.select(*kept, key).join(composed, "_key").select(*kept, into)
    return short_counts.unionByName(long_counts)


def _map_rows(batch: pa.RecordBatch, found: list[ChunkMap]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column("_key"), batch.column("part"), pa.array([m.head for m in found], pa.string()),
         pa.array([m.tokens for m in found], pa.int64()), pa.array([m.tail for m in found], pa.string())],
        ["_key", "part", "head", "tokens", "tail"])


def _spaced(text: str) -> str:
    """The sign that stands for a space in the vocabulary is read as one in a text too."""
    return text.replace(SPACE, " ")


def _texts(column: pa.Array) -> Iterator[str | None]:
    for start in range(0, len(column), 256):
        yield from column.slice(start, 256).to_pylist()
