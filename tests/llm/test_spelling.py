"""Spelling groups against brute force, on invented words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lakelayers.llm import spelling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    forms = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word
    return {w: (forms.get(w), root(w), counts[w], len(near[w]), counts[forms[w]] if w in forms else None) for w in counts}


def invented(seed: int) -> list[str | None]:
    draw = random.Random(seed)
    stock = ["".join(draw.choice("abéÿ") for _ in range(draw.randint(4, 8))) for _ in range(250)]
    chain = [w for k, n in enumerate((3, 6, 12, 24, 48, 96)) for w in ["longchain" + "x" * k] * n]      # each the form of the one before
    texts = [" ".join(draw.choice(stock) + draw.choice(["", ",", "Z", "5"]) for _ in range(60)) for _ in range(60)]
    return [*texts, " ".join(chain), None, "", "ÀÉÖ×÷ÿ àéö×÷ÿ " * 3, ("w" * 20_000 + " ") * 3, ("w" * 20_001 + " ") * 7, "漢字漢字漢 " * 4]


@pytest.mark.parametrize("small", [False, True])
def test_groups_equal_brute_force(spark, monkeypatch, small):
    if small:       # many small places, each searched in blocks, fitted on a part of the words
        for name, value in {"PLACE_WORDS": 20, "PLACE_SAMPLE": 2, "SAMPLE_WORDS": 100, "BLOCK_LETTERS": 60, "LEAF_WORDS": 3,
                            "HELD_WORDS": 50, "COMPARED": 500}.items():
            monkeypatch.setattr(spelling, name, value)
    texts = invented(3)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)      # `word` clashes with a column of the result
    got = spelling.group_variants(spelling.word_counts(docs)).collect()
    want = expected(texts)
    assert len(got) == len(want) and {r["word"]: tuple(r)[1:] for r in got} == want


def test_no_words_give_no_groups(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.group_variants(spelling.word_counts(docs)).count() == 0
