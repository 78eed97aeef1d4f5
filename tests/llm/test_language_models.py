"""The source audit and the hidden Markov model against brute force, on invented words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakelayers.llm import divergence, markov_text

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def audited(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    """The audit by its definition, term by term."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = term.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in {g[0] for g in uses}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count: Counter) -> dict[str, int]:
            size = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (size + 5 * len(kept)) for t in kept}
        p = {source: shares(count) for (of, source), count in uses.items() if of == lang}
        whole = shares(sum((uses[lang, source] for source in p), Counter()))
        for source in p:
            pairs = [(-sum(abs(p[source][t] - p[other][t]) for t in kept), other.encode(), other) for other in p if other != source]
            terms = [(whole[t] - p[source][t], t.encode(), t) for t in kept if uses[lang, source][t] and p[source][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block_terms", [3, divergence.BLOCK_TERMS])
def test_audit_equals_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    draw = random.Random(7)
    rows = [(" ".join(f"{draw.choice('abcdefgé')}{draw.choice('xyz漢')}" for _ in range(draw.randint(0, 30))), draw.choice(["de", "en"]), f"s{draw.randint(0, 4)}")
            for _ in range(300)]
    rows += [(None, "de", "empty"), (None, None, None), ("ax ax", "fr", "only"), ("AX, ax5bx", "en", None), ("", "fr", "other")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(3)
    got = divergence.audit_sources(docs, min_docs=20, top=5).collect()
    want = audited(rows, 20, 5)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def small_model(classes: int, states: int) -> markov_text.Model:
    draws = np.random.default_rng(2)

    def parts(*shape: int) -> np.ndarray:
        x = draws.random(shape)
        return x / x.sum(axis=-1, keepdims=True)
    return markov_text.Model(parts(states), parts(states), parts(states, states), parts(states, classes).T)


def test_likelihoods_and_expected_counts_equal_sums_over_all_paths():
    model = small_model(4, 3)
    texts = [[0, 1, 2, 3, 1], [2], [1, 1, 0], [3, 0, 2]]
    classes, offsets = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    logs = markov_text.log_likelihoods(model, classes, offsets)
    found = markov_text.Expected.none(model)
    found.add(model, classes, offsets)
    want = markov_text.Expected.none(model)
    for text, log in zip(texts, logs, strict=True):
        paths = {}
        for path in product(range(3), repeat=len(text)):
            p = model.start[path[0]] * np.prod([model.moves[a, b] for a, b in zip(path, path[1:])])
            paths[path] = p * np.prod([model.emits[c, s] for c, s in zip(text, path, strict=True)])
        total = sum(paths.values())
        assert math.isclose(log, math.log10(total))
        for path, p in paths.items():
            want.start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                want.moves[a, b] += p / total
            for c, s in zip(text, path, strict=True):
                want.emits[c, s] += p / total
    for part in ("start", "moves", "emits"):
        assert np.allclose(getattr(found, part), getattr(want, part))


def test_long_texts_are_trained_on_whole():
    model = small_model(5, 2)
    classes = np.random.default_rng(3).integers(0, 5, 1000)
    found = markov_text.Expected.none(model)
    found.add(model, classes, np.array([0, 700, 1000]))
    assert np.allclose(found.emits.sum(axis=1), np.bincount(classes)) and math.isclose(found.start.sum(), 2)


def test_scores_use_word_order_and_the_base_is_exact(spark, monkeypatch):
    draw = random.Random(4)
    odd, even = ([f"{kind}{i}" for i in range(40)] for kind in ("odd", "even"))
    texts = [" ".join(draw.choice(even if j % 2 else odd) for j in range(draw.randint(1, 80))) for i in range(700)]
    texts += [None, "", " \n ", "ODD1 odd1", "漢字 " * 2000, "unseen words here", texts[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "odd1", None), (0, texts[0], "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    monkeypatch.setattr(markov_text, "CLASS_SHARE", 0.01)        # so that some words are rare
    training = F.col("doc_id") % 5 != 1
    got = markov_text.score_texts(frame, training, states=4, rounds=2).collect()
    assert len(got) == len(rows)

    def tokens(text: str | None) -> list[str]:
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), "\n"]
    counts = Counter(w for i, t, _ in rows if i is not None and i % 5 != 1 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    base = {i: sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)) for i, t, _ in rows}
    for r in got:
        words = tokens("odd1" if r["doc_id"] is None else texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(r["base_score"], base[r["doc_id"]], rel_tol=1e-9) and r["score"] < 0
    held = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 700 and r["doc_id"] % 5 == 1 and r["n_tokens"] > 20]
    # The kinds of words alternate, so a model of word order needs almost one bit less for a word.
    assert np.mean([(r["score"] - r["base_score"]) / r["n_tokens"] for r in held]) > 0.2


def test_scores_without_training_texts_and_without_rows(spark):
    frame = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = markov_text.score_texts(frame, F.lit(False)).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert markov_text.score_texts(frame.limit(0), F.lit(True)).count() == 0


def test_blocks_name_a_pair_of_sources_alike():
    def block(sources: list[str]) -> pa.Table:
        return pa.table({"lang": ["en"] * 2, "source": sources, "lengths": [[2], [2]], "shares": [[5], [9]]})
    found = [divergence._distances(block(order)).to_pylist() for order in (["a", "b"], ["b", "a"])]
    assert found[0] == found[1] and found[0][0]["value"] == 8
