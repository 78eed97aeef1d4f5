"""The operators against brute force, exact round trips and held-out accuracy, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelayers.llm import (
    chat_format, decontaminate, mixing, near_dedup, passages, queries, sharding, token_counts, toxicity, vector_search, warc,
)

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), queries.VOCABULARY)
DOCS = "doc_id long, text string, source string, size int"     # `size` clashes with a name that operators use
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int, count: int, words: int = 60) -> list[str]:
    draw = random.Random(seed)
    stock = ["".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choice(stock) for _ in range(words)) for _ in range(count)]
    for i in range(0, count - 1, 3):        # near copies, chained to each other
        changed = texts[i].split(" ")
        changed[draw.randrange(words)] = "changed"
        texts[i + 1] = " ".join(changed)
    return texts


def odd_rows(texts: list[str]) -> list[tuple]:
    rows = [(i, t, f"s{i % 3}", 1) for i, t in enumerate(texts)]
    return rows + [(900, None, None, None), (901, "", "s0", 1), (902, " \n\t ", "s1", 1), (903, "two words", "s1", 1),
                   (904, "Two  WORDS", "é", 1), (0, texts[0], "s0", 1), (None, texts[1], None, 1),
                   (905, "x" * 90_000 + " " + texts[2], "s2", 1), (906, "same " * 300, "s2", 1), (907, "same " * 300, "s2", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(made_up_texts(1, 60)), DOCS).repartition(3).cache()


def test_token_counts_equal_the_library(spark):
    import sentencepiece
    draw = random.Random(2)
    model = sentencepiece.SentencePieceProcessor(model_file=VOCABULARY)
    texts = [None, "", " ", "  two  spaces ", "a▁b ▁ ▁▁c", "▁", "<s> </s> <unk>", "漢字\n\n\t🙂🙂", "a" * 3000, "x" * 500 + " end"]
    texts += ["".join(draw.choice(" ▁aehinorst\n.,-01é漢") for _ in range(draw.randint(1, 400))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chunk in (50, token_counts.CHUNK_CHARS):
        got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(rows, VOCABULARY, chunk_chars=chunk).collect()}
        assert got == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(rows.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_shards_are_contiguous_and_near_equal(docs, shards):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    got = sharding.assign_shards(docs, shards, size, [F.col("doc_id")]).collect()
    assert len(got) == docs.count()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append((r["slot"], r["doc_id"] if r["doc_id"] is not None else -1, r["size"]))
    for rows in slots.values():
        assert sorted(s for s, _, _ in rows) == list(range(len(rows)))
    ids = [i for shard in sorted(slots) for _, i, _ in sorted(slots[shard])]
    assert ids == sorted(ids) and set(slots) <= set(range(shards))
    total, longest = sum(r["size"] for r in got), max(r["size"] for r in got)
    assert all(abs(sum(s for _, _, s in rows) - total / shards) <= longest for rows in slots.values())
    assert sharding.assign_shards(docs.limit(0), shards, size, [F.col("doc_id")]).count() == 0


def test_nearest_vectors_reach_the_recall(spark):
    draws = np.random.default_rng(4)
    vectors = np.concatenate([draws.normal(size=(1, 16)) + 0.4 * draws.normal(size=(150, 16)) for _ in range(8)]).tolist()
    vectors[7] = vectors[8] = vectors[0]
    rows = [*enumerate(vectors), (5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vector_search.nearest(frame, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for i in range(0, len(vectors), 10):
        near = unit @ unit[i]
        near[i] = -2
        found += len(set(np.lexsort((np.arange(len(near)), -np.round(near, 12)))[:5]) & set(got[i]))
    assert got[0][:2] == [7, 8] and found / (5 * len(range(0, len(vectors), 10))) >= 0.9
    few = spark.createDataFrame(rows[:3], frame.schema)
    assert vector_search.nearest(few, F.col("vec_id") == 0).count() == 2
    assert vector_search.nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_vectors_that_begin_with_copies_keep_the_recall(spark):
    draws = np.random.default_rng(6)
    vectors = np.concatenate([np.tile(draws.normal(size=(1, 16)), (400, 1)), draws.normal(size=(1600, 16))])
    frame = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    got = defaultdict(set)
    for r in vector_search.nearest(frame, (F.col("vec_id") >= 400) & (F.col("vec_id") % 10 == 0)).collect():
        got[r["query_id"]].add(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for i in range(400, 2000, 10):
        near = unit @ unit[i]
        near[i] = -2
        found += int((near[list(got[i])] >= np.sort(near)[-5] - 1e-9).sum())
    assert found / (5 * 160) >= 0.9


def test_toxicity_separates_held_out_texts(spark):
    texts = made_up_texts(5, 400)
    toxic = [i % 4 == 0 for i in range(len(texts))]
    insult = ["vilewort", "νilewort", "vi1ewort"]       # an invented insult, plain and disguised
    rows = [(i, t + f" {insult[i % 3]}s here {insult[0]}" if bad else t, int(bad)) for i, (t, bad) in enumerate(zip(texts, toxic))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(frame.where("doc_id < 300"))
    held = toxicity.score(frame.where("doc_id >= 300"), lexicon).collect()
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in held) >= 0.95 * len(held)
    one = toxicity._automaton(toxicity.Lexicon({"trash": 3.0}, (1.0, 1.0, 0.0)))
    assert toxicity.measure(one, "what tra5h")[1] > 0 == toxicity.measure(one, "the trash can")[1]
    empty = toxicity.learn(frame.limit(0))
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score(spark.createDataFrame([(None,), ("",)], "text string"), empty).collect())


def test_disguised_words_are_found_and_exceptions_are_whole_words():
    automaton = toxicity._automaton(toxicity.Lexicon({"trash": 3.0, "ass ": 2.0}, (1.0, 1.0, 0.0)))
    for text in ["“trash”", "trásh", "tra\u0301sh", "a t.r.a.s.h", "you t r a s h", "tr\u200bash", "¡TRASH!", "ｔｒａｓｈ", "тrаsh", "7r@5h",
                 "trash candidate", "«ass»", "trashy\u00a0one"]:
        assert toxicity.measure(automaton, text)[1] > 0, text
    for text in ["a trash can", "Trash cans.", "assess", "tr ash", "", None, "\u0301", "a b c"]:
        assert toxicity.measure(automaton, text)[1] == 0, text
    assert toxicity.fold("Ünï groß がく 한국") == " ünï groß がく 한국 "


def test_exceptions_are_learned_from_labels(spark):
    # Made-up labels: "vilewort" is an insult, but not before "garden".
    rows = [(i, f"vilewort {'garden' if i % 3 else 'you'} text {i}", int(i % 3 == 0)) for i in range(300)]
    rows += [(1000 + i, f"kind words {i}", 0) for i in range(600)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert "vilewort garden" in lexicon.exceptions and "vilewort you" not in lexicon.exceptions
    automaton = toxicity._automaton(lexicon)
    assert toxicity.measure(automaton, "my vilewort garden")[1] == 0 < toxicity.measure(automaton, "vilewort you")[1]


def test_labelled_rows_without_text_are_sampled_like_others(spark, monkeypatch):
    rows = spark.range(4000).selectExpr("id as doc_id", "if(id < 2000, null, concat('vilewort text ', id)) as text", "cast(id % 2 as int) as toxic")
    fitted, fit = [], toxicity._fit
    monkeypatch.setattr(toxicity, "_fit", lambda x, y: fitted.append(len(y)) or fit(x, y))
    monkeypatch.setattr(toxicity, "ENTRIES", 10)
    toxicity.learn(rows, sample_rows=400)
    assert 330 < fitted[0] < 470      # the whole sample


def test_archives_round_trip_with_revisits(spark, tmp_path):
    end = warc.END
    html = ["a" * 1200, "a" * 1200, "a" * 1200, "small", "small", None, "", end, f"{end}x{end}", "é" * 600 + end, "é" * 600 + end]
    html += ["line\r\n", "\r\n", "\r", "\r\n\r", f"{end}\r\n"]     # a line break before the separator
    pages = spark.createDataFrame([(i, "http://x.example/a b\r\nc" if i % 2 else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    revisits = {0: 2, 1: 2, 9: 10}
    assert got == {i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                       "revisit" if i in revisits else "response", revisits.get(i)) for i, h in enumerate(html)}


def test_chat_layouts_become_turns_and_read_back(spark):
    odd = r"<|end|> <\|turn|> \### Assistant: </turn>"      # made up to look like control strings
    records = [('{"messages":[{"content":"%s","role":"user"},{"role":"assistant","content":null}]}', 2),
               ('{"conversations":[{"from":"human","value":"%s"},{"from":"gpt","value":"b"}]}', 2),
               ('{"prompt":"%s","response":"b"}', 2), ('{"output":"b","instruction":"%s"}', 2),
               ('{"unknown":"%s"}', None), ("no json %s", None), (None, None)]
    escaped = odd.replace("\\", "\\\\")
    frame = spark.createDataFrame([(i, r % escaped if r else None) for i, (r, _) in enumerate(records)], "id long, record string")
    out = chat_format.format_turns(chat_format.canonical_turns(frame))
    rows = out.withColumns({"read": chat_format.read_turns(F.col("formatted")), "learned": chat_format.learned_text(F.col("segments"))}).orderBy("id").collect()
    for row, (_, turns) in zip(rows, records, strict=True):
        assert row["read"] == row["turns"] and (row["turns"] is None) == (turns is None)
        if turns:
            assert row["turns"][0]["text"] == odd and row["learned"] == (row["turns"][1]["text"] or "")


def test_a_very_long_turn_is_kept(spark):
    length = 21_000_000
    record = F.concat(F.lit('{"prompt":"'), F.expr(f"repeat('a', {length})"), F.lit('","response":"b"}'))
    rows = chat_format.canonical_turns(spark.range(1).select(record.alias("record")))
    assert tuple(rows.select("layout", F.length(F.col("turns")[0].text)).first()) == ("prompt", length)


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    sets, component = [], list(range(len(rows)))
    for _, text in rows:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    least = {}
    for (doc, _), c in zip(rows, component):
        if doc is not None:
            least[c] = min(least.get(c, doc), doc)
    want = Counter((doc, len(s), least.get(c)) for (doc, _), s, c in zip(rows, sets, component))
    found = near_dedup.near_duplicates(docs)
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()) == want
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(least.values())


def test_large_groups_are_searched_in_blocks(docs, monkeypatch):
    want = sorted(map(str, near_dedup.near_duplicates(docs).collect()))
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 60)
    assert sorted(map(str, near_dedup.near_duplicates(docs).collect())) == want


def test_contamination_equals_brute_force(spark, docs):
    texts = [r["text"] for r in docs.where("doc_id < 9").orderBy("doc_id").collect()]
    items = [(1, " ".join(texts[0].split()[5:25]).upper()), (2, "two, words"), (3, None), (4, "..."), (None, texts[3]), (1, "same")]
    found = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    windows = defaultdict(set)
    for item, text in items:
        w = word.findall((text or "").translate(lower))
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    want = Counter()
    for r in docs.collect():
        w, hit, of = word.findall((r["text"] or "").translate(lower)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    of |= windows[tuple(w[i:i + n])]
        want[r["doc_id"], len(w), len(hit), tuple(sorted(str(i) for i in of if i is not None))] += 1
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found.collect()) == want


def test_shared_passages_are_found_and_clean_texts_left_alone(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(200)) for i in range(6)]
    passage = [f"shared{j}" for j in range(70)]
    changed = [w if j % 23 else "other" for j, w in enumerate(passage)]
    rows = [(0, f"{texts[0]} {' '.join(passage)} {texts[1]}"), (1, f"{texts[2]} {' '.join(changed)}"), (2, texts[3]),
            (3, f"{' '.join(passage[:30])} {texts[4]}"), (4, texts[5]), (5, texts[5]), (6, None), (7, "")]
    got = {(r["doc_id"], r["first_doc_id"]): r for r in passages.shared_passages(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert set(got) == {(1, 0), (5, 4)}
    assert abs(got[1, 0]["n_words"] - 70) <= 3 and got[5, 4]["n_words"] == 200 and got[5, 4]["agreement"] == 1


def test_passages_with_other_text_between_them_are_found(spark):
    def text(name: str, count: int) -> str:
        return " ".join(f"{name}{j}" for j in range(count))
    one, two = text("one", 60), text("two", 60)
    rows = [(0, f"{one} {two}"), (1, f"{one} {text('new', 60)} {two}"),
            (2, f"{text('a', 200)} {text('old', 300)} {text('b', 200)}"), (3, f"{text('a', 200)} {text('other', 300)} {text('b', 200)}")]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"], r["first_doc_id"], r["start_word"], r["n_words"], r["first_start_word"]) for r in got) == [
        (1, 0, 0, 60, 0), (1, 0, 120, 60, 60), (3, 2, 0, 200, 0), (3, 2, 500, 200, 500)]


def test_a_passage_whose_halves_are_first_elsewhere_is_found(spark):
    passage = [f"shared{j}" for j in range(60)]
    texts = [passage[:30], passage[30:], passage, passage]
    rows = [(i, " ".join([*(f"a{i}x{j}" for j in range(80)), *t, *(f"b{i}x{j}" for j in range(80))])) for i, t in enumerate(texts)]
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert [tuple(r) for r in got] == [(3, 80, 60, 2, 80, 1.0)]


def test_copies_of_a_text_are_compared_once(spark, monkeypatch):
    passage, rest = ([f"{name}{j}" for j in range(60)] for name in ("shared", "rest"))
    rows = [(0, " ".join(passage)), *((i, " ".join(passage + rest)) for i in range(1, 41))]
    stored, kept = passages.lake.stored, {}
    monkeypatch.setattr(passages.lake, "stored", lambda df, kind: kept.setdefault(kind, stored(df, kind)))
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    want = [(i, 0, 60, 0) for i in range(1, 41)] + [(i, 0, 120, 1) for i in range(2, 41)]
    assert sorted((r["doc_id"], r["start_word"], r["n_words"], r["first_doc_id"]) for r in got) == sorted(want)
    assert kept["cuts"].count() == 2


def test_mix_reaches_its_targets(spark):
    rows = [(i, f"{'w ' * (i % 40 + 1)}", None if i % 5 == 4 else f"s{i % 5}") for i in range(3000)] + [(9000, None, "s0"), (9001, "", "none")]
    sized = queries.with_word_counts(spark.createDataFrame(rows, "doc_id long, text string, source string")
                                     .withColumn("draw", mixing.document_draw(1)))
    plan = mixing.plan_copies(sized, F.when(F.col("place") == 1, 50.0).otherwise(1.0), 3)
    taken = (mixing.with_copies(sized, plan).groupBy("source", "target", "source_size")
             .agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("copies")).collect())
    assert abs(sum(r["target"] for r in taken) - sum(r["source_size"] for r in taken)) < 1
    assert all(abs(r["taken"] - r["target"]) <= 40 and r["copies"] <= 3 for r in taken)
    assert any(abs(r["target"] - 3 * r["source_size"]) < 1e-6 for r in taken if r["source_size"])


def test_few_large_documents_come_within_half_a_document_of_the_target(spark):
    draw = random.Random(8)
    texts = [(f"s{s:02}", draw.randint(60, 140)) for s in range(28) for _ in range(s + 3)]
    frame = spark.createDataFrame([(i, "w " * n, s, "x", "y") for i, (s, n) in enumerate(texts)],
                                  "doc_id long, text string, source string, target string, whole string")     # names that the plan uses too
    sized = queries.with_word_counts(frame.withColumn("draw", mixing.document_draw(3)))
    plan = mixing.plan_copies(sized, queries.rotating_weight(), 3)
    for r in (mixing.with_copies(sized, plan).groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()):
        assert abs(r["taken"] - r["target"]) <= 70, r


def test_samples_of_huge_tables_are_not_empty(spark):
    labelled = spark.range(3000).selectExpr("id as doc_id", "if(id % 2 = 0, 'vilewort here', 'kind words') as text", "cast(id % 2 = 0 as int) as toxic")
    lexicon = toxicity.learn(labelled, sample_rows=300)
    assert lexicon.weights
    share = 1e-7        # of a table of 200 billion rows; a test cannot hold one, so the rule is tried on ids
    assert 0 < spark.range(100_000_000).where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(toxicity.SPAN)) < F.lit(share * toxicity.SPAN)).count() < 40
