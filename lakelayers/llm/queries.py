"""The operators applied to the tables of a folder, each over every row, with a digest of the result."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm import (
    decontaminate, divergence, markov_text, mixing, near_dedup, passages, sharding, token_counts, toxicity, vector_search, warc, words,
)
from lakelayers.sources import lake

VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARDS = 24
MIX_WEIGHTS = (5.0, 2.0, 1.0)
MIX_EPOCHS = 3
MIX_SEED = 17
TOXIC_SCORE = 0.7


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they are more than one context holds.

    The vocabulary is read from the folder in TOKENIZER_DIR.
    """
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    model = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    counted = token_counts.count_tokens(docs, model)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def stored_bytes(text: str = "text") -> Column:
    """Bytes of a document in a shard: its text in UTF-8 and an 8-byte length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot; shards are contiguous by id and near equal in bytes."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", stored_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.assign_shards(docs.withColumnRenamed("size", "_bytes"), SHARDS, F.col("_bytes"),
                                    [F.col("doc_id"), F.col("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives in which repeated payloads are revisit records, and read the archives back."""
    path = lake.new_run_dir(spark, "archives")
    warc.write_archives(read(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path)


def with_word_counts(docs: DataFrame, into: str = "size", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the number of words of ``text``; a null text has none."""
    kept = [c for c in docs.columns if c not in (into, *drop)]

    def count(batches):
        for batch in batches:
            counts = pa.array(words.count_words(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), counts], [*kept, into])

    return docs.mapInArrow(count, docs.select(kept).schema.add(into, "long"))


def rotating_weight() -> Column:
    """Weights 5, 2 and 1 by turns, in the order of the sources."""
    return F.element_at(F.lit(list(MIX_WEIGHTS)), (F.col("place") % len(MIX_WEIGHTS) + 1).cast("int"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each: sources weigh 5, 2 and 1 by turns, at most three epochs."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    sized = lake.stored(with_word_counts(docs.withColumn("draw", mixing.document_draw(MIX_SEED)), drop=("text",)), "sized")
    plan = mixing.plan_copies(sized, rotating_weight(), MIX_EPOCHS)
    return mixing.with_copies(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each document in as many rows as it is taken, with all its columns."""
    others = [c for c in docs.columns if c != "text"]
    drawn = docs.select(F.struct(*others).alias("_doc"), "text", "source", mixing.document_draw(MIX_SEED).alias("draw"))
    sized = lake.stored(with_word_counts(drawn.select("text", "source", "draw"), drop=("text",)), "sized")
    plan = mixing.plan_copies(sized, rotating_weight(), MIX_EPOCHS)
    copied = mixing.with_copies(with_word_counts(drawn), plan).where("copies > 0")
    return (copied.select("_doc", "text", F.explode(F.sequence(F.lit(1), "copies")))
            .select(*[F.col(c if c == "text" else f"_doc.`{c}`") for c in docs.columns]))


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near duplicates: five-word shingles, a similarity of 0.75 or more."""
    found = near_dedup.near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, and which items those are."""
    found = decontaminate.find_contamination(read(spark, tables_dir, "documents").select("doc_id", "text"),
                                             read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def held_out() -> Column:
    """A third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_lexicon(spark: SparkSession, tables_dir: str) -> toxicity.Lexicon:
    labels = read(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.learn(read(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document, by a lexicon learned from the labels that are not held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", held_out().alias("held_out"))
    scored = toxicity.score(docs, toxicity_lexicon(spark, tables_dir)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors by cosine of every fiftieth vector."""
    is_query = F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False))
    return vector_search.nearest(read(spark, tables_dir, "embeddings"), is_query)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(read(spark, tables_dir, "documents"))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in the words they use, and the words that mark each source."""
    return divergence.audit_sources(read(spark, tables_dir, "documents"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document under a language model trained on six sevenths of them."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", held.alias("held_out"))
    return markov_text.score_texts(docs, ~F.col("held_out"))
