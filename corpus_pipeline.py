"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet and read again as
the next stage's ``docs``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.llm import decontaminate, near_dedup, queries, sharding, toxicity
from lakelayers.sources import lake


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the lexicon does not score as toxic."""
    lexicon = queries.toxicity_lexicon(spark, tables_dir)
    return toxicity.score(docs, lexicon, into="_score").where(F.col("_score") < queries.TOXIC_SCORE).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near duplicates: that with the smallest id."""
    return near_dedup.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_contaminated(docs, queries.read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it; one taken twice is there in two rows."""
    return queries.mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their shard and their slot in it."""
    return sharding.assign_shards(docs, queries.SHARDS, queries.stored_bytes(), [F.col("doc_id")])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = queries.read(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = lake.stored(stage(spark, docs, tables_dir), "corpus")
    return STAGES[-1][1](spark, docs, tables_dir)
