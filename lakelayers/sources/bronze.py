"""Bronze: user rows as they landed, read as text.

The landed table carries landing columns (``row_id`` arrival order, ``file_id``,
``ingested_at``, ``exported_at``) beside the eight raw data columns. Replays
deliver a row twice under the same ``row_id``; they are identical, so any
operator that already shuffles on another key can drop them there instead of
paying a separate shuffle on ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.text import NULL_WORDS, null_if_token
from lakelayers.operators.checks import require_columns

DATA_COLUMNS = ("name", "email", "phone", "age", "salary", "address", "signup_date", "status")
LANDING_COLUMNS = ("row_id", "file_id", "ingested_at", "exported_at")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw landed user rows, replays included."""
    return table(spark, tables_dir, "user_records")


def apply_null_words(df: DataFrame, columns=DATA_COLUMNS, tokens=NULL_WORDS) -> DataFrame:
    """Turn empty fields and exact CSV null words into null, as a CSV reader would."""
    require_columns(df, columns, "bronze")
    return df.withColumns({c: null_if_token(F.col(c).cast("string"), tokens) for c in columns})


def with_replays(df: DataFrame) -> DataFrame:
    """Landed rows with null words applied; replays still present (cheap, no shuffle)."""
    return apply_null_words(df)


def ingest(df: DataFrame) -> DataFrame:
    """Bronze rows: one per ``row_id`` (replays removed), null words read as null."""
    cols = [c for c in LANDING_COLUMNS if c in df.columns] + list(DATA_COLUMNS)
    return apply_null_words(df.select(*cols)).dropDuplicates(["row_id"])


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed bronze rows as text, null words as null, one row per row_id."""
    return ingest(landed_rows(spark, tables_dir))


def read_bronze_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bronze CSV files without a ``row_id``: text columns, null words as null, arrival order added.

    All files at any depth under ``path`` are read. They need the same header; another one stops the read, as its
    values would land in the wrong columns.

    Arrival order is file order: file path, then the split's start in the file,
    then the position inside the split. ``monotonically_increasing_id`` numbers
    rows consecutively inside a task, so a row's position in its split is its id
    minus the split's first id. One summary row per split (count and first id)
    gives each split its offset, and ``row_id`` = offset + position is the same
    at any split size or file count. The numbered rows are stored once, so both
    reads see the same numbers, however the cluster changes meanwhile.
    """
    from lakelayers.sources.lake import read_prefix, stored
    from pyspark.sql import Window

    raw = (read_prefix(spark, path, nullValue="", enforceSchema="false")
           .withColumns({"_file": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start"),
                         "_mono": F.monotonically_increasing_id()}))
    raw = stored(raw, "bronze-text")
    splits = (raw.groupBy("_file", "_start")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")))
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (raw.join(offsets.select("_file", "_start", "_first", "_offset"), ["_file", "_start"])
            .withColumn("row_id", (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("bigint"))
            .drop("_file", "_start", "_mono", "_first", "_offset")
            .transform(apply_null_words))
