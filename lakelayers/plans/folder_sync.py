"""Silver kept in step with a folder of CSV files that others add to, replace and remove.

Each load lists the folder, compares the listing with that of the load before, and reads only files that are new or differ
in size or time. Of every file the first row of each email is kept, so a file that goes or changes can hand its emails to the
next file that has them without a look at any other file. Listing, kept rows and silver are published together.

Part files of one folder (``part-...``) count as one file named by that folder, as Spark writes them. All new files of a load
need the same header. A name with a bracket, brace, ``*``, ``?`` or backslash stops the load, since Spark's CSV reader takes it for a pattern.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.operators.dedup import keep_first
from lakelayers.plans import silver
from lakelayers.sources import bronze, lake, snapshots

LISTING = "file string, parts array<struct<path:string,size:bigint,modified:timestamp>>, load bigint"
PLACE = ("_path", "_start", "_line")


def _file() -> F.Column:
    """The name of a row's file; Spark spells it alike for every format."""
    return F.regexp_replace("_metadata.file_path", r"/part-[^/]*\z", "")


def list_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every file at any depth under ``prefix`` with its parts' sizes and times. No content is read."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(prefix)
             .select(_file().alias("file"), "path", F.col("length").alias("size"), F.col("modificationTime").alias("modified")))
    return found.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("path", "size", "modified"))).alias("parts"))


def compare(before: DataFrame, now: DataFrame) -> DataFrame:
    """Each file of two listings with its ``change``: added, removed, changed or kept."""
    both = before.withColumnRenamed("parts", "_old").join(now, "file", "full")
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("parts").isNull(), "removed")
              .when(F.col("_old") != F.col("parts"), "changed").otherwise("kept"))
    return both.withColumn("change", change).drop("_old")


def _first_rows_of_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The first row of each email in each file, as text, with its place."""
    literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]      # never read as a pattern
    rows = (lake.read_prefix(spark, literal, nullValue="", enforceSchema="false")
            .withColumns({"file": _file(), "_path": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start"),
                          "_line": F.monotonically_increasing_id()}))
    return keep_first(silver.named_rows(bronze.apply_null_words(rows)), ["file", "email"], PLACE).select("file", *PLACE, *bronze.DATA_COLUMNS)


def sync(spark: SparkSession, prefix: str, root: str) -> DataFrame:
    """Bring the silver table under ``root`` in step with the files under ``prefix``; returns each file's ``change``.

    Files come in the order of their paths: the first row of an email is in the first file that has it. Silver has one more
    column, ``file``, which names the file of each row. Without a change nothing is written. Only names of changed files
    pass through the driver, which needs them to plan the read.
    """
    tables = snapshots.current(spark, root)
    before = snapshots.read(spark, root, "sync", "listing") if "sync/listing" in tables else spark.createDataFrame([], LISTING)
    compared = lake.stored(compare(before, list_files(spark, prefix)), "listing")
    if "sync/listing" in tables and not compared.where("change != 'kept'").limit(1).count():
        return compared.select("file", "change")
    load = 1 + sum(t.startswith("file_rows/") for t in tables)
    is_new = F.col("change").isin("added", "changed")
    paths = [r["path"] for r in compared.where(is_new).select(F.explode("parts.path").alias("path")).collect()]
    new = {}
    if paths:
        new[f"file_rows/{load}"] = snapshots.write(_first_rows_of_files(spark, paths), root, "file_rows", str(load))
    listing = snapshots.write(compared.where("change != 'removed'").select("file", "parts", F.when(is_new, load).otherwise(F.col("load"))
                                                                           .cast("bigint").alias("load")), root, "sync", "listing")
    cleaned = silver.clean(_current_rows(spark, root, {**tables, **new}, snapshots.read_version(spark, root, listing)))
    new |= {"sync/listing": listing, "silver/silver_users": snapshots.write(cleaned, root, "silver", "silver_users")}
    snapshots.publish(spark, root, new)
    return compared.select("file", "change")


def _current_rows(spark: SparkSession, root: str, tables: dict[str, snapshots.Version], listing: DataFrame) -> DataFrame:
    """The kept rows of all files as they were last read, in arrival order by ``row_id``."""
    rows = None
    for load in [r["load"] for r in listing.select("load").distinct().collect()]:       # loads that still have a file
        part = snapshots.read_version(spark, root, tables[f"file_rows/{load}"]).withColumn("load", F.lit(load).cast("bigint"))
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        rows = spark.createDataFrame([], "file string, _path string, _start bigint, _line bigint, load bigint, "
                                     + ", ".join(f"{c} string" for c in bronze.DATA_COLUMNS))
    return rows.join(listing, ["file", "load"], "left_semi").withColumn("row_id", F.struct(*PLACE)).drop("load", *PLACE)
