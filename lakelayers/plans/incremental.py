"""Incremental silver: merge newly landed bronze files so the result equals a full rebuild.

The earliest row of an email claims it, even if that row is later rejected for its
email pattern, age or date. Files may come in any order, so a batch does not decide
who wins: it stores the earliest row per email that it holds, with that row's
``row_id`` and rejection reason, and reading silver keeps the earliest of those over
all batches. The store keeps three folders under one root, each partitioned by batch number:

- ``firsts``: the earliest named row per email in the batch, normalised;
- ``others``: the batch's remaining rows, with the rule that removed them;
- ``merged``: the files of each finished batch (written last).

A batch overwrites only its own partitions, so re-running it after a failure gives
the same result, and a restart reads only files that no finished batch holds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.dates import iso_text
from lakelayers.functions.numbers import clamp, strict_integer
from lakelayers.operators.dedup import keep_first
from lakelayers.plans import silver as silver_plan
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake

REJECT_COLUMNS = ("row_id", "reason", "name", "email", "age", "signup_date")
SCHEMAS = {
    "firsts": ("row_id bigint, name string, email string, phone string, age bigint, address string, status string, "
               "_date date, _name_raw string, _age_raw string, _date_raw string, _salary_raw string, "
               "_reason string, batch bigint"),
    "others": ("row_id bigint, reason string, name string, email string, age string, "
               "signup_date string, batch bigint"),
    "merged": "file_id bigint, base boolean, batch bigint",
}


class SilverStore:
    """Silver kept as the earliest row per email of every merged batch."""

    def __init__(self, spark: SparkSession, root: str, dayfirst: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dayfirst = dayfirst

    def _read(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not lake.exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def merged_files(self) -> DataFrame:
        """``file_id, base, batch`` of the finished batches; ``base`` marks files of the first build."""
        return self._read("merged")

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        (df.withColumn("batch", F.lit(batch).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{self.root}/{name}"))

    def merge(self, batch: int, rows: DataFrame, base: bool = False) -> None:
        """Merge one batch of bronze rows (text, null words null, replays allowed), once."""
        if not self.merged_files().where(F.col("batch") == batch).isEmpty():
            return
        raw = rows.withColumn("_name_raw", F.col("name"))
        # Salaries stay text here: one that is no number only matters on an admitted row.
        firsts = silver_plan.first_rows(raw, self.dayfirst).select(
            *[c for c in self._read("firsts").columns if c != "batch"]).persist()
        try:
            self._write(firsts, "firsts", batch)
            later = (silver_plan.named_rows(raw).join(firsts.select("email", "row_id"), ["email", "row_id"], "left_anti")
                     .select("row_id", F.lit("duplicate_email").alias("reason"),
                             F.col("_name_raw").alias("name"), "email", "age", "signup_date"))
            nameless = (rows.where(F.col("name").isNull())
                        .select("row_id", F.lit("null_name").alias("reason"), "name", "email", "age", "signup_date"))
            self._write(nameless.unionByName(later).dropDuplicates(["row_id"]), "others", batch)
        finally:
            firsts.unpersist()
        files = rows.select("file_id").distinct().withColumn("base", F.lit(base))
        marker = self.spark.createDataFrame([(None, base)], "file_id bigint, base boolean")
        self._write(files.unionByName(marker), "merged", batch)

    def _winners(self) -> DataFrame:
        return keep_first(self._read("firsts"), "email", [F.col("row_id")])

    def silver(self) -> DataFrame:
        salary = clamp(strict_integer(F.col("_salary_raw")), silver_plan.SALARY_MIN, silver_plan.SALARY_MAX)
        return (self._winners().where(F.col("_reason").isNull())
                .withColumns({"salary": salary, "signup_date": iso_text(F.col("_date"))})
                .select(*silver_plan.SILVER_COLUMNS))

    def rejects(self) -> DataFrame:
        """Every merged row that is not the source of a silver row, with the first rule that removed it."""
        winners = self._winners()
        raw = [F.col("_name_raw").alias("name"), "email", F.col("_age_raw").alias("age"),
               F.col("_date_raw").alias("signup_date")]
        failed = winners.where(F.col("_reason").isNotNull()).select("row_id", F.col("_reason").alias("reason"), *raw)
        overtaken = (self._read("firsts").join(winners.select("email", "row_id"), ["email", "row_id"], "left_anti")
                     .select("row_id", F.lit("duplicate_email").alias("reason"), *raw))
        others = self._read("others").drop("batch").unionByName(overtaken).dropDuplicates(["row_id"])
        return others.unionByName(failed).select(*REJECT_COLUMNS)


CUTOFF = "2025-10-01 00:00:00"


def merge_by_file(spark: SparkSession, landed: DataFrame, root: str, cutoff: str = CUTOFF,
                  files_per_batch: int | None = None) -> DataFrame:
    """Build silver from rows landed before ``cutoff``, then merge the files landed since, all in one batch.

    Only files that no finished batch holds are read. Which files share a batch, and in
    which order they come, does not change the result; ``files_per_batch`` cuts very large arrears into smaller steps.
    """
    store = SilverStore(spark, root)
    is_base = F.coalesce(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    bronze = bronze_source.with_replays(landed)
    store.merge(0, bronze.where(is_base), base=True)
    done = store.merged_files()
    number = done.agg(F.max("batch")).first()[0]
    for base in (True, False):
        held = done.where(F.col("file_id").isNotNull() & (F.col("base") == base)).select("file_id")
        new = bronze.where(is_base == base).join(held, "file_id", "left_anti")
        files = new.agg(F.count_distinct("file_id")).first()[0]
        batches = -(-files // (files_per_batch or files)) if files else 0
        for part in range(batches):
            number += 1
            store.merge(number, new.where(F.pmod(F.xxhash64("file_id"), F.lit(batches)) == part), base=base)
    return store.silver()


def store_name(tables_dir: str) -> str:
    """The store folder for one input: a rerun on the same input resumes it, another input gets its own."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"incremental-{key}"


def silver_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = lake.table_path(lake.lake_root(spark), "silver", store_name(tables_dir))
    return merge_by_file(spark, bronze_source.landed_rows(spark, tables_dir), root)
