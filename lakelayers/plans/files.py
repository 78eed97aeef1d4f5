"""The landing listing: choosing files to load and reconciling what arrived.

``landed_files`` lists the objects of the lake (one row per listing entry; a
path may be listed more than once). It grows with the number of files, not
rows, but is still joined by key, never collected.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.plans import silver as silver_plan
from lakelayers.sources import bronze as bronze_source


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_source.table(spark, tables_dir, "landed_files")


def prefix_scan(listing: DataFrame, prefix: str = "bronze/") -> DataFrame:
    """Objects to load under ``prefix`` at any depth, folder markers skipped, one row per path."""
    p = F.col("path")
    return (listing.where(p.startswith(prefix) & ~p.endswith("/"))
            .groupBy("path").agg(
                F.min("file_id").alias("file_id"),
                F.max("size_bytes").alias("size_bytes"),
                F.min("landed_at").alias("landed_at")))


def landing_prefix_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prefix_scan(_listing(spark, tables_dir))


def manifest(listing: DataFrame, layer: str = "bronze") -> DataFrame:
    """Files directly under ``<layer>/`` (not in sub-folders), one row per path."""
    pattern = "^" + re.escape(layer) + r"/[^/]+\z"
    return (listing.where(F.col("path").rlike(pattern))
            .groupBy("path").agg(F.max("size_bytes").alias("size_bytes")))


def layer_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest(_listing(spark, tables_dir))


def reconcile(listing: DataFrame, landed: DataFrame, silver_sources: DataFrame) -> DataFrame:
    """Per landed bronze file: declared rows, rows that arrived, rows it gave silver."""
    files = listing.where((F.lower("layer") == "bronze") & ~F.col("path").endswith("/"))
    arrived = landed.groupBy("file_id").agg(F.count_distinct("row_id").alias("arrived_rows"))
    kept = silver_sources.groupBy("file_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    return (files.select("file_id", "path", "declared_rows")
            .join(arrived, "file_id", "left")
            .join(kept, "file_id", "left")
            .select("file_id", "path", "declared_rows",
                    F.coalesce("arrived_rows", F.lit(0)).alias("arrived_rows"),
                    F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
                    (F.col("declared_rows") == F.coalesce("arrived_rows", F.lit(0))).alias("matches")))


def file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = bronze_source.landed_rows(spark, tables_dir)
    sources = silver_plan.clean(bronze_source.with_replays(landed), keep_source=True)
    return reconcile(_listing(spark, tables_dir), landed, sources)


def orphans(landed: DataFrame, listing: DataFrame) -> DataFrame:
    """File ids carried by landed rows but absent from the listing."""
    return (landed.groupBy("file_id").agg(
                F.count_distinct("row_id").alias("rows"),
                F.min("ingested_at").alias("first_ingested_at"))
            .join(listing.select("file_id"), "file_id", "left_anti"))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphans(bronze_source.landed_rows(spark, tables_dir), _listing(spark, tables_dir))
