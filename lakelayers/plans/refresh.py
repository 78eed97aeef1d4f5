"""Layer refreshes: silver to gold, and bronze to silver to gold.

Every stage writes new versions of its tables under ``<root>/<layer>/<table>``, and they become visible together when the
refresh ends (see ``lakelayers.sources.snapshots``). A failed stage raises: later layers stay unwritten, readers keep the
tables of the last good refresh, and a rerun needs no cleanup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelayers.plans import gold, silver
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake, snapshots

SILVER_TABLE = "silver_users"


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the six gold tables from the silver published under ``root``."""
    return gold.refresh(spark, snapshots.read(spark, root, "silver", SILVER_TABLE), root)


def silver_from_csv(spark: SparkSession, prefix: str, root: str) -> DataFrame:
    """Clean all CSV files under ``prefix`` into the silver table under ``root``, replacing it, and return it.

    Files arrive in the order of their paths, so dated folders or names decide which row of an email is the first.
    """
    return snapshots.replace(silver.clean(bronze_source.read_bronze_csv(spark, prefix)), root, "silver", SILVER_TABLE)


def refresh_lake(spark: SparkSession, landed: DataFrame, root: str) -> DataFrame:
    """Bronze landed rows to silver to gold under ``root``, published together.

    Returns one row per written table: ``layer``, ``table_name``, ``row_count``.
    """
    stored = snapshots.write(silver.clean(bronze_source.with_replays(landed)), root, "silver", SILVER_TABLE)
    written = {snapshots.name("silver", SILVER_TABLE): stored, **gold.write_tables(snapshots.read_version(spark, root, stored), root)}
    snapshots.publish(spark, root, written)
    return spark.createDataFrame([(*name.split("/"), v.rows) for name, v in written.items()],
                                 "layer string, table_name string, row_count bigint")


# Queries over a folder of tables ------------------------------------------------

def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver from the landed rows, then build and publish gold from it."""
    root = lake.lake_root(spark)
    stored = snapshots.replace(silver.silver_from_tables(spark, tables_dir), root, "silver", SILVER_TABLE)
    return gold.refresh(spark, stored, root)


def lake_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end refresh of a fresh lake root from the landed rows."""
    return refresh_lake(spark, bronze_source.landed_rows(spark, tables_dir), lake.lake_root(spark))


def quality_gates(bronze: DataFrame) -> DataFrame:
    """The pipeline's gates as a report (gate, violations, passed) instead of stopping.

    Silver is cleaned once and stored, so the gold checks do not each repeat the cleaning shuffle.
    Every count is a one-row aggregate and the report is their union: one
    Spark job, no driver-side loop over data.
    """
    from pyspark.sql import functions as F
    from lakelayers.operators.checks import missing_columns

    spark = bronze.sparkSession

    def gate(name: str, violations) -> DataFrame:
        return violations.select(F.lit(name).alias("gate"), F.col("v").cast("bigint").alias("violations"))

    def constant(name: str, n: int) -> DataFrame:
        return spark.range(1).select(F.lit(name).alias("gate"), F.lit(n).cast("bigint").alias("violations"))

    parts = [constant("bronze_missing_columns", len(missing_columns(bronze, silver.SILVER_COLUMNS)))]
    if missing_columns(bronze, silver.SILVER_COLUMNS):
        parts += [constant("null_email_after_name_filter", 0), constant("silver_empty", 1),
                  constant("silver_missing_columns", len(gold.GOLD_REQUIRED)),
                  constant("gold_empty_tables", len(gold.GOLD_TABLES))]
    else:
        parts.append(gate("null_email_after_name_filter", bronze.agg(
            F.count_distinct(F.when(F.col("name").isNotNull() & F.col("email").isNull(),
                                    F.col("row_id"))).alias("v"))))
        cleaned = lake.stored(silver.clean(bronze, on_null_email="drop"), "gates-silver")
        parts.append(gate("silver_empty", cleaned.agg((F.count(F.lit(1)) == 0).cast("int").alias("v"))))
        parts.append(constant("silver_missing_columns", len(missing_columns(cleaned, gold.GOLD_REQUIRED))))
        tables = gold.build(cleaned)
        empties = [tables[n].agg((F.count(F.lit(1)) == 0).cast("int").alias("v")) for n in gold.GOLD_TABLES]
        total = empties[0]
        for e in empties[1:]:
            total = total.unionByName(e)
        parts.append(gate("gold_empty_tables", total.agg(F.sum("v").alias("v"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def publish_by_year(spark: SparkSession, stored: DataFrame, root: str) -> DataFrame:
    """Publish silver partitioned by signup year; return rows per year folder."""
    from pyspark.sql import functions as F
    by_year = stored.withColumn("signup_year", F.year(F.to_date("signup_date", "yyyy-MM-dd")))
    written = snapshots.replace(by_year, root, "silver", "silver_users_by_year", partition_by=["signup_year"])
    return (written.groupBy("signup_year")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.col("signup_year").cast("int"), "row_count"))


def silver_quality_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gates as a report. Missing columns are reported before null words are applied, which needs them all."""
    from lakelayers.operators.checks import missing_columns

    landed = bronze_source.landed_rows(spark, tables_dir)
    complete = not missing_columns(landed, silver.SILVER_COLUMNS)
    return quality_gates(bronze_source.with_replays(landed) if complete else landed)


def silver_publish_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_by_year(spark, silver.silver_from_tables(spark, tables_dir), lake.lake_root(spark))
