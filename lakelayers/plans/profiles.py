"""Profiles and duplicate reports over the bronze rows.

All are two-phase aggregates: partial counts are combined map-side, so the
placeholder email (or any other hot value) never gathers its rows in one task.
Ratios against the whole table use a scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.functions.contact import digits_only
from lakelayers.functions.dates import date_format_class, parse_mixed_date
from lakelayers.functions.text import NULL_WORDS, clean_status, is_blank, strip
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources.bronze import DATA_COLUMNS


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_source.bronze_ingest(spark, tables_dir)


def _long(df: DataFrame, value: str = "value") -> DataFrame:
    """One row per (row_id, column_name, value) over the eight data columns."""
    return df.unpivot("row_id", list(DATA_COLUMNS), "column_name", value)


def null_tokens(landed: DataFrame) -> DataFrame:
    """Per column and null spelling (real null, empty, CSV null word): distinct row_ids."""
    long = _long(landed.select("row_id", *DATA_COLUMNS))
    v = F.col("value")
    token = (F.when(v.isNull(), F.lit("<null>"))
             .when(v == "", F.lit(""))
             .when(v.isin(*NULL_WORDS), v))
    return (long.select("row_id", "column_name", token.alias("token"))
            .where(F.col("token").isNotNull())
            .groupBy("column_name", "token")
            .agg(F.count_distinct("row_id").alias("rows")))


def null_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_tokens(bronze_source.landed_rows(spark, tables_dir))


def column_profile(bronze: DataFrame) -> DataFrame:
    """Per data column: nulls, blanks, distinct values, shortest and longest length."""
    v = F.col("value")
    return (_long(bronze.select("row_id", *DATA_COLUMNS))
            .groupBy("column_name").agg(
                F.count_if(v.isNull()).alias("nulls"),
                F.count_if(v.isNotNull() & is_blank(v)).alias("blanks"),
                F.count_distinct(v).alias("distinct"),
                F.min(F.char_length(v)).cast("int").alias("min_length"),
                F.max(F.char_length(v)).cast("int").alias("max_length"),
            ))


def bronze_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_profile(_bronze(spark, tables_dir))


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze signup dates per textual format, with how many parse."""
    return (_bronze(spark, tables_dir)
            .select(date_format_class(F.col("signup_date")).alias("format"),
                    parse_mixed_date(F.col("signup_date")).alias("parsed"))
            .groupBy("format").agg(F.count(F.lit(1)).alias("rows"), F.count("parsed").alias("parsed")))


def phone_format(c) -> F.Column:
    return (F.when(c.isNull(), F.lit("null"))
            .when(c.rlike(r"(?U)^\(\d{3}\) \d{3}-\d{4}\z"), F.lit("formatted"))
            .when(c.rlike(r"(?U)^\d{10}\z"), F.lit("bare"))
            .otherwise(F.lit("other")))


def phone_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze phones per format and digit count."""
    p = F.col("phone")
    return (_bronze(spark, tables_dir)
            .select(phone_format(p).alias("format"), F.char_length(digits_only(p)).cast("int").alias("digits"))
            .groupBy("format", "digits").agg(F.count(F.lit(1)).alias("rows")))


def status_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw status spelling, what it cleans to, and its rows."""
    return (_bronze(spark, tables_dir)
            .groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("cleaned", clean_status(F.col("raw_status")))
            .select("raw_status", "cleaned", "rows"))


def top_values(counts: DataFrame, key: str, count_col: str, n: int) -> DataFrame:
    """The ``n`` keys with the largest counts, ties by key ascending, ranked 1..n.

    Spark plans the ordered limit as a per-partition top-n and a final merge of
    ``n`` rows per partition, so only ``n`` rows per task reach the final step.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_raw_emails(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    bronze = _bronze(spark, tables_dir)
    counts = bronze.groupBy("email").agg(F.count(F.lit(1)).alias("rows"))
    total = bronze.select(F.count(F.lit(1))).scalar()
    return (top_values(counts, "email", "rows", n)
            .select("rank", "email", "rows", (F.col("rows") / total).alias("share")))


def copies(bronze: DataFrame) -> DataFrame:
    """Rows repeating an earlier row's eight data columns (null equal to null).

    Groups are found by aggregating on the eight columns (a struct key, in which
    null fields compare equal); the rows then join their group's summary on the
    same key. A group held by a third of all rows is split by adaptive skew
    handling in the join, never gathered in one task.
    """
    keyed = bronze.select("row_id", F.struct(*DATA_COLUMNS).alias("_k"))
    groups = keyed.groupBy("_k").agg(
        F.min("row_id").alias("first_row_id"),
        F.count_distinct("row_id").alias("group_rows"),
    ).where(F.col("group_rows") > 1)
    return (keyed.join(groups, "_k")
            .where(F.col("row_id") > F.col("first_row_id"))
            .select("row_id", "first_row_id", "group_rows"))


def duplicate_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copies(_bronze(spark, tables_dir))


def duplicate_emails(landed: DataFrame) -> DataFrame:
    """Emails on two or more distinct row_ids, with distinct stripped names and the id range."""
    return (landed.groupBy("email").agg(
                F.count_distinct("row_id").alias("rows"),
                F.count_distinct(strip(F.col("name"))).alias("distinct_names"),
                F.min("row_id").alias("first_row_id"),
                F.max("row_id").alias("last_row_id"))
            .where(F.col("rows") >= 2))


def duplicate_email_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir))
    return duplicate_emails(landed)
