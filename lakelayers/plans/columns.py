"""Per-row views of one cleaning rule at a time over the bronze rows.

Each query applies one column rule to every bronze row (one row per
``row_id``), so a rule can be inspected or reused on its own. These are pure
projections after the replay removal: no shuffle beyond that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.contact import email_is_valid, normalize_phone
from lakelayers.functions.dates import iso_text, parse_mixed_date
from lakelayers.functions.numbers import bin_right_closed, clamp, coerce_whole, strict_integer
from lakelayers.functions.text import clean_address, clean_status, strip
from lakelayers.operators.dedup import keep_first
from lakelayers.sources import bronze as bronze_source


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_source.bronze_ingest(spark, tables_dir)


def keep_first_per_email(bronze: DataFrame) -> DataFrame:
    """Per exact email: the earliest row_id, its name and the number of distinct row_ids.

    Both halves are shuffled on ``email`` with map-side trimming (one row per
    email per task), and they join on identical partitioning without a third
    shuffle.
    """
    first = keep_first(bronze.select("email", "row_id", "name"), "email", [F.col("row_id")])
    counts = bronze.groupBy("email").agg(F.count_distinct("row_id").alias("rows"))
    return first.join(counts, "email").select("email", "row_id", "name", "rows")


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir))
    return keep_first_per_email(landed)


def email_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select("row_id", "email", email_is_valid(F.col("email")).alias("valid"))


def phone_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select("row_id", normalize_phone(F.col("phone")).alias("phone"))


def name_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_bronze(spark, tables_dir).where(F.col("name").isNotNull())
            .select("row_id", strip(F.col("name")).alias("name")))


def address_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select("row_id", clean_address(F.col("address")).alias("address"))


def status_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir).select("row_id", clean_status(F.col("status")).alias("status"))


def age_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    age = coerce_whole(F.col("age"))
    return (_bronze(spark, tables_dir).select("row_id", age.alias("age"))
            .withColumn("in_range", F.col("age").between(18, 75)))


def salary_clamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = strict_integer(F.col("salary"))
    return (_bronze(spark, tables_dir).select("row_id", raw.alias("_raw"))
            .select("row_id", clamp(F.col("_raw"), 0, 200_000).alias("salary"),
                    (clamp(F.col("_raw"), 0, 200_000) != F.col("_raw")).alias("clamped")))


def signup_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = parse_mixed_date(F.col("signup_date"))
    return (_bronze(spark, tables_dir).select("row_id", d.alias("signup_date"))
            .withColumn("iso", iso_text(F.col("signup_date"))))


def age_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (_bronze(spark, tables_dir).select("row_id", coerce_whole(F.col("age")).alias("age"))
            .withColumn("age_group", bin_right_closed(F.col("age"))))
