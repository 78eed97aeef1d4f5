"""Silver: one validated, normalised row per email.

The cleaning steps run in a fixed order, and the order changes the result:

1. drop rows with a null name;
2. strip Unicode white space from names;
3. keep the earliest-arrived row per email, emails compared as stored;
4. keep well-formed emails;
5. phone: digits only, ten digits formatted ``(AAA) BBB-CCCC``;
6. age: decimal text truncated to whole years, not a number gives -1, keep 18..75;
7. salary: integer text clamped to 0..200000, null kept;
8. address: blank becomes Unknown, white-space runs collapse, ends stripped;
9. signup date: mixed formats parsed month-first, unparsed rows dropped;
10. status: stripped, first character upper, rest lower, missing is Unknown.

Because step 3 precedes steps 4, 6 and 9, the first row of an email claims it
even when it is later rejected, and that user disappears from silver.

The whole plan has one shuffle (the keep-first step on ``email``), trimmed
map-side to one row per email per task, so a placeholder email carried by a
third of all rows does not become one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.contact import email_is_valid, normalize_phone
from lakelayers.functions.dates import iso_text, parse_mixed_date
from lakelayers.functions.numbers import clamp, coerce_whole, strict_integer
from lakelayers.functions.text import clean_address, clean_status, strip
from lakelayers.operators.checks import fail_on_null, require_columns
from lakelayers.operators.dedup import keep_first
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake, snapshots

SILVER_COLUMNS = ("name", "email", "phone", "age", "salary", "address", "signup_date", "status")
SOURCE_COLUMNS = ("row_id", "file_id")
AGE_MIN, AGE_MAX = 18, 75
SALARY_MIN, SALARY_MAX = 0, 200_000
NULL_EMAIL_MESSAGE = "a named bronze row has a null email"


def named_rows(bronze: DataFrame, on_null_email: str = "fail") -> DataFrame:
    """Steps 1-2, plus the null-email gate on what is left.

    ``on_null_email="fail"`` stops the job at the first named row without an
    email; ``"drop"`` removes such rows before they can claim anything.
    """
    require_columns(bronze, SILVER_COLUMNS, "bronze")
    named = bronze.where(F.col("name").isNotNull()).withColumn("name", strip(F.col("name")))
    if on_null_email == "fail":
        return named.withColumn("email", fail_on_null("email", NULL_EMAIL_MESSAGE))
    if on_null_email == "drop":
        return named.where(F.col("email").isNotNull())
    raise ValueError(f"on_null_email must be 'fail' or 'drop', not {on_null_email!r}")


def normalise(first: DataFrame, dayfirst: bool = False) -> DataFrame:
    """Steps 5-10 as columns, before any row filter (age, salary, date kept raw too)."""
    return first.withColumns({
        "phone": normalize_phone(F.col("phone")),
        "_age_raw": F.col("age"),
        "_date_raw": F.col("signup_date"),
        "_salary_raw": F.col("salary"),
        "age": coerce_whole(F.col("age")),
        "salary": clamp(strict_integer(F.col("salary")), SALARY_MIN, SALARY_MAX),
        "address": clean_address(F.col("address")),
        "_date": parse_mixed_date(F.col("signup_date"), dayfirst=dayfirst),
        "status": clean_status(F.col("status")),
    })


def reject_reason() -> F.Column:
    """The first of steps 4, 6 and 9 that removes a normalised first row; null if kept."""
    return (
        F.when(~email_is_valid(F.col("email")), F.lit("bad_email"))
        .when(~F.col("age").between(AGE_MIN, AGE_MAX), F.lit("bad_age"))
        .when(F.col("_date").isNull(), F.lit("bad_signup_date"))
    )


def first_rows(bronze: DataFrame, dayfirst: bool = False, on_null_email: str = "fail", within: Sequence[str] = ()) -> DataFrame:
    """The row that claims each email, normalised, with its rejection reason (null if kept); one for each value of ``within``."""
    first = keep_first(named_rows(bronze, on_null_email), ["email", *within], [F.col("row_id")])
    return normalise(first, dayfirst).withColumn("_reason", reject_reason())


def clean(bronze: DataFrame, dayfirst: bool = False, on_null_email: str = "fail",
          keep_source: bool = False) -> DataFrame:
    """Bronze rows (text, null words already null, ``row_id`` order) to silver rows.

    Columns beyond the bronze and landing ones pass through. ``keep_source``
    also keeps ``row_id`` and ``file_id`` of the row each silver row came from.
    """
    extra = [c for c in bronze.columns
             if c not in SILVER_COLUMNS and c not in bronze_source.LANDING_COLUMNS]
    source = [c for c in SOURCE_COLUMNS if keep_source and c in bronze.columns]
    return (
        first_rows(bronze, dayfirst, on_null_email)
        .where(F.col("_reason").isNull())
        .withColumn("signup_date", iso_text(F.col("_date")))
        .select(*SILVER_COLUMNS, *extra, *source)
    )


def rejects(bronze: DataFrame, dayfirst: bool = False, on_null_email: str = "fail") -> DataFrame:
    """Every bronze row_id that is not the source of a silver row, with the first rule that removed it.

    Non-first named rows are found with an anti-join on ``(email, row_id)``, a
    key with no hot values, so the placeholder email spreads over all tasks.
    """
    raw = ["name", "email", "age", "signup_date"]
    null_name = (bronze.where(F.col("name").isNull())
                 .select("row_id", F.lit("null_name").alias("reason"), *raw)
                 .dropDuplicates(["row_id"]))
    named = named_rows(bronze.withColumn("_name_raw", F.col("name")), on_null_email)
    firsts = first_rows(bronze.withColumn("_name_raw", F.col("name")), dayfirst, on_null_email)
    later = (named.join(firsts.select("email", "row_id"), ["email", "row_id"], "left_anti")
             .dropDuplicates(["email", "row_id"])
             .select("row_id", F.lit("duplicate_email").alias("reason"),
                     F.col("_name_raw").alias("name"), "email", "age", "signup_date"))
    failed = (firsts.where(F.col("_reason").isNotNull())
              .select("row_id", F.col("_reason").alias("reason"), F.col("_name_raw").alias("name"),
                      "email", F.col("_age_raw").alias("age"), F.col("_date_raw").alias("signup_date")))
    return null_name.unionByName(later).unionByName(failed)


# Queries over a folder of tables ------------------------------------------------

def silver_from_tables(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Silver computed from the landed rows of ``tables_dir`` (not stored)."""
    return clean(bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir)), **options)


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed rows into silver, publish it under the lake root and return it."""
    return snapshots.replace(silver_from_tables(spark, tables_dir), lake.lake_root(spark), "silver", "silver_users")


def silver_clean_dayfirst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with slash dates read day-first (the opt-in correction)."""
    return silver_from_tables(spark, tables_dir, dayfirst=True)


def silver_clean_drop_null_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver that drops named rows with a null email instead of failing."""
    return silver_from_tables(spark, tables_dir, on_null_email="drop")


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of bronze rows that do not reach silver, written beside silver."""
    bad = rejects(bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir)))
    return snapshots.replace(bad, lake.lake_root(spark), "silver", "silver_rejects")
