"""Further reports over silver and the active users.

Each is an aggregate over silver (one shuffle for silver itself, one for the
report, carrying partial rows only). Windows run on the aggregated rows (one
row per month or year), never on user rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.contact import email_domain
from lakelayers.functions.dates import SLASH_DMY, read_day_first
from lakelayers.operators.window import pct_change, running_total
from lakelayers.plans import gold
from lakelayers.plans import silver as silver_plan
from lakelayers.plans.profiles import top_values
from lakelayers.sources import bronze as bronze_source


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_plan.silver_from_tables(spark, tables_dir)


def _with_month(silver: DataFrame) -> DataFrame:
    d = F.to_date("signup_date", "yyyy-MM-dd")
    return silver.withColumns({"signup_year": F.year(d), "signup_month": F.month(d)})


MAIN_STATUSES = {"active": "Active", "inactive": "Inactive", "pending": "Pending", "unknown": "Unknown"}


def status_by_year(silver: DataFrame) -> DataFrame:
    """Users per signup year, one count column per main status plus other and total."""
    s = F.col("status")
    counts = [F.count_if(s == v).alias(k) for k, v in MAIN_STATUSES.items()]
    counts.append(F.count_if(~s.isin(*MAIN_STATUSES.values())).alias("other"))
    counts.append(F.count(F.lit(1)).alias("total"))
    return _with_month(silver).groupBy("signup_year").agg(*counts)


def status_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_by_year(_silver(spark, tables_dir))


def cumulative_monthly(silver: DataFrame) -> DataFrame:
    """Sign-ups per month with the running total to date (window over the monthly rows)."""
    monthly = (_with_month(silver).groupBy("signup_year", "signup_month")
               .agg(F.count(F.lit(1)).alias("new_users")))
    return monthly.withColumn(
        "cumulative_users", running_total("new_users", ["signup_year", "signup_month"]))


def signup_cumulative_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_monthly(_silver(spark, tables_dir))


def monthly_growth(silver: DataFrame) -> DataFrame:
    """Per status and month: users and percent change from that status's previous month present."""
    monthly = (_with_month(silver).groupBy("status", "signup_year", "signup_month")
               .agg(F.count(F.lit(1)).alias("users")))
    return monthly.withColumn(
        "growth_pct", pct_change("users", ["signup_year", "signup_month"], partition_by=["status"]))


def monthly_growth_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_growth(_silver(spark, tables_dir))


def top_domains(silver: DataFrame, n: int = 10) -> DataFrame:
    counts = (silver.select(email_domain(F.col("email")).alias("domain"))
              .groupBy("domain").agg(F.count(F.lit(1)).alias("users")))
    return top_values(counts, "domain", "users", n).select("rank", "domain", "users")


def top_email_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_domains(_silver(spark, tables_dir))


def salary_quartiles(active: DataFrame) -> DataFrame:
    """Exact salary quartiles (linear interpolation) per age group of active users."""
    q = F.percentile(F.col("salary"), [0.25, 0.5, 0.75])
    return (active.where(F.col("age_group").isNotNull() & F.col("salary").isNotNull())
            .groupBy("age_group")
            .agg(F.count("salary").alias("users"), q.alias("_q"))
            .select("age_group", "users",
                    F.col("_q")[0].cast("double").alias("q1"),
                    F.col("_q")[1].cast("double").alias("median"),
                    F.col("_q")[2].cast("double").alias("q3")))


def salary_quartiles_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_quartiles(gold.active_users(_silver(spark, tables_dir)))


def year_age_rollup(active: DataFrame) -> DataFrame:
    """Active users by (year, age group), per-year subtotals and a grand total."""
    level = (F.when(F.grouping_id() == 0, F.lit("detail"))
             .when(F.grouping_id() == 1, F.lit("year"))
             .otherwise(F.lit("total")))
    return (active.rollup("signup_year", "age_group")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("users"), F.avg("salary").alias("avg_salary"))
            .select("level", "signup_year", "age_group", "users", "avg_salary"))


def demographic_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_age_rollup(gold.active_users(_silver(spark, tables_dir)))


def _kept_first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows before projection: normalised values plus raw text and source ids."""
    landed = bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir))
    return silver_plan.first_rows(landed).where(F.col("_reason").isNull())


def clamps_per_file(kept: DataFrame) -> DataFrame:
    raw = F.col("_salary_raw").try_cast("bigint")
    return kept.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(raw < 0).alias("clamped_low"),
        F.count_if(raw > 200_000).alias("clamped_high"),
        F.count_if(F.col("_salary_raw").isNull()).alias("missing"),
    )


def clamp_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clamps_per_file(_kept_first_rows(spark, tables_dir))


def ambiguous_dates(kept: DataFrame) -> DataFrame:
    """Silver users whose D/M/YYYY date reads differently day-first than month-first."""
    raw = F.col("_date_raw")
    parts = F.split(raw, "/")
    a, b = F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")
    return (kept.where(raw.rlike(SLASH_DMY) & (a <= 12) & (b <= 12))
            .select("email", raw.alias("raw_date"), F.col("_date").alias("month_first"),
                    read_day_first(raw).alias("day_first"))
            .where(~F.col("month_first").eqNullSafe(F.col("day_first"))))


def ambiguous_date_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ambiguous_dates(_kept_first_rows(spark, tables_dir))


def case_collisions(silver: DataFrame) -> DataFrame:
    """Silver emails that differ only in letter case."""
    return (silver.groupBy(F.lower(F.col("email")).alias("folded_email"))
            .agg(F.count(F.lit(1)).alias("emails"), F.min("email").alias("first_email"))
            .where(F.col("emails") >= 2))


def email_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_collisions(_silver(spark, tables_dir))
