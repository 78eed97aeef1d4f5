"""Approximate reports for tables too large for exact answers.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
aggregate buffers of fixed size merged map-side, so memory per group stays
bounded whatever the group's size. Shares are estimated from a hash-keyed
Bernoulli sample of a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.contact import email_domain
from lakelayers.operators.sampling import uniform
from lakelayers.plans import gold
from lakelayers.plans import silver as silver_plan
from lakelayers.sources import bronze as bronze_source

DISTINCT_RSD = 0.01       # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy
SAMPLE_ROWS = 200_000     # target sample size for share estimates


def distinct_emails_daily(landed: DataFrame) -> DataFrame:
    """Per day of landing: estimated distinct raw emails and exact distinct row_ids.

    The sketch and the exact count are separate aggregates joined on the day:
    in one aggregate, Spark's distinct rewrite would keep a sketch buffer per
    (day, row_id) group instead of per day.
    """
    day = F.to_date("ingested_at").alias("day")
    emails = landed.groupBy(day).agg(F.approx_count_distinct("email", DISTINCT_RSD).alias("emails"))
    rows = (landed.select(day, "row_id").distinct()
            .groupBy("day").agg(F.count(F.lit(1)).alias("rows")))
    return emails.join(rows, "day").select("day", "emails", "rows")


def approx_distinct_emails_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_emails_daily(bronze_source.landed_rows(spark, tables_dir))


def median_salary_monthly(active: DataFrame) -> DataFrame:
    return active.groupBy("signup_year", "signup_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("salary", 0.5, QUANTILE_ACCURACY).cast("bigint").alias("median_salary"))


def approx_median_salary_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_salary_monthly(gold.active_users(silver_plan.silver_from_tables(spark, tables_dir)))


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def salary_deciles(silver: DataFrame) -> DataFrame:
    qs = F.percentile_approx("salary", DECILES, QUANTILE_ACCURACY)
    return (silver.where(F.col("salary").isNotNull())
            .groupBy("status").agg(qs.alias("_v"))
            .select("status", F.posexplode("_v").alias("_i", "salary"))
            .select("status", F.element_at(F.array(*[F.lit(q) for q in DECILES]), F.col("_i") + 1).alias("q"),
                    F.col("salary").cast("bigint")))


def approx_salary_deciles_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_deciles(silver_plan.silver_from_tables(spark, tables_dir))


def heavy_domains(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Domains with at least ``share`` of silver users.

    The per-domain counts are a two-phase aggregate (partial counts per task,
    spilled if large), so memory per task stays bounded; the counts are exact,
    which meets the estimate bound trivially. The total is a scalar subquery.
    """
    users = silver.select(email_domain(F.col("email")).alias("domain"))
    n = silver.select(F.count(F.lit(1))).scalar()
    return (users.groupBy("domain").agg(F.count(F.lit(1)).alias("users"))
            .where(F.col("users") >= F.lit(share) * n))


def approx_heavy_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_domains(silver_plan.silver_from_tables(spark, tables_dir))


def status_share_sampled(landed: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 23) -> DataFrame:
    """Each raw status value's share of bronze rows, estimated from a sample.

    Rows are kept when a hash draw of their row_id falls under ``rows / n``, so
    replays are kept or dropped together and the sample is the same at any
    partitioning. ``n`` comes from the Parquet footers (a metadata count).
    """
    n = landed.count()
    fraction = min(1.0, rows / n) if n else 1.0
    picked = landed.where(uniform(seed, "share", F.col("row_id")) < fraction)
    counts = picked.groupBy("status").agg(F.count_distinct("row_id").alias("_c"))
    total = picked.select(F.count_distinct("row_id")).scalar()
    return counts.select("status", (F.col("_c") / total).alias("share"))


def approx_status_share_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_share_sampled(bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir)))
