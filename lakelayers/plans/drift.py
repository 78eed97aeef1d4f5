"""How landed rows change from month to month, from one small summary for each month.

A summary holds a theta sketch of the emails, a KLL sketch of the salaries and the rows of each status. It does not grow
with the rows of its month, so any two months can be compared without reading their rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.numbers import strict_integer
from lakelayers.functions.text import clean_status
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake, snapshots

EMAIL_BITS = 14         # a theta sketch of 2^14 hashes: counts within 1% or so
SALARY_SIZE = 800       # a KLL sketch of this size: shares within half a percent or so
SALARY_POINTS = 200     # quantiles of each month that are compared


def month_summaries(bronze: DataFrame) -> DataFrame:
    """``month, rows, emails, salaries, statuses`` from bronze rows, one per ``row_id``."""
    month = F.trunc("ingested_at", "month").alias("month")
    rows = bronze.select(month, "email", strict_integer(F.col("salary")).alias("salary"), clean_status(F.col("status")).alias("status")).where("month is not null")
    sketches = rows.groupBy("month").agg(F.theta_sketch_agg("email", EMAIL_BITS).alias("emails"), F.kll_sketch_agg_bigint("salary", SALARY_SIZE).alias("salaries"))
    statuses = (rows.groupBy("month", "status").agg(F.count("*").alias("n")).groupBy("month")
                .agg(F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("status", "n"))).alias("statuses")))
    return sketches.join(statuses, "month")


def _salary_shift(a: str, b: str) -> Column:
    """The largest difference between two months' shares of salaries up to any amount, from evenly spaced quantiles."""
    ranks = F.lit([(i + 0.5) / SALARY_POINTS for i in range(SALARY_POINTS)])
    known = [F.when(F.kll_sketch_get_n_bigint(s) > 0, F.kll_sketch_get_quantile_bigint(s, ranks)) for s in (a, b)]

    def upto(quantiles: Column, amount: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= amount))
    apart = F.transform(F.array_distinct(F.concat(*known)), lambda x: F.abs(upto(known[0], x) - upto(known[1], x)))
    return F.array_max(apart) / SALARY_POINTS


def compare_months(summaries: DataFrame) -> DataFrame:
    """One row for each two months: their users, and how far salaries and statuses have shifted, each from 0 to 1."""
    a, b = (summaries.select(*[F.col(c).alias(f"{c}_{side}") for c in summaries.columns]) for side in "ab")
    both = a.join(b, F.col("month_a") < F.col("month_b"))        # a row for each month on either side

    def share(side: str, status: Column) -> Column:
        return F.coalesce(F.element_at(F.col(f"statuses_{side}"), status), F.lit(0)) / F.col(f"rows_{side}")
    names = F.array_union(F.map_keys("statuses_a"), F.map_keys("statuses_b"))
    status_shift = F.aggregate(names, F.lit(0.0), lambda total, s: total + F.abs(share("a", s) - share("b", s))) / 2
    return both.select("month_a", "month_b", "rows_a", "rows_b", F.theta_sketch_estimate(F.theta_union("emails_a", "emails_b", F.lit(EMAIL_BITS))).alias("emails"),
                       F.theta_sketch_estimate(F.theta_difference("emails_b", "emails_a")).alias("new_emails"),
                       _salary_shift("salaries_a", "salaries_b").alias("salary_shift"), F.least(status_shift, F.lit(1.0)).alias("status_shift"))


def landed_month_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise every month of landed rows, keep the summaries, and compare all months by them."""
    summaries = month_summaries(bronze_source.bronze_ingest(spark, tables_dir))
    return compare_months(snapshots.replace(summaries, lake.lake_root(spark), "bronze", "month_summaries"))
