"""Gold: six reporting tables derived from silver.

```
silver ─┬─ active_users ─┬─ time_analytics ── exec_dashboard
        │                └─ demographic_analytics
        ├─ status_summary
        └─ yearly_growth
```

``active_users`` is a projection of silver (no shuffle). The others are
two-phase hash aggregates whose shuffles carry one partial row per group per
task; the exact median keeps one count per distinct salary per month, bounded
by the clamp range. Growth compares each year with the previous year present
over a window on the (tiny) yearly aggregate.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.numbers import bin_left_closed, bin_right_closed
from lakelayers.operators.checks import require_columns
from lakelayers.operators.window import pct_change
from lakelayers.sources import snapshots
from lakelayers.sources.snapshots import Version

GOLD_REQUIRED = ("status", "signup_date", "age", "salary", "email")
GOLD_TABLES = ("active_users", "time_analytics", "demographic_analytics",
               "status_summary", "yearly_growth", "exec_dashboard")
GOLD_KEYS = {
    "active_users": None,
    "time_analytics": ("signup_year", "signup_month"),
    "demographic_analytics": ("age_group",),
    "status_summary": ("status",),
    "yearly_growth": ("year",),
    "exec_dashboard": ("signup_year",),
}
ACTIVE = "Active"


def active_users(silver: DataFrame, right_closed: bool = True) -> DataFrame:
    """Silver rows whose status is exactly Active, with signup year, month and age group."""
    require_columns(silver, GOLD_REQUIRED, "silver")
    binning = bin_right_closed if right_closed else bin_left_closed
    d = F.to_date(F.col("signup_date"), "yyyy-MM-dd")
    return (silver.where(F.col("status") == ACTIVE)
            .withColumn("signup_date", d)
            .withColumns({
                "signup_year": F.year("signup_date"),
                "signup_month": F.month("signup_date"),
                "age_group": binning(F.col("age")),
            }))


def time_analytics(active: DataFrame) -> DataFrame:
    """Per signup year and month: users, mean age, mean and exact median salary."""
    return active.groupBy("signup_year", "signup_month").agg(
        F.count("email").alias("user_count"),
        F.avg("age").alias("avg_age"),
        F.avg("salary").alias("avg_salary"),
        F.median("salary").cast("double").alias("median_salary"),
    )


def demographic_analytics(active: DataFrame) -> DataFrame:
    """Per non-null age group: users, mean salary and sample standard deviation."""
    return (active.where(F.col("age_group").isNotNull())
            .groupBy("age_group").agg(
                F.count("email").alias("user_count"),
                F.avg("salary").alias("avg_salary"),
                F.stddev_samp("salary").alias("salary_std"),
            ))


def status_summary(silver: DataFrame) -> DataFrame:
    """Per cleaned status over all silver users: count, mean age, mean salary."""
    require_columns(silver, GOLD_REQUIRED, "silver")
    return (silver.where(F.col("status").isNotNull())
            .groupBy("status").agg(
                F.count("email").alias("user_count"),
                F.avg("age").alias("avg_age"),
                F.avg("salary").alias("avg_salary"),
            ))


def yearly_growth(silver: DataFrame) -> DataFrame:
    """New users per signup year and percent change from the previous year present."""
    require_columns(silver, GOLD_REQUIRED, "silver")
    years = (silver.select(F.year(F.to_date("signup_date", "yyyy-MM-dd")).alias("year"))
             .where(F.col("year").isNotNull())
             .groupBy("year").agg(F.count(F.lit(1)).alias("new_users")))
    return years.withColumn("growth_pct", pct_change("new_users", order_by=["year"]))


def exec_dashboard(time: DataFrame) -> DataFrame:
    """Per year: active users and the unweighted mean of monthly mean salaries."""
    return time.groupBy("signup_year").agg(
        F.sum("user_count").alias("total_users"),
        F.avg("avg_salary").alias("avg_salary"),
    )


def exec_dashboard_weighted(active: DataFrame) -> DataFrame:
    """Per year: active users and the per-user mean salary (the opt-in correction)."""
    return active.groupBy("signup_year").agg(
        F.count("email").alias("total_users"),
        F.avg("salary").alias("avg_salary"),
    )


def build(silver: DataFrame) -> dict[str, DataFrame]:
    """The six gold tables as plans over ``silver`` (nothing runs yet)."""
    require_columns(silver, GOLD_REQUIRED, "silver")
    active = active_users(silver)
    time = time_analytics(active)
    return {
        "active_users": active,
        "time_analytics": time,
        "demographic_analytics": demographic_analytics(active),
        "status_summary": status_summary(silver),
        "yearly_growth": yearly_growth(silver),
        "exec_dashboard": exec_dashboard(time),
    }


def sorted_for_output(df: DataFrame, keys) -> DataFrame:
    """Small aggregates leave as one file in key order; large tables keep their partitions."""
    if not keys:
        return df
    return df.coalesce(1).sortWithinPartitions(*keys)


class EmptyTable(ValueError):
    """Silver or a gold table has no rows, so nothing may be published."""


def require_rows(silver: DataFrame) -> int:
    """Fail on missing columns or empty silver, and name the first gold table that would be empty; one scan of three columns.

    Returns the number of active users.
    """
    require_columns(silver, GOLD_REQUIRED, "silver")
    active = F.coalesce(F.col("status") == ACTIVE, F.lit(False))
    has_rows = {
        "active_users": active, "time_analytics": active,
        "demographic_analytics": active & bin_right_closed(F.col("age")).isNotNull(),
        "status_summary": F.col("status").isNotNull(),
        "yearly_growth": F.year(F.to_date("signup_date", "yyyy-MM-dd")).isNotNull(), "exec_dashboard": active,
    }
    found = silver.agg(F.count("*").alias("silver"), F.count_if(active).alias("active"), *[F.bool_or(has_rows[t]).alias(t) for t in GOLD_TABLES]).first()
    if not found["silver"]:
        raise EmptyTable("silver is empty")
    for table in GOLD_TABLES:
        if not found[table]:
            raise EmptyTable(f"gold table {table} is empty")
    return found["active"]


def write_tables(silver: DataFrame, root: str) -> dict[str, Version]:
    """Check stored silver, then build and write the six gold tables, which nobody reads before they are published.

    Each is computed once, and their small jobs run side by side.
    """
    active = require_rows(silver)
    tables = build(silver)

    def write(table: str) -> Version:
        return snapshots.write(sorted_for_output(tables[table], GOLD_KEYS[table]), root, "gold", table, report=True,
                               rows=active if table == "active_users" else None)
    with ThreadPoolExecutor(len(GOLD_TABLES)) as pool:
        written = list(pool.map(write, GOLD_TABLES))
    return {snapshots.name("gold", t): v for t, v in zip(GOLD_TABLES, written, strict=True)}


def refresh(spark: SparkSession, silver: DataFrame, root: str) -> DataFrame:
    """Build the six gold tables from stored silver and publish them together.

    Returns one row per table: ``table_name``, ``row_count``.
    """
    written = write_tables(silver, root)
    snapshots.publish(spark, root, written)
    return spark.createDataFrame([(t, written[snapshots.name("gold", t)].rows) for t in GOLD_TABLES], "table_name string, row_count bigint")


# Queries over a folder of tables ------------------------------------------------

def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lakelayers.plans.silver import silver_from_tables
    return silver_from_tables(spark, tables_dir)


def gold_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_users(_silver(spark, tables_dir))


def gold_time_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_analytics(active_users(_silver(spark, tables_dir)))


def gold_demographic_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographic_analytics(active_users(_silver(spark, tables_dir)))


def gold_demographic_left_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographic_analytics(active_users(_silver(spark, tables_dir), right_closed=False))


def gold_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_summary(_silver(spark, tables_dir))


def gold_yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_growth(_silver(spark, tables_dir))


def gold_exec_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exec_dashboard(time_analytics(active_users(_silver(spark, tables_dir))))


def gold_exec_dashboard_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exec_dashboard_weighted(active_users(_silver(spark, tables_dir)))
