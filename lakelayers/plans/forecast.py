"""Sign-up forecast: next year's new users from the yearly history.

A year seen only in part (the current one, or the first) is annualised by the months
that it covers: a month counts in full if it is near the year's usual monthly volume, and by
its share of that volume otherwise, so a few stray dates do not make a full year. A least-squares line through the
annualised yearly counts (Spark's ``regr_slope`` and ``regr_intercept``
aggregates over the yearly rows) gives the trend; the forecast is the trend
one year after the last year present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.plans import silver as silver_plan


USUAL_QUANTILE = 0.8    # of a year's monthly counts; above half, so that half a year is enough to know it
FULL_MONTH = 0.5        # a month with this part of the usual volume counts as covered in full


def forecast_next_year(silver: DataFrame) -> DataFrame:
    """Rows per history year plus one forecast row.

    Columns: year, new_users (null for the forecast), months_observed (with any user),
    annualized_users, trend_users (fitted line; the forecast for the next year),
    is_forecast.
    """
    d = F.to_date("signup_date", "yyyy-MM-dd")
    monthly = (silver.select(F.year(d).alias("year"), F.month(d).alias("month"))
               .where(F.col("year").isNotNull()).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")))
    usual = F.percentile("n", F.lit(USUAL_QUANTILE)).over(Window.partitionBy("year"))    # twelve months at most
    share = F.col("n") / F.col("usual")
    covered = F.when(share >= FULL_MONTH, 1.0).otherwise(share)
    yearly = (monthly.withColumn("usual", usual).groupBy("year")
              .agg(F.sum("n").alias("new_users"), F.count(F.lit(1)).cast("int").alias("months_observed"),
                   F.sum(covered).alias("_covered"))
              .withColumn("annualized_users", F.col("new_users") * 12.0 / F.col("_covered")).drop("_covered"))
    everything = Window.partitionBy()
    fit = yearly.withColumns({
        "_slope": F.regr_slope("annualized_users", F.col("year").cast("double")).over(everything),
        "_icpt": F.regr_intercept("annualized_users", F.col("year").cast("double")).over(everything),
        "_last": F.max("year").over(everything),
    })
    trend = F.col("_icpt") + F.col("_slope") * F.col("year")
    history = fit.select("year", "new_users", "months_observed", "annualized_users",
                         F.coalesce(trend, F.col("annualized_users")).alias("trend_users"),
                         F.lit(False).alias("is_forecast"), "_slope", "_icpt", "_last")
    nxt = (history.where(F.col("year") == F.col("_last"))
           .select((F.col("year") + 1).alias("year"), F.lit(None).cast("bigint").alias("new_users"),
                   F.lit(None).cast("int").alias("months_observed"),
                   F.lit(None).cast("double").alias("annualized_users"),
                   F.coalesce(F.col("_icpt") + F.col("_slope") * (F.col("year") + 1),
                              F.col("annualized_users")).alias("trend_users"),
                   F.lit(True).alias("is_forecast")))
    return history.drop("_slope", "_icpt", "_last").unionByName(nxt)


def signup_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_next_year(silver_plan.silver_from_tables(spark, tables_dir))
