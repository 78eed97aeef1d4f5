"""Slash dates read in the order of their file.

``5/3/2021`` is 5 March in one country and 3 May in another, and a file comes from one place. Dates that exist in one order
only, such as ``25/3/2021``, tell which order a file uses. Where they are silent or tied, the default is month-first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.dates import SLASH_DMY, iso_text, parse_mixed_date
from lakelayers.plans import silver
from lakelayers.sources import snapshots


def file_orders(bronze: DataFrame) -> DataFrame:
    """``file_id, day_first, month_first, date_order``: how many dates speak for each order only, and the order they give.

    ``bronze`` has one row per ``row_id``. Files without a slash date are listed too.
    """
    date = F.regexp_replace("signup_date", "/", "-")
    slash = F.coalesce(F.col("signup_date").rlike(SLASH_DMY), F.lit(False))
    is_day, is_month = (slash & F.try_to_date(F.when(slash, date), order).isNotNull() for order in ("d-M-yyyy", "M-d-yyyy"))
    counts = bronze.groupBy("file_id").agg(F.count_if(is_day & ~is_month).alias("day_first"), F.count_if(is_month & ~is_day).alias("month_first"))
    return counts.withColumn("date_order", F.when(F.col("day_first") > F.col("month_first"), "day").otherwise("month"))


def read_dates(bronze: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``date_order`` and ``date``, the sign-up date read in that order; null if there is none."""
    date = F.when(F.col("date_order") == "day", parse_mixed_date(F.col("signup_date"), dayfirst=True)).otherwise(parse_mixed_date(F.col("signup_date")))
    return bronze.join(orders.select("file_id", "date_order"), "file_id").withColumn("date", date)


def apply_orders(bronze: DataFrame, root: str) -> DataFrame:
    """Publish each file's order with its evidence, and silver cleaned with dates read accordingly; return the rows with a slash date."""
    orders = snapshots.replace(file_orders(bronze), root, "bronze", "date_orders")
    dated = read_dates(bronze, orders)
    # A date that was read goes on as ISO text, which every order reads alike.
    snapshots.replace(silver.clean(dated.withColumn("signup_date", F.coalesce(iso_text(F.col("date")), "signup_date")).drop("date", "date_order")),
                      root, "silver", "silver_users")
    return dated.where(F.col("signup_date").rlike(SLASH_DMY)).select(
        "row_id", "file_id", F.col("signup_date").alias("raw_date"), "date_order", F.col("date").alias("signup_date"))
