"""Identity resolution: which bronze rows belong to one person.

Rows link when their emails agree after stripping and lower-casing (unless the
email is a placeholder) or when both phones reduce to the same ten digits.
People are the connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.contact import phone_link_key
from lakelayers.functions.text import strip
from lakelayers.operators.components import connected_components
from lakelayers.plans import silver as silver_plan
from lakelayers.sources import bronze as bronze_source

PLACEHOLDER_EMAILS = ("noreply@example.com",)


def link_keys(bronze: DataFrame, placeholders=PLACEHOLDER_EMAILS) -> DataFrame:
    """``(node, key)`` edges: one per row for its email key and one for its phone key."""
    email = F.lower(strip(F.col("email")))
    ph = [p.lower() for p in placeholders]
    email_key = F.when(F.col("email").isNotNull() & ~email.isin(*ph), F.concat(F.lit("e:"), email))
    phone_key = F.concat(F.lit("p:"), phone_link_key(F.col("phone")))
    return (bronze.select(F.col("row_id").alias("node"), F.array(email_key, phone_key).alias("_k"))
            .select("node", F.explode("_k").alias("key")))


def clusters(bronze: DataFrame, placeholders=PLACEHOLDER_EMAILS) -> DataFrame:
    """Per row_id: cluster_id (smallest row_id of its component) and cluster_rows. Replays count once."""
    labels = connected_components(bronze.select(F.col("row_id").alias("node")),
                                  link_keys(bronze, placeholders))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_rows"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("row_id"), F.col("label").alias("cluster_id"), "cluster_rows"))


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clusters(bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir)))


def resolved_per_year(silver_with_source: DataFrame, cluster_ids: DataFrame) -> DataFrame:
    """Per signup year: silver rows, distinct people among them, and how many merged."""
    year = F.year(F.to_date("signup_date", "yyyy-MM-dd"))
    return (silver_with_source.select("row_id", year.alias("year"))
            .join(cluster_ids.select("row_id", "cluster_id"), "row_id", "left")
            .groupBy("year").agg(F.count(F.lit(1)).alias("silver_users"),
                                 F.count_distinct("cluster_id").alias("people"))
            .withColumn("merged", F.col("silver_users") - F.col("people")))


def identity_resolved_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir))
    return resolved_per_year(silver_plan.clean(bronze, keep_source=True), clusters(bronze))
