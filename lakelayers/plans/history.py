"""What silver leaves out: every version of a user, what each load brought, and silver without faulty files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.functions.dates import iso_text
from lakelayers.operators.ranges import in_ranges, range_count
from lakelayers.plans import silver as silver_plan
from lakelayers.plans.incremental import CUTOFF
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake, snapshots

BUCKET_ROWS = 100_000       # rows that one task puts in order for an email, however many rows the email has
VERSIONED = ("name", "phone", "age", "salary", "address", "signup_date", "status")
REASONS = ("null_name", "duplicate_email", "bad_email", "bad_age", "bad_signup_date")


def _runs(rows: DataFrame) -> DataFrame:
    """Runs of equal details in each ``email, _range``, by ``row_id``; ``head`` and ``tail`` mark the first and the last."""
    inside = Window.partitionBy("email", "_range").orderBy("row_id")
    once = rows.withColumn("replay", F.col("row_id").eqNullSafe(F.lag("row_id").over(inside))).where("not replay").drop("replay")
    starts = F.col("head") | ~F.col("details").eqNullSafe(F.col("previous"))
    edges = (once.withColumns({"place": F.row_number().over(inside), "previous": F.lag("details").over(inside),
                               "end": F.lead("row_id").over(inside).isNull()})
             .withColumn("head", F.col("place") == 1).withColumn("starts", starts).where("starts or end"))
    following = F.lead(F.struct("starts", "place", "ingested_at")).over(inside)
    length = F.col("next.place") - F.col("place") + F.when(F.col("next.starts"), 0).otherwise(1)    # else the next is the run's own last row
    return edges.withColumn("next", following).where("starts").select(
        "email", "_range", "row_id", "details", F.coalesce(length, F.lit(1)).cast("long").alias("rows"), F.col("ingested_at").alias("valid_from"),
        F.when(F.col("next.starts"), F.col("next.ingested_at")).alias("valid_to"), "head",
        (~F.coalesce("next.starts", F.lit(False))).alias("tail"))


def _joined(runs: DataFrame) -> DataFrame:
    """Runs that go on from one range to the next become one; each email has two rows a range here at most."""
    across = Window.partitionBy("email").orderBy("row_id")
    goes_on = F.col("head") & F.col("details").eqNullSafe(F.lag("details").over(across))
    return (runs.withColumns({"starts": (~goes_on).cast("int"), "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(across))})
            .withColumn("version", F.sum("starts").over(across)).groupBy("email", "version")
            .agg(F.min_by("details", "row_id").alias("details"), F.sum("rows").alias("rows"), F.min_by("valid_from", "row_id").alias("valid_from"),
                 F.max_by("valid_to", "row_id").alias("valid_to"), F.min("row_id").alias("row_id")))


def versions(bronze: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row for each run of equal details of an email, in ``row_id`` order, over the rows that silver's rules admit.

    The rows of an email are put in order together, which moves them once. Only an email with more than ``bucket_rows``
    rows is put in order in ranges of ``row_id``, whose first and last runs are then joined. So an email that a
    large part of all rows share is not one task's work.
    """
    rows = (silver_plan.normalise(silver_plan.named_rows(bronze, on_null_email="drop"))
            .where(silver_plan.reject_reason().isNull()).withColumn("signup_date", iso_text(F.col("_date")))
            .select("row_id", "email", "ingested_at", F.struct(*VERSIONED).alias("details")))
    frequent = lake.stored(bronze.where("email is not null").groupBy("email").agg(F.count("*").alias("n")).where(F.col("n") > bucket_rows), "frequent")
    known = F.broadcast(frequent.select("email"))       # a row for each bucket_rows rows at most
    found = _runs(rows.join(known, "email", "left_anti").withColumn("_range", F.lit(0)))
    shared = frequent.agg(F.sum("n")).first()[0]
    if shared:
        ranged = in_ranges(rows.join(known, "email", "left_semi"), "row_id", range_count(shared, bucket_rows))
        runs = lake.stored(_runs(ranged), "runs")
        found = found.unionByName(runs.where("not head and not tail")).unionByName(_joined(runs.where("head or tail")).drop("version"), allowMissingColumns=True)
    return found.select(F.col("row_id").alias("first_row_id"), "details.name", "email", *[f"details.{c}" for c in VERSIONED[1:]],
                        "rows", "valid_from", "valid_to")


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every user's details, with the time from which and until which it held."""
    return versions(bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir)))


def load_audit(bronze: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row for each load: batch 0 holds what landed before ``cutoff``, later files follow by their first row.

    Counts are judged over all rows, so they do not depend on the order in which files were merged.
    """
    firsts = silver_plan.first_rows(bronze).select("row_id", F.lit(True).alias("claims"), "_reason")
    outcome = (F.when(F.col("name").isNull(), "null_name").when(F.col("claims").isNull(), "duplicate_email")
               .otherwise(F.coalesce("_reason", F.lit("admitted"))))
    is_base = F.coalesce(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    judged = (bronze.select("row_id", "name", is_base.alias("base"), F.when(~is_base, F.col("file_id")).alias("file_id"))
              .dropDuplicates(["row_id"]).join(firsts, "row_id", "left").withColumn("outcome", outcome))
    counts = [F.count("*").alias("arrived"), *[F.count_if(F.col("outcome") == o).alias(o) for o in ("admitted", *REASONS)],
              F.count("claims").alias("emails_claimed")]
    by_file = judged.groupBy("base", "file_id").agg(F.min("row_id").alias("first"), *counts)
    # The first build is listed even if nothing landed before the cutoff.
    listed = by_file.unionByName(bronze.sparkSession.createDataFrame([(True,)], "base boolean"), allowMissingColumns=True)
    names = [c for c in by_file.columns if c not in ("base", "file_id", "first")]
    merged = listed.groupBy("base", "file_id").agg(F.min("first").alias("first"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    place = F.row_number().over(Window.orderBy(F.desc("base"), "first")) - 1      # a row for each file
    return merged.select(place.cast("long").alias("batch"), "file_id", *names)


def silver_merge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit every load of silver, and keep the audit beside silver; a repeated run replaces its rows."""
    audit = load_audit(bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir)))
    return snapshots.replace(audit, lake.lake_root(spark), "silver", "merge_audit")


def recall_files(landed: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Publish silver as if ``files`` (``file_id``) had never landed, and return each email whose row changes by that."""
    bronze = bronze_source.with_replays(landed)
    repaired = silver_plan.clean(bronze.join(files.distinct(), "file_id", "left_anti"))
    after = snapshots.replace(repaired, root, "silver", "silver_users_repaired")
    details = F.struct(*[c for c in silver_plan.SILVER_COLUMNS if c != "email"])
    both = (silver_plan.clean(bronze).select("email", details.alias("old"))
            .join(after.select("email", details.alias("new")), "email", "full").where(~F.col("old").eqNullSafe(F.col("new"))))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("replaced")
    return both.select("email", change.alias("change"), "new.*")


def silver_file_recall(spark: SparkSession, tables_dir: str, first_day: str = "2025-10-01", last_day: str = "2025-10-31") -> DataFrame:
    """Take back the files that landed on the given days and list the users whose silver row changes."""
    day = F.to_date("landed_at")
    files = (bronze_source.table(spark, tables_dir, "landed_files")
             .where(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).select("file_id"))
    return recall_files(bronze_source.landed_rows(spark, tables_dir), files, lake.lake_root(spark))
