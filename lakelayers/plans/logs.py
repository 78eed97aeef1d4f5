"""Run logs: raw lines to entries, and per-run reports built on the entries.

A log entry starts with ``yyyy-MM-dd HH:mm:ss,SSS - logger - LEVEL - message``;
any other line continues the entry above it in the same run. Entries are
assembled with a window partitioned by ``run_id`` (one run's lines, bounded by
the size of one log) and an aggregate on the same partitioning, so the lines
are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.functions.text import strip
from lakelayers.plans.gold import GOLD_TABLES
from lakelayers.sources import bronze as bronze_source

HEADER = (r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3})"
          r" - ((?:(?! - ).)*) - ((?:(?! - ).)*) - (.*)\z")
FINISHED = "Run finished successfully"


def parse_entries(lines: DataFrame) -> DataFrame:
    """Raw lines (line_id, run_id, line) to entries: line_id, run_id, logged_at, logger, level, message."""
    line = F.col("line")
    is_header = line.rlike(HEADER)
    marked = lines.select(
        "line_id", "run_id",
        is_header.alias("_header"),
        F.when(is_header, F.try_to_timestamp(F.regexp_extract(line, HEADER, 1),
                                             F.lit("yyyy-MM-dd HH:mm:ss,SSS")).cast("timestamp_ntz")
               ).alias("logged_at"),
        F.when(is_header, F.regexp_extract(line, HEADER, 2)).alias("logger"),
        F.when(is_header, F.regexp_extract(line, HEADER, 3)).alias("level"),
        F.when(is_header, F.regexp_extract(line, HEADER, 4)).otherwise(line).alias("_text"),
    )
    upto = (Window.partitionBy("run_id").orderBy("line_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy("run_id")
    entry = F.coalesce(F.max(F.when(F.col("_header"), F.col("line_id"))).over(upto),
                       F.min("line_id").over(whole))
    return (marked.withColumn("_entry", entry)
            .groupBy("run_id", "_entry").agg(
                F.max("logged_at").alias("logged_at"),
                F.max("logger").alias("logger"),
                F.max("level").alias("level"),
                F.array_sort(F.collect_list(F.struct("line_id", "_text"))).alias("_lines"))
            .select(F.col("_entry").alias("line_id"), "run_id", "logged_at", "logger", "level",
                    F.array_join(F.transform("_lines", lambda x: x["_text"]), "\n").alias("message")))


def log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_entries(bronze_source.table(spark, tables_dir, "run_log"))


def log_entries_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_entries(spark, tables_dir)


def _starts(prefix: str) -> F.Column:
    return F.col("message").startswith(prefix)


def _first_line(c: F.Column) -> F.Column:
    return F.substring_index(c, "\n", 1)


# Stage boundaries: (stage, start prefix, end prefix, end is the first or the last later match)
STAGES = (
    ("generate", "Generating ", "Successfully generated", "first"),
    ("clean", "Downloaded 'bronze/", "Successfully cleaned", "first"),
    ("aggregate", "Downloaded 'silver/", "Successfully loaded", "last"),
)


def timings(entries: DataFrame) -> DataFrame:
    """Per run and stage: start and end time and seconds, where both ends exist."""
    whole = Window.partitionBy("run_id")
    lid, t = F.col("line_id"), F.col("logged_at")
    starts = {f"_{s}": F.min(F.when(_starts(a), lid)).over(whole) for s, a, _, _ in STAGES}
    marked = entries.withColumns(starts)
    aggs = []
    for stage, _, end, which in STAGES:
        start_id = F.col(f"_{stage}")
        later = F.when((lid > start_id) & _starts(end), lid)
        pick = F.min_by if which == "first" else F.max_by
        aggs += [F.max(F.when(lid == start_id, t)).alias(f"{stage}_start"),
                 pick(t, later).alias(f"{stage}_end")]
    timed = F.when(t.isNotNull(), lid)
    aggs += [F.min_by(t, timed).alias("run_start"), F.max_by(t, timed).alias("run_end")]
    per_run = marked.groupBy("run_id").agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(f"{s}_start").alias("started_at"),
                 F.col(f"{s}_end").alias("ended_at"))
        for s in ("generate", "clean", "aggregate", "run")]))
    return (per_run.select("run_id", stack.alias("_s"))
            .select("run_id", "_s.stage", "_s.started_at", "_s.ended_at")
            .where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
            .withColumn("seconds", F.timestamp_diff("MICROSECOND", "started_at", "ended_at") / 1e6))


def stage_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timings(log_entries(spark, tables_dir))


def outcomes(entries: DataFrame) -> DataFrame:
    """Per run: first and last time, outcome, and the first error's headline line and logger."""
    err = F.col("level") == "ERROR"
    err_id = F.when(err, F.col("line_id"))
    return (entries.groupBy("run_id").agg(
                F.min("logged_at").alias("started_at"),
                F.max("logged_at").alias("ended_at"),
                F.max(err.cast("int")).alias("_failed"),
                F.max(_starts(FINISHED).cast("int")).alias("_finished"),
                F.min_by(_first_line(F.col("message")), err_id).alias("error"),
                F.min_by(F.col("logger"), err_id).alias("error_logger"))
            .select("run_id", "started_at", "ended_at",
                    F.when(F.col("_failed") == 1, "failed")
                    .when(F.col("_finished") == 1, "succeeded")
                    .otherwise("incomplete").alias("outcome"),
                    "error", "error_logger"))


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcomes(log_entries(spark, tables_dir))


def resume_points(entries: DataFrame) -> DataFrame:
    """For runs that did not finish: the last layer completed and the layer to restart from."""
    loaded = F.regexp_extract(F.col("message"), r"^Successfully loaded '([^']*)'", 1)
    gold_loaded = F.when(_starts("Successfully loaded '") & loaded.isin(*GOLD_TABLES), loaded)
    per_run = entries.groupBy("run_id").agg(
        F.max(_starts(FINISHED).cast("int")).alias("_finished"),
        F.count_distinct(gold_loaded).alias("_gold"),
        F.max(_starts("Successfully cleaned").cast("int")).alias("_silver"),
        F.max(_starts("Successfully generated").cast("int")).alias("_bronze"))
    last = (F.when(F.col("_gold") == len(GOLD_TABLES), "gold")
            .when(F.col("_silver") == 1, "silver")
            .when(F.col("_bronze") == 1, "bronze")
            .otherwise("none"))
    nxt = {"none": "bronze", "bronze": "silver", "silver": "gold"}
    resume = F.lit(None).cast("string")
    for k, v in nxt.items():
        resume = F.when(F.col("last_layer") == k, F.lit(v)).otherwise(resume)
    return (per_run.where(F.col("_finished") == 0)
            .select("run_id", last.alias("last_layer"))
            .withColumn("resume_from", resume))


def run_resume_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_points(log_entries(spark, tables_dir))


def errors(entries: DataFrame) -> DataFrame:
    """Failed entries per logger and headline: distinct runs, first and last time."""
    headline = strip(F.substring_index(_first_line(F.col("message")), ":", 1))
    return (entries.where(F.col("level") == "ERROR")
            .groupBy("logger", headline.alias("headline")).agg(
                F.count_distinct("run_id").alias("runs"),
                F.min("logged_at").alias("first_at"),
                F.max("logged_at").alias("last_at")))


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return errors(log_entries(spark, tables_dir))


GENERATING = r"^Generating (-?[0-9]+) records with (-?[0-9]+) duplicates"


def throughput(entries: DataFrame, stage_times: DataFrame) -> DataFrame:
    """Per run with a generate stage: records, copies, seconds and rows per second."""
    m = F.col("message")
    gen_id = F.when(m.rlike(GENERATING), F.col("line_id"))
    asked = entries.groupBy("run_id").agg(
        F.min_by(F.regexp_extract(m, GENERATING, 1).try_cast("bigint"), gen_id).alias("records"),
        F.min_by(F.regexp_extract(m, GENERATING, 2).try_cast("bigint"), gen_id).alias("copies"))
    gen = stage_times.where(F.col("stage") == "generate").select("run_id", "seconds")
    return (gen.join(asked, "run_id", "left")
            .select("run_id", "records", "copies", "seconds",
                    F.when(F.col("seconds") != 0,
                           (F.col("records") + F.col("copies")) / F.col("seconds")).alias("rows_per_second")))


def generation_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = log_entries(spark, tables_dir)
    return throughput(entries, timings(entries))
