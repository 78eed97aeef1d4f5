"""Event-time reports: hourly intake, lateness against a watermark, export-time windows.

A row's watermark is the largest ``exported_at`` among rows that arrived
before it (smaller ``row_id``) minus one hour; rows exported before their
watermark are late. ``late_rows`` computes this as a distributed prefix
maximum: rows are cut into ``row_id`` ranges of equally many rows, each range gets the maximum of all earlier ranges
from a table of one row per range, and a window inside the range adds the
rows before it. No step orders the whole table in one task.

The streaming jobs process micro-batches with ``foreachBatch``, writing
per-batch partial counts keyed by the epoch id (idempotent on restart); the
report sums the partials. The export-time job carries the maximum export time
seen so far from batch to batch, so lateness is the same at any batch size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.operators.ranges import in_ranges, range_count
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake
from lakelayers.streaming.source import record_stream, run_to_end, table_glob

LATENESS = "INTERVAL 1 HOUR"
ROWS_PER_RANGE = 250_000


def prefix_max_before(df: DataFrame, order: str, value: str, out: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows with a strictly smaller ``order``, a whole number with gaps of any size."""
    known = df.where(F.col(order).isNotNull())
    ranges = range_count(known.count(), rows_per_range)
    ranged = in_ranges(known, order, ranges)
    per_range = ranged.groupBy("_range").agg(F.max(value).alias("_m"))
    earlier = (per_range.withColumn("_before", F.max("_m").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).select("_range", "_before"))
    inside = F.max(value).over(Window.partitionBy("_range").orderBy(order)
                               .rangeBetween(Window.unboundedPreceding, -1))
    # As many partitions as ranges: sorted ids compress so well that merging partitions by their bytes would fill a task.
    return (ranged.join(F.broadcast(earlier), "_range").repartition(ranges, "_range")
            .withColumn(out, F.greatest(F.col("_before"), inside))
            .drop("_range", "_before"))


def late_rows(bronze: DataFrame) -> DataFrame:
    """Rows exported earlier than their watermark, with the watermark and the lateness in seconds."""
    # Replays share their row_id, so they move no watermark; only those of late rows need to go.
    marked = prefix_max_before(bronze.select("row_id", "exported_at"), "row_id", "exported_at", "_max_before")
    wm = F.col("_max_before") - F.expr(LATENESS)
    return (marked.withColumn("watermark", wm)
            .where(F.col("exported_at").isNotNull() & (F.col("exported_at") < F.col("watermark")))
            .dropDuplicates(["row_id"])
            .select("row_id", "exported_at", "watermark",
                    (F.timestamp_diff("MICROSECOND", "exported_at", "watermark") / 1e6).alias("lateness_seconds")))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows(bronze_source.landed_rows(spark, tables_dir))


def _hour(c: str) -> F.Column:
    return F.date_trunc("hour", F.col(c)).cast("timestamp_ntz")


def _zoneless(t: datetime) -> F.Column:
    """A time without zone as a literal, whatever zone the driver is in."""
    return F.lit(t.isoformat(" ")).cast("timestamp_ntz")


def _overwrite_batch(df: DataFrame, path: str, batch: int) -> None:
    (df.withColumn("batch", F.lit(batch).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


class HourlyIntake:
    """Per batch: rows and late rows per landing hour, and the distinct (hour, email) pairs."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch_df: DataFrame, epoch: int) -> None:
        batch_df = batch_df.persist()
        try:
            self._process(batch_df, epoch)
        finally:
            batch_df.unpersist()

    def _process(self, batch_df: DataFrame, epoch: int) -> None:
        late = F.col("exported_at") < F.col("ingested_at") - F.expr(LATENESS)
        hour = _hour("ingested_at").alias("window_start")
        _overwrite_batch(batch_df.groupBy(hour).agg(F.count(F.lit(1)).alias("rows"),
                                                    F.count_if(late).alias("late_rows")),
                         f"{self.root}/counts", epoch)
        _overwrite_batch(batch_df.select(hour, "email").distinct(), f"{self.root}/emails", epoch)

    def result(self, spark: SparkSession) -> DataFrame:
        counts = (spark.read.parquet(f"{self.root}/counts").groupBy("window_start")
                  .agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows")))
        emails = (spark.read.parquet(f"{self.root}/emails").groupBy("window_start")
                  .agg(F.count_distinct("email").alias("emails")))
        return (counts.join(emails, "window_start", "left")
                .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "rows", "late_rows", F.coalesce("emails", F.lit(0)).alias("emails")))


def stream_hourly_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = lake.new_run_dir(spark, "stream-intake")
    schema = bronze_source.landed_rows(spark, tables_dir).schema
    handler = HourlyIntake(root)
    stream = record_stream(spark, table_glob(tables_dir, "user_records"), schema)
    # Emails count as they are stored, so null words stay text here.
    run_to_end(stream.dropDuplicates(["row_id"]).writeStream.foreachBatch(handler)
               .option("checkpointLocation", f"{root}/_checkpoint"))
    return handler.result(spark)


class ExportWindows:
    """Per batch: drop rows behind the watermark, count kept rows per export hour.

    The watermark state is the maximum export time of all earlier batches (one
    row per batch). A window is emitted to ``final`` once, in the batch whose
    watermark first passes its end; ``finish`` emits the rest at end of input.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not lake.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def __call__(self, batch_df: DataFrame, epoch: int) -> None:
        batch_df = batch_df.select("row_id", "exported_at").persist()
        try:
            self._process(batch_df, epoch)
        finally:
            batch_df.unpersist()

    def _process(self, batch_df: DataFrame, epoch: int) -> None:
        seen = self._read("state", "max_exported timestamp_ntz, batch bigint")
        prior = seen.where(F.col("batch") < epoch).agg(F.max("max_exported")).first()[0]
        marked = prefix_max_before(batch_df, "row_id", "exported_at", "_max_before")
        best = F.greatest(F.col("_max_before"), _zoneless(prior)) if prior else F.col("_max_before")
        kept = marked.where(F.col("exported_at").isNotNull()
                            & ~F.coalesce(F.col("exported_at") < best - F.expr(LATENESS), F.lit(False)))
        _overwrite_batch(kept.groupBy(_hour("exported_at").alias("window_start"))
                         .agg(F.count(F.lit(1)).alias("rows")), f"{self.root}/counts", epoch)
        top = batch_df.agg(F.max("exported_at")).first()[0]
        latest = max([t for t in (prior, top) if t is not None], default=None)
        _overwrite_batch(self.spark.createDataFrame([(latest,)], "max_exported timestamp_ntz"),
                         f"{self.root}/state", epoch)
        if latest is not None:
            self._emit(epoch, _zoneless(latest) - F.expr(LATENESS))

    def _emit(self, epoch: int, watermark) -> None:
        done = self._read("final", "window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, batch bigint")
        counts = self._read("counts", "window_start timestamp_ntz, rows bigint, batch bigint")
        ready = (counts.where(F.col("batch") <= epoch).groupBy("window_start").agg(F.sum("rows").alias("rows"))
                 .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                 .where(F.col("window_end") <= watermark)
                 .join(done.where(F.col("batch") < epoch).select("window_start"), "window_start", "left_anti"))
        _overwrite_batch(ready.select("window_start", "window_end", "rows"), f"{self.root}/final", epoch)

    def finish(self, last_epoch: int) -> DataFrame:
        """End of input: every remaining window is final."""
        self._emit(last_epoch + 1, F.lit("9999-12-31 00:00:00").cast("timestamp_ntz"))
        return self._read("final", "window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, batch bigint") \
            .select("window_start", "window_end", "rows")


def stream_event_time_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = lake.new_run_dir(spark, "stream-export-windows")
    schema = bronze_source.landed_rows(spark, tables_dir).schema
    handler = ExportWindows(spark, root)
    stream = record_stream(spark, table_glob(tables_dir, "user_records"), schema)
    query = run_to_end(stream.select("row_id", "exported_at").dropDuplicates(["row_id"]).writeStream.foreachBatch(handler)
                       .option("checkpointLocation", f"{root}/_checkpoint"))
    last = query.lastProgress["batchId"] if query.lastProgress else 0
    return handler.finish(last)
