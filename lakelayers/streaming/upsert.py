"""Silver kept current as bronze rows stream in.

Each micro-batch is merged into a ``SilverStore`` under its epoch id: emails
claimed by earlier batches admit nothing, the earliest named row of each new
email claims it, rows not admitted go to the quarantine folder with their
reason. The epoch id keys every write, so a batch replayed after a restart
overwrites its own output and a finished batch is skipped.

Live reports come from a stream of their own, which keeps a ``SilverLedger``:
sums per status, and per month and salary, are brought up to date from the
rows that each batch adds to silver or takes back, so no report rescans silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelayers.plans.incremental import SilverStore
from lakelayers.plans.ledger import SilverLedger
from lakelayers.sources import bronze as bronze_source
from lakelayers.streaming.source import record_stream, run_to_end, stream_root, table_glob, without_replays


class SilverStream:
    """foreachBatch handler that merges batches into silver and the quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = SilverStore(spark, f"{self.root}/store")

    def __call__(self, batch_df: DataFrame, epoch: int) -> None:
        batch_df = batch_df.persist()
        try:
            self.store.merge(epoch, batch_df)
        finally:
            batch_df.unpersist()


def run_silver_stream(spark: SparkSession, stream: DataFrame, root: str) -> SilverStream:
    """Run the upsert stream to the end of the available input; return its handler for reading results."""
    handler = SilverStream(spark, root)
    writer = (without_replays(stream).writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    run_to_end(writer)
    return handler


def run_report_stream(spark: SparkSession, stream: DataFrame, root: str) -> SilverLedger:
    """Keep the reports current to the end of the available input; a restart on the same root merges nothing twice."""
    ledger = SilverLedger(spark, f"{root.rstrip('/')}/ledger")
    run_to_end(without_replays(stream).writeStream.foreachBatch(lambda rows, epoch: ledger.merge(epoch, rows))
               .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint"))
    return ledger


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = bronze_source.landed_rows(spark, tables_dir).schema
    return record_stream(spark, table_glob(tables_dir, "user_records"), schema)


def _run(spark: SparkSession, tables_dir: str) -> SilverStream:
    return run_silver_stream(spark, _stream(spark, tables_dir), stream_root(spark, "silver", tables_dir))


def _reports(spark: SparkSession, tables_dir: str) -> SilverLedger:
    return run_report_stream(spark, _stream(spark, tables_dir), stream_root(spark, "reports", tables_dir))


def stream_silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).store.silver()


def stream_rejects_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).store.rejects()


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports(spark, tables_dir).status_summary()


def stream_monthly_active_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reports(spark, tables_dir).time_analytics()
