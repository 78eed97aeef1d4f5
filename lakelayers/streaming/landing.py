"""Land the arriving bronze rows into the bronze table, exactly once across restarts.

The file sink commits each micro-batch in its metadata log together with the
checkpointed source offsets, so a restart resumes after the last committed
batch and never writes a batch twice; readers of the table see only
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakelayers.sources import bronze as bronze_source
from lakelayers.streaming.source import record_stream, run_to_end, stream_root, table_glob, without_replays

BRONZE_COLUMNS = (*bronze_source.LANDING_COLUMNS, *bronze_source.DATA_COLUMNS)


def land(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Append de-duplicated bronze rows to ``table``; progress lives in ``checkpoint``."""
    writer = (without_replays(stream).select(*BRONZE_COLUMNS).writeStream
              .format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return run_to_end(writer)


def stream_bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = stream_root(spark, "bronze", tables_dir)
    schema = bronze_source.landed_rows(spark, tables_dir).schema
    stream = record_stream(spark, table_glob(tables_dir, "user_records"), schema)
    land(stream, f"{root}/bronze", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/bronze")
