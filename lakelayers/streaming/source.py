"""The arriving record stream and how streaming jobs run.

Landed rows arrive as Parquet files; Structured Streaming's file source picks
up new files in order, and ``maxFilesPerTrigger`` bounds each micro-batch.
Replays (a row delivered twice with the same ``row_id``) are removed by a
streaming de-duplication without a watermark: a file may come late by any
time and its rows still count. Its state is one id a row, which the RocksDB state
store (set in ``lakelayers.session``) keeps on disk.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakelayers.sources.bronze import DATA_COLUMNS
from lakelayers.functions.text import null_if_token
from lakelayers.sources import lake

FILES_PER_TRIGGER = 200


def table_glob(tables_dir: str, name: str) -> str:
    """A glob matching exactly one table file of a folder (file streams need a pattern or folder)."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def record_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def stream_root(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A stream's folder for one input under the lake root, so a restart on that input resumes there."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return lake.table_path(lake.lake_root(spark), "streams", f"{name}-{key}")


def without_replays(stream: DataFrame) -> DataFrame:
    """Null words as null, and each row_id once, however late it arrives."""
    return (stream.withColumns({c: null_if_token(F.col(c)) for c in DATA_COLUMNS})
            .dropDuplicates(["row_id"]))


def run_to_end(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
