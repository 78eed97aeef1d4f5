"""The lake: one root URI holding ``<root>/<layer>/<table>`` folders.

Executors read and write the lake directly through Spark's filesystem
connectors (``file://``, ``hdfs://``, ``s3a://``); nothing passes through the
driver. Tables are folders, never single files, so writes stay parallel.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAKE_ROOT_CONF = "spark.lakelayers.lake.root"

# The text written for null in exact-text CSV. A value that is this text, or this text with more
# backslashes before it, is written with one more, which reading takes off again.
NULL_MARKER = "\\N"
# CSV options that keep text exactly: no trimming, empty stays empty, quotes
# escaped by doubling, every value quoted (so no null word reads back as
# null), and null written as the marker so it differs from the empty string.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "emptyValue": '""',
    "nullValue": NULL_MARKER,
    "lineSep": "\n",
}
# Report CSV (gold tables): null is an empty field, text quoted only where needed.
REPORT_CSV_OPTIONS = {**CSV_WRITE_OPTIONS, "quoteAll": "false", "nullValue": ""}
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": NULL_MARKER,
    "mode": "FAILFAST",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: the session's checkpoint directory.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh temporary folder is made and set as the checkpoint directory. On a
    cluster an unset checkpoint directory is an error: a machine-local folder
    would not be visible to other executors or survive their loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
    path = tempfile.mkdtemp(prefix="lakelayers-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def lake_root(spark: SparkSession) -> str:
    """The lake root named by ``spark.lakelayers.lake.root``, else a new folder in the shared dir."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return new_run_dir(spark, "lake")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder name, unique to this call, under the shared directory."""
    return f"{shared_dir(spark)}/{kind}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, max_records_per_file: int = 1_000_000, report: bool = False) -> None:
    """Write a table as CSV with header, overwriting.

    By default text is kept exactly (see ``CSV_WRITE_OPTIONS``); ``report``
    writes null as an empty field for spreadsheet-style readers. Values may
    hold line breaks, so readers need ``multiLine`` and cannot split a file;
    ``max_records_per_file`` keeps each file a bounded unit of work.
    """
    options = REPORT_CSV_OPTIONS if report else CSV_WRITE_OPTIONS
    if not report:
        df = _each_text(df, r"\A(\\+N)\z", r"\\$1")
    (df.write.mode("overwrite").options(**options)
     .option("maxRecordsPerFile", max_records_per_file).csv(path))


def read_csv_text(spark: SparkSession, path: str, report: bool = False) -> DataFrame:
    """Read CSV with header; every column arrives as text, never inferred."""
    if report:
        return spark.read.options(**{**CSV_READ_OPTIONS, "nullValue": ""}).csv(path)
    return _each_text(spark.read.options(**CSV_READ_OPTIONS).csv(path), r"\A\\(\\+N)\z", "$1")


def _each_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Every text column with a pattern replaced; a plain selection of the others."""
    return df.select(*[F.regexp_replace(F.col(f"`{c}`"), pattern, replacement).alias(c) if kind == "string"
                       else F.col(f"`{c}`") for c, kind in df.dtypes])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's filesystem API (any scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)



def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run made itself (an intermediate table), through Hadoop's filesystem API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared directory and read it back.

    Used before a plan is read by several jobs (a narrowing search, say), so
    its shuffles run once and lineage is cut at a table that survives the
    loss of an executor.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_prefix(spark: SparkSession, prefix: str, fmt: str = "csv", **options) -> DataFrame:
    """Load every file under ``prefix``, at any depth, as one table (folder markers hold no files).

    CSV is read with every column as text (see ``CSV_READ_OPTIONS``).
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.options(**options).format(fmt).load(prefix)


def list_layer(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """Files directly under ``<root>/<layer>`` (not in sub-folders), with their sizes.

    A listing of one folder through Hadoop's filesystem API; zero-byte files
    are kept, folders are left out.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{layer}")
    fs = folder.getFileSystem(conf)
    rows = []
    if fs.exists(folder):
        for st in fs.listStatus(folder):
            if st.isFile():
                rows.append((st.getPath().toString(), int(st.getLen())))
    return spark.createDataFrame(rows, "path string, size_bytes bigint")
