"""Published tables: every load writes new folders, and one small record makes them all visible together.

A version of a table is a folder ``<root>/<layer>/<table>/<version>`` that never changes once it is written. Readers ask the
newest record under ``<root>/_snapshots`` which versions are current. So a load that fails, or is still running, changes
nothing for them, and tables of one load are never seen beside those of another.

Records are numbered files. Each is written aside and renamed into place, and nothing is ever overwritten: two loads that
end at once get two numbers, and the later one takes over what the earlier one published. Older versions stay on disk for
readers that began with them, until the owner of the lake removes them.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from lakelayers.sources import lake

SNAPSHOTS = "_snapshots"


@dataclass(frozen=True)
class Version:
    """A written table: its folder below the lake root, its rows, and whether it is report CSV instead of Parquet."""
    folder: str
    rows: int
    report: bool = False


def name(layer: str, table: str) -> str:
    return f"{layer}/{table}"


def write(df: DataFrame, root: str, layer: str, table: str, report: bool = False, partition_by: Iterable[str] = (),
          rows: int | None = None) -> Version:
    """Write a table to a folder of its own, which nobody reads before it is published.

    Rows are counted in what was written, for Parquet from the file footers alone, unless the caller knows their number.
    """
    folder = f"{name(layer, table)}/{uuid.uuid4().hex[:12]}"
    path = f"{root.rstrip('/')}/{folder}"
    try:
        if report:
            lake.write_csv(df, path, report=True)
        else:
            lake.write_parquet(df, path, list(partition_by))
    except BaseException:
        lake.remove_own(df.sparkSession, path)
        raise
    written = Version(folder, rows or 0, report)
    return written if rows is not None else dataclasses.replace(written, rows=read_version(df.sparkSession, root, written).count())


def read_version(spark: SparkSession, root: str, version: Version) -> DataFrame:
    path = f"{root.rstrip('/')}/{version.folder}"
    return lake.read_csv_text(spark, path, report=True) if version.report else spark.read.parquet(path)


def publish(spark: SparkSession, root: str, tables: dict[str, Version]) -> None:
    """Make these versions, named ``<layer>/<table>``, the current ones, all at once. Other tables stay as they are."""
    new = {k: asdict(v) for k, v in tables.items()}
    add_record(spark, f"{root.rstrip('/')}/{SNAPSHOTS}", lambda last: {**(last or {}), **new})


def replace(df: DataFrame, root: str, layer: str, table: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write one table, publish it and return it as stored."""
    version = write(df, root, layer, table, partition_by=partition_by)
    publish(df.sparkSession, root, {name(layer, table): version})
    return read_version(df.sparkSession, root, version)


def current(spark: SparkSession, root: str) -> dict[str, Version]:
    """The published version of every table, by ``<layer>/<table>``."""
    return {k: Version(**v) for k, v in (last_record(spark, f"{root.rstrip('/')}/{SNAPSHOTS}") or {}).items()}


def read(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """The published version of a table."""
    found = current(spark, root).get(name(layer, table))
    if found is None:
        raise ValueError(f"no table {name(layer, table)} is published under {root}")
    return read_version(spark, root, found)


# Numbered records ---------------------------------------------------------------

def _files(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _last(jvm, files, path) -> tuple[int, dict | None]:
    found = [s.getPath() for s in files.listStatus(path)] if files.exists(path) else []
    numbered = [p for p in found if p.getName().removesuffix(".json").isdigit()]
    if not numbered:
        return 0, None
    newest = max(numbered, key=lambda p: int(p.getName().removesuffix(".json")))
    stream = files.open(newest)
    try:
        return int(newest.getName().removesuffix(".json")), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def last_record(spark: SparkSession, folder: str) -> dict | None:
    """The newest record of a folder, or none."""
    return _last(*_files(spark, folder))[1]


def add_record(spark: SparkSession, folder: str, make: Callable[[dict | None], dict]) -> dict:
    """Add the record that ``make`` gives for the last one. If another run adds one meanwhile, ``make`` is asked again."""
    jvm, files, path = _files(spark, folder)
    while True:
        number, last = _last(jvm, files, path)
        record = make(last)
        target = jvm.org.apache.hadoop.fs.Path(path, f"{number + 1:09d}.json")
        aside = jvm.org.apache.hadoop.fs.Path(path, f".{uuid.uuid4().hex}")
        stream = files.create(aside, False)
        stream.write(bytearray(json.dumps(record).encode()))
        stream.close()
        if not files.exists(target) and files.rename(aside, target):
            return record
        files.delete(aside, False)
