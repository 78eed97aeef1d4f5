"""Loads in stages, which a later run can take up where one failed.

A load has a name that stands for its input, and stages that each write tables of one layer. A journal under the lake root
keeps the tables of every finished stage. If a stage fails, nothing is published; the next run of the same load begins at
that stage and reads what the earlier ones wrote. When the last stage ends, all tables are published together. Where a
table would be empty, the load has failed for good, and another run of it begins anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakelayers.operators.window import pct_change
from lakelayers.plans import gold, silver, synthetic
from lakelayers.plans.gold import EmptyTable
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake, snapshots
from lakelayers.sources.snapshots import Version

SILVER_TABLE = "silver_users"
SILVER = snapshots.name("silver", SILVER_TABLE)
Stage = Callable[[dict[str, Version]], dict[str, Version]]     # from the tables written so far to new ones


@dataclass(frozen=True)
class Outcome:
    """Where a run of a load began and, if it failed, where and why. ``tables`` has those of all finished stages."""
    first: str
    failed: str | None
    error: str | None
    tables: dict[str, Version]


def run_load(spark: SparkSession, root: str, load: str, stages: dict[str, Stage]) -> Outcome:
    """Run the stages of a load that are not finished yet, then publish all its tables. A failure is returned, not raised."""
    journal = f"{root.rstrip('/')}/_journal/{quote(load, safe='')}"
    state = snapshots.last_record(spark, journal) or {}       # nothing is left of a load that has ended
    done, tables = list(state.get("done", [])), {k: Version(**v) for k, v in state.get("tables", {}).items()}
    left = [s for s in stages if s not in done]
    first = left[0] if left else [*stages][-1]
    for stage in left:
        try:
            tables |= stages[stage](dict(tables))
        except Exception as error:      # whatever stops one load must not stop the others
            if isinstance(error, EmptyTable):
                snapshots.add_record(spark, journal, lambda _: {})
            return Outcome(first, stage, f"{type(error).__name__}: {error}", tables)
        done.append(stage)
        record = {"done": list(done), "tables": {k: asdict(v) for k, v in tables.items()}}
        snapshots.add_record(spark, journal, lambda _, record=record: record)
    snapshots.publish(spark, root, tables)
    snapshots.add_record(spark, journal, lambda _: {})
    return Outcome(first, None, None, tables)


def clean_stage(root: str, bronze: Callable[[], DataFrame]) -> Stage:
    """Clean bronze rows into silver."""
    return lambda tables: {SILVER: snapshots.write(silver.clean(bronze()), root, "silver", SILVER_TABLE)}


def gold_stage(spark: SparkSession, root: str) -> Stage:
    """Build the six gold tables from the silver of the same load."""
    return lambda tables: gold.write_tables(snapshots.read_version(spark, root, tables[SILVER]), root)


# A load for each month ------------------------------------------------------------

HISTORY = "month date, table_name string, silver_rows bigint, row_count bigint"


def months(landed: DataFrame) -> list[date]:
    """First days of the months in which rows landed, in order."""
    month = F.trunc("ingested_at", "month").alias("month")
    return [r["month"] for r in landed.select(month).where("month is not null").distinct().orderBy("month").collect()]


def landed_until(landed: DataFrame, month: date) -> DataFrame:
    """Bronze rows that had landed when a month ended."""
    return bronze_source.with_replays(landed.where(F.col("ingested_at") < F.add_months(F.lit(month), 1).cast("timestamp_ntz")))


def input_name(landed: DataFrame) -> str:
    """Stands for the files that a table is read from."""
    return hashlib.sha1("\n".join(sorted(landed.inputFiles())).encode()).hexdigest()[:12]


def record_refresh(spark: SparkSession, root: str, month: date, outcome: Outcome) -> None:
    """Add a refresh to the stored history; the rows of an earlier refresh of that month go."""
    silver_rows = outcome.tables[SILVER].rows if SILVER in outcome.tables else None
    rows = [(month, table, silver_rows, None if outcome.failed else outcome.tables[snapshots.name("gold", table)].rows) for table in gold.GOLD_TABLES]
    new = spark.createDataFrame(rows, HISTORY)
    if snapshots.name("gold", "refresh_history") in snapshots.current(spark, root):
        new = new.unionByName(snapshots.read(spark, root, "gold", "refresh_history").where(F.col("month") != F.lit(month)))
    snapshots.replace(new.coalesce(1), root, "gold", "refresh_history")


def refresh_history(spark: SparkSession, landed: DataFrame, root: str) -> DataFrame:
    """Refresh the lake as of the end of each month and return these months' history.

    One row for each month and gold table: rows of the silver read and of the table, and the table's percent change since the
    refresh before. A failed refresh has no row counts, and the next one still runs.
    """
    done = months(landed)
    for month in done:
        stages = {"silver": clean_stage(root, lambda month=month: landed_until(landed, month)), "gold": gold_stage(spark, root)}
        outcome = run_load(spark, root, f"{month} {input_name(landed)}", stages)
        if outcome.failed == "silver":      # no silver, so there is no refresh of gold to record
            raise RuntimeError(outcome.error)
        record_refresh(spark, root, month, outcome)
    if not done:
        return spark.createDataFrame([], HISTORY + ", change_pct double")
    history = snapshots.read(spark, root, "gold", "refresh_history").where(F.col("month").isin(done))
    return history.withColumn("change_pct", pct_change("row_count", order_by=["month"], partition_by=["table_name"]))


def gold_refresh_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every monthly gold refresh of the landed rows, to spot sudden drops."""
    return refresh_history(spark, bronze_source.landed_rows(spark, tables_dir), lake.lake_root(spark))


# A load for each generator request --------------------------------------------------

def run_request(spark: SparkSession, root: str, request: Row) -> tuple:
    """The whole run for one valid request: its bronze file, and silver and gold in a lake of its own."""
    path = f"bronze/{request['file_name']}.csv"
    file, own = f"{root}/{path}", f"{root}/requests/{request['request_id']}"

    def bronze() -> DataFrame:
        rows = synthetic.generate_request(spark, request).repartitionByRange("row_id").sortWithinPartitions("row_id")
        lake.write_csv(rows.select(*bronze_source.DATA_COLUMNS), file, report=True)
        return bronze_source.read_bronze_csv(spark, file)
    outcome = run_load(spark, own, " ".join(map(str, request)), {"silver": clean_stage(own, bronze), "gold": gold_stage(spark, own)})
    if outcome.failed == "silver":
        raise RuntimeError(outcome.error)
    return (request["request_id"], path, request["num_records"] + (request["num_duplicates"] or 0), outcome.tables[SILVER].rows,
            0 if outcome.failed else len(gold.GOLD_TABLES), outcome.failed)


def run_requests(spark: SparkSession, requests: DataFrame, root: str) -> DataFrame:
    """Run every request by itself, in the order of ``request_id``; one row for each.

    Rejected requests are kept with their reason as the bronze table ``rejected_requests``. A request whose silver or gold would be
    empty fails at ``gold`` and publishes nothing. Of requests with one file name, the last leaves its file.
    """
    root = root.rstrip("/")
    checked = requests.join(synthetic.request_checks(requests), "request_id")
    rejected = snapshots.replace(checked.where("not valid").drop("valid"), root, "bronze", "rejected_requests")
    valid = checked.where("valid").select(*requests.columns).orderBy("request_id").collect()       # a few rows that people wrote
    schema = "request_id bigint, path string, bronze_rows bigint, silver_rows bigint, gold_tables bigint, failed_stage string"
    ran = spark.createDataFrame([run_request(spark, root, r) for r in valid], schema)
    return ran.unionByName(rejected.select("request_id", F.lit(0).cast("bigint").alias("gold_tables"), F.lit("bronze").alias("failed_stage")),
                           allowMissingColumns=True)


def generated_lake_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate, clean and report for every generator request."""
    return run_requests(spark, bronze_source.table(spark, tables_dir, "gen_requests"), lake.lake_root(spark))
