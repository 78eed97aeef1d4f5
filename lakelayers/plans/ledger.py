"""Silver kept in place, batch by batch, with a signed record of what every batch changed.

The earliest row of an email claims it, in whatever order batches come, so a batch of older rows can take a user back or put
another in its place. Claims are stored in buckets of emails. A batch reads, joins and rewrites only the buckets that its own
emails fall into; all others stay the files they are. Many batches can be merged in one load. From the claims it wins follow the changes to silver: a row that goes has
sign -1, one that comes has sign 1. Reports are sums, so they are brought up to date from the changes alone.

New buckets, changes and reports become visible together, and a batch that was merged before changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.functions.dates import iso_text
from lakelayers.functions.numbers import clamp, strict_integer
from lakelayers.plans import silver as silver_plan
from lakelayers.plans.gold import ACTIVE
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake, snapshots
from lakelayers.sources.snapshots import Version

BUCKETS = 64        # of a new ledger; a bucket is the least that a batch rewrites, so keep one near 128 MB
BACKFILL_SINCE = "2025-10-01 00:00:00"
USER = "struct<name:string,phone:string,age:bigint,salary:string,address:string,signup_date:string,status:string>"
CLAIMS = f"email string, row_id bigint, user {USER}, batch bigint, before {USER}, until bigint"
STATUS_SUMS = ("users", "ages", "paid", "salaries")


def _row(user: str) -> Column:
    """A claim's user as silver shows it; salaries stay text until then, as one that is no number only matters in silver."""
    salary = clamp(strict_integer(F.col(f"{user}.salary")), silver_plan.SALARY_MIN, silver_plan.SALARY_MAX)
    return F.when(F.col(user).isNotNull(), F.struct(*[
        (salary if c == "salary" else F.col("email") if c == "email" else F.col(f"{user}.{c}")).alias(c) for c in silver_plan.SILVER_COLUMNS]))


class SilverLedger:
    """Claims, changes and report sums under one root, which is a lake of its own."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root = spark, root.rstrip("/")
        known = [t for t in snapshots.current(spark, self.root) if t.startswith("claims/")]
        self.buckets = int(known[0].rsplit("-", 1)[1]) if known else buckets

    def _bucket(self, number: int) -> str:
        return snapshots.name("claims", f"{number}-of-{self.buckets}")

    def _bucket_of(self) -> Column:
        return F.pmod(F.xxhash64("email"), F.lit(self.buckets)).cast("int").alias("bucket")

    def _claims(self, tables: list[Version]) -> DataFrame:
        paths = [f"{self.root}/{t.folder}" for t in tables]
        return self.spark.read.schema(CLAIMS).parquet(*paths) if paths else self.spark.createDataFrame([], CLAIMS)

    def merge(self, batch: int, bronze: DataFrame) -> None:
        """Merge bronze rows (text, null words null, replays allowed) under a number of their own."""
        self.merge_all([batch], bronze.withColumn("batch", F.lit(batch).cast("bigint")))

    def merge_all(self, batches: list[int], bronze: DataFrame) -> None:
        """Merge many batches in one load, in the order of their numbers, as if they came one by one; ``batch`` tells a row's batch.

        What is read and written follows from the rows, not from the number of batches. Silver after each batch is
        stored: a claim keeps the batch that it came with and the one that took it back.
        """
        current = snapshots.current(self.spark, self.root)
        batches = [b for b in batches if snapshots.name("changes", str(b)) not in current]
        if not batches:
            return
        bronze = bronze.where(F.col("batch").isin(batches))
        user = F.struct("name", "phone", "age", F.col("_salary_raw").alias("salary"), "address", iso_text(F.col("_date")).alias("signup_date"), "status")
        new = lake.stored(silver_plan.first_rows(bronze, within=["batch"]).select(
            self._bucket_of(), "email", "row_id", F.when(F.col("_reason").isNull(), user).alias("user"), "batch"), "firsts")
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        old = self._claims([current[self._bucket(b)] for b in touched if self._bucket(b) in current])
        old = old.select(self._bucket_of(), "email", "row_id", "user", "batch", F.lit(None).cast("bigint").alias("arrives"))
        # Stored claims come first, each earlier than the one before it; then the batches. Who is earlier than all before wins.
        order = Window.partitionBy("bucket", "email").orderBy(F.col("arrives").asc_nulls_first(), F.desc("row_id"))
        earliest = F.min("row_id").over(order.rowsBetween(Window.unboundedPreceding, -1))
        claims = (old.unionByName(new.withColumn("arrives", F.col("batch"))).repartition("bucket").withColumn("earliest", earliest)
                  .where(F.col("earliest").isNull() | (F.col("row_id") < F.col("earliest")))
                  .withColumns({"before": F.lag("user").over(order), "until": F.lead("batch").over(order)}))
        written = snapshots.write(claims.select("email", "row_id", "user", "batch", "before", "until", "bucket"), self.root, "claims", "buckets",
                                  partition_by=["bucket"], rows=0)
        tables = {self._bucket(b): Version(f"{written.folder}/bucket={b}", 0) for b in touched}

        changed = (self._claims([*tables.values()]).where(F.col("batch").isin(batches)).select("batch", _row("before").alias("old"), _row("user").alias("new"))
                   .where(~F.col("old").eqNullSafe(F.col("new"))))
        signed = F.array(*[F.struct(F.lit(s).cast("bigint").alias("sign"), F.col(c).alias("row")) for s, c in ((-1, "old"), (1, "new"))])
        changes = (changed.select("batch", F.explode(signed).alias("c")).where("c.row is not null").select("batch", "c.sign", "c.row.*"))
        stored = snapshots.write(changes, self.root, "changes", f"from-{batches[0]}")
        tables |= {snapshots.name("changes", str(b)): stored for b in batches}
        changes = snapshots.read_version(self.spark, self.root, stored)
        for report, sums in (("status", _status_sums(changes)), ("months", _month_sums(changes))):
            tables[snapshots.name("sums", report)] = self._add_up(report, sums, current)
        snapshots.publish(self.spark, self.root, tables)

    def _add_up(self, report: str, sums: DataFrame, current: dict[str, Version]) -> Version:
        """The stored sums and those of the changes; groups that have no user left go."""
        if snapshots.name("sums", report) in current:
            sums = sums.unionByName(snapshots.read_version(self.spark, self.root, current[snapshots.name("sums", report)]))
        values = [c for c in sums.columns if c in (*STATUS_SUMS, "age_sum")]
        total = sums.groupBy(*[c for c in sums.columns if c not in values]).agg(*[F.sum(c).alias(c) for c in values]).where("users != 0")
        return snapshots.write(total, self.root, "sums", report)

    def silver(self, after: int | None = None) -> DataFrame:
        """Silver as it is now, or as it was after a batch, if batches were merged in the order of their numbers."""
        until, batch = F.col("until"), F.col("batch")
        valid = until.isNull() if after is None else (batch <= after) & (until.isNull() | (until > after))
        tables = [v for t, v in snapshots.current(self.spark, self.root).items() if t.startswith("claims/")]
        return self._claims(tables).where(valid & F.col("user").isNotNull()).select(_row("user").alias("row")).select("row.*")

    def changes(self) -> DataFrame:
        """Every merged batch's changes: ``batch``, ``sign`` and the silver row."""
        tables = [v for t, v in snapshots.current(self.spark, self.root).items() if t.startswith("changes/")]
        return self.spark.read.parquet(*sorted({f"{self.root}/{v.folder}" for v in tables}))

    def status_summary(self, after: int | None = None) -> DataFrame:
        """As the gold table of that name, from the kept sums, or as it was after a batch, from the changes up to it."""
        sums = (snapshots.read(self.spark, self.root, "sums", "status") if after is None
                else _status_sums(self.changes().where(F.col("batch") <= after)).where("users != 0"))
        return sums.where("status is not null").select(
            "status", F.col("users").alias("user_count"), (F.col("ages") / F.col("users")).alias("avg_age"),
            F.try_divide(F.col("salaries").cast("double"), F.col("paid")).alias("avg_salary"))

    def time_analytics(self, after: int | None = None) -> DataFrame:
        """As the gold table of that name, exact medians included; from the same sources as the status summary."""
        return monthly_from_histogram(snapshots.read(self.spark, self.root, "sums", "months") if after is None
                                      else _month_sums(self.changes().where(F.col("batch") <= after)).where("users != 0"))


def _status_sums(changes: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return changes.groupBy("status").agg(F.sum(sign).alias("users"), F.sum(sign * F.col("age")).alias("ages"),
                                         F.sum(F.when(F.col("salary").isNotNull(), sign).otherwise(0)).alias("paid"),
                                         F.coalesce(F.sum(sign * F.col("salary")), F.lit(0)).alias("salaries"))


def _month_sums(changes: DataFrame) -> DataFrame:
    """Active users by month and salary; a month has no more salaries than the clamp range."""
    day = F.to_date("signup_date", "yyyy-MM-dd")
    return (changes.where(F.col("status") == ACTIVE)
            .groupBy(F.year(day).alias("signup_year"), F.month(day).alias("signup_month"), "salary")
            .agg(F.sum("sign").alias("users"), F.sum(F.col("sign") * F.col("age")).alias("age_sum")))


def monthly_from_histogram(hist: DataFrame) -> DataFrame:
    """Monthly report from (year, month, salary, users, age_sum) rows; exact interpolated median.

    The median reads the salary histogram of each month: one row per distinct
    salary, bounded by the clamp range, ranked by a window within the month.
    """
    month = ["signup_year", "signup_month"]
    s, n = F.col("salary"), F.col("users")
    known = hist.where(s.isNotNull())
    w = Window.partitionBy(*month).orderBy("salary").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(n).over(Window.partitionBy(*month))
    ranked = known.withColumns({"_cum": F.sum(n).over(w), "_total": total})
    lo_pos = F.floor((F.col("_total") + 1) / 2)
    hi_pos = F.floor(F.col("_total") / 2) + 1

    def covers(pos):
        return (F.col("_cum") - n < pos) & (F.col("_cum") >= pos)

    medians = (ranked.groupBy(*month).agg(
        F.max(F.when(covers(lo_pos), s)).alias("_lo"), F.max(F.when(covers(hi_pos), s)).alias("_hi"))
        .select(*month, ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median_salary")))
    sums = hist.groupBy(*month).agg(
        F.sum(n).alias("user_count"), F.sum("age_sum").alias("_a"),
        F.sum(F.when(s.isNotNull(), s * n)).alias("_s"), F.sum(F.when(s.isNotNull(), n)).alias("_k"))
    return (sums.join(medians, month, "left")
            .select(F.col("signup_year").cast("int"), F.col("signup_month").cast("int"), "user_count",
                    (F.col("_a") / F.col("user_count")).alias("avg_age"),
                    F.try_divide(F.col("_s").cast("double"), F.col("_k")).alias("avg_salary"),
                    "median_salary"))


def backfill(spark: SparkSession, landed: DataFrame, root: str, since: str = BACKFILL_SINCE) -> SilverLedger:
    """Merge the rows landed from ``since`` on as batch 0, then the older ones file by file, newest first."""
    ledger, bronze = SilverLedger(spark, root), bronze_source.with_replays(landed)
    recent = F.col("ingested_at") >= F.lit(since).cast("timestamp_ntz")
    ledger.merge(0, bronze.where(recent))
    older = bronze.where(~recent)
    number = F.row_number().over(Window.orderBy(F.desc("first"))).cast("bigint")        # a row for each file
    files = lake.stored(older.groupBy("file_id").agg(F.min("row_id").alias("first")).select("file_id", number.alias("batch")), "files")
    ledger.merge_all(list(range(1, files.count() + 1)), older.join(F.broadcast(files), "file_id"))
    return ledger


def silver_backfill_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load older bronze files after newer ones, and list the silver rows that every file adds or takes back."""
    return backfill(spark, bronze_source.landed_rows(spark, tables_dir), lake.new_run_dir(spark, "ledger")).changes()
