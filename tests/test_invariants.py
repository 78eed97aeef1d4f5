"""Whole-table invariants and a hot key holding a third of all rows.

Rows built here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from lakelayers.plans import columns, profiles, silver
from lakelayers.sources import bronze as bronze_source


def test_every_bronze_row_is_kept_or_quarantined_once(spark, tables_dir):
    landed = bronze_source.with_replays(bronze_source.landed_rows(spark, tables_dir))
    kept = silver.clean(landed, keep_source=True).select("row_id")
    rejected = silver.rejects(landed).select("row_id")
    all_ids = bronze_source.bronze_ingest(spark, tables_dir).select("row_id")
    assert kept.count() + rejected.count() == all_ids.count()
    assert kept.union(rejected).distinct().count() == all_ids.count()
    assert kept.join(rejected, "row_id").count() == 0


def _hot(spark, n=30_000):
    hot = F.when(F.col("id") % 3 == 0, F.lit("noreply@example.com")) \
        .otherwise(F.concat(F.lit("u"), F.col("id").cast("string"), F.lit("@example.com")))
    return spark.range(n).select(
        (F.lit(1_000_000) - F.col("id")).alias("row_id"), F.lit(1).cast("bigint").alias("file_id"),
        F.concat(F.lit("Person "), F.col("id").cast("string")).alias("name"), hot.alias("email"),
        F.lit("5551234567").alias("phone"), F.lit("30").alias("age"), F.lit("10").alias("salary"),
        F.lit("1 Main St").alias("address"), F.lit("2021-01-02").alias("signup_date"),
        F.lit("active").alias("status")).repartition(12)


def test_hot_email_keeps_its_earliest_row(spark):
    df = _hot(spark)
    first = {r["email"]: r for r in columns.keep_first_per_email(df).collect()}
    hot = first["noreply@example.com"]
    assert hot["rows"] == 10_000
    assert hot["row_id"] == 1_000_000 - 29_997
    s = silver.clean(df).where(F.col("email") == "noreply@example.com").collect()
    assert len(s) == 1 and s[0]["name"] == "Person 29997"
    report = profiles.duplicate_emails(df).collect()
    assert [(r["email"], r["rows"], r["distinct_names"]) for r in report] == [("noreply@example.com", 10_000, 10_000)]


def test_hot_email_trims_before_the_shuffle(spark):
    plan = silver.clean(_hot(spark))._jdf.queryExecution().executedPlan().toString()
    partial = [line for line in plan.splitlines() if "WindowGroupLimit" in line and "Partial" in line]
    assert len(partial) == 1 and "email" in partial[0]


def test_partitioned_silver_reads_back_as_silver(spark, small_dir, tmp_path):
    from lakelayers.plans import refresh
    s = silver.silver_from_tables(spark, small_dir)
    counts = {r["signup_year"]: r["row_count"] for r in
              refresh.publish_by_year(spark, s, str(tmp_path / "by_year")).collect()}
    back = spark.read.parquet(str(tmp_path / "by_year"))
    assert sum(counts.values()) == s.count()
    assert sorted(map(tuple, back.select(*silver.SILVER_COLUMNS).collect())) == sorted(map(tuple, s.collect()))
    assert set(back.columns) == set(silver.SILVER_COLUMNS) | {"signup_year"}


def test_incremental_merge_resumes_after_a_stop(spark, small_dir, tmp_path):
    from lakelayers.plans import incremental
    landed = bronze_source.landed_rows(spark, small_dir)
    bronze = bronze_source.with_replays(landed)
    root = str(tmp_path / "inc")
    store = incremental.SilverStore(spark, root)
    # a first run that stops after the rows landed before the cut-off
    store.merge(0, bronze.where(F.col("ingested_at") < F.lit(incremental.CUTOFF).cast("timestamp_ntz")))
    resumed = incremental.merge_by_file(spark, landed, root)
    again = incremental.merge_by_file(spark, landed, root)
    want = sorted(map(tuple, silver.clean(bronze).collect()))
    assert sorted(map(tuple, resumed.collect())) == want
    assert sorted(map(tuple, again.collect())) == want
    rejected = store.rejects().select("row_id")
    assert rejected.count() == rejected.distinct().count() == silver.rejects(bronze).count()


def test_incremental_merge_gives_silver_at_any_files_per_batch(spark, tables_dir, tmp_path):
    from lakelayers.plans import incremental
    landed = bronze_source.landed_rows(spark, tables_dir)
    want = sorted(map(tuple, silver.clean(bronze_source.with_replays(landed)).collect()))
    for per_batch in (2, 100):
        got = incremental.merge_by_file(spark, landed, str(tmp_path / f"inc{per_batch}"), files_per_batch=per_batch)
        assert sorted(map(tuple, got.collect())) == want
