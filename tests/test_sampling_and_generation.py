"""Exact sampling, copy injection, defect rates and the generator's laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakelayers.operators.sampling import draw, number_rows, smallest_k
from lakelayers.plans import synthetic


def test_smallest_k_is_exact_and_matches_brute_force(spark):
    df = spark.range(50_000).withColumnRenamed("id", "row_id").withColumn("_u", draw(5, "t", "row_id"))
    got = {r["row_id"] for r in smallest_k(df, 1234, "_u", "row_id").collect()}
    rows = [(r["_u"], r["row_id"]) for r in df.collect()]
    want = {i for _, i in sorted(rows)[:1234]}
    assert got == want


def test_smallest_k_narrows_through_several_levels(spark, monkeypatch):
    from lakelayers.operators import sampling
    monkeypatch.setattr(sampling, "RANK_LIMIT", 10)
    df = spark.range(20_000).withColumnRenamed("id", "row_id").withColumn("_u", draw(9, "t", "row_id"))
    got = {r["row_id"] for r in smallest_k(df, 777, "_u", "row_id").collect()}
    want = {i for _, i in sorted((r["_u"], r["row_id"]) for r in df.collect())[:777]}
    assert got == want


def test_sample_is_the_same_at_any_partitioning(spark, small_dir):
    from lakelayers.sources import bronze as bronze_source
    bronze = bronze_source.bronze_ingest(spark, small_dir)
    a = {r["row_id"] for r in synthetic.sample(bronze.repartition(3), 100, seed=4).collect()}
    b = {r["row_id"] for r in synthetic.sample(bronze.repartition(11), 100, seed=4).collect()}
    c = {r["row_id"] for r in synthetic.sample(bronze, 100, seed=5).collect()}
    assert a == b and len(a) == 100 and a != c
    assert synthetic.sample(bronze, 10**9).count() == bronze.count()


def test_number_rows_is_consecutive(spark):
    df = spark.range(30_000).withColumnRenamed("id", "row_id").withColumn("_u", draw(3, "n", "row_id"))
    numbered = number_rows(df, "_u", "row_id", start=100)
    got = sorted((r["_n"], r["_u"], r["row_id"]) for r in numbered.collect())
    assert [g[0] for g in got] == list(range(100, 30_100))
    assert [(g[1], g[2]) for g in got] == sorted((g[1], g[2]) for g in got)


def test_inject_copies_repeats_distinct_rows_under_new_ids(spark, small_dir):
    from lakelayers.sources import bronze as bronze_source
    bronze = bronze_source.bronze_ingest(spark, small_dir)
    n, top = bronze.count(), bronze.agg(F.max("row_id")).first()[0]
    out = synthetic.add_copies(bronze, seed=3)
    copies = out.where(F.col("copied_from").isNotNull())
    assert copies.count() == n * 5 // 100
    assert copies.select("copied_from").distinct().count() == copies.count()
    assert copies.where(F.col("row_id") <= top).count() == 0
    joined = copies.alias("c").join(bronze.alias("b"), F.col("c.copied_from") == F.col("b.row_id"))
    for c in synthetic.DATA_COLUMNS:
        assert joined.where(~F.col(f"c.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0


def test_generated_rows_follow_the_laws_and_rates(spark):
    df = synthetic.generate(spark, 1, 100_000, 5_000, 42, dt.date(2025, 8, 31)).cache()
    assert df.count() == 105_000
    assert sorted(r[0] for r in df.select("row_id").collect()) == list(range(105_000))
    orig = df.where(F.col("row_id") < 100_000)

    def rate(cond):
        return orig.where(cond).count() / 100_000

    assert abs(rate(F.col("name").isNull()) - 0.03) < 0.01
    assert abs(rate(F.col("phone").rlike(r"^[0-9]{10}$")) - 0.2) < 0.01
    assert abs(rate(F.col("age") == "unknown") - 0.05) < 0.01
    assert abs(rate(F.col("address") == "   ") - 0.2) < 0.01
    assert abs(rate(F.col("signup_date").contains("/")) - 0.1) < 0.01
    for value, w in synthetic.STATUS_WEIGHTS:
        assert abs(rate(F.col("status") == value) - w / 25.5) < 0.01
    assert orig.where(~F.col("phone").rlike(r"^(\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{10})$")).count() == 0
    ages = orig.where(F.col("age") != "unknown").select(F.col("age").cast("int").alias("a"))
    assert ages.where((F.col("a") < 0) | (F.col("a") > 150)).count() == 0
    sal = orig.select(F.col("salary").cast("int").alias("s"))
    assert sal.where((F.col("s") < -5000) | (F.col("s") > 50000)).count() == 0
    iso = orig.where(~F.col("signup_date").contains("/")).select(F.to_date("signup_date").alias("d"))
    assert iso.where((F.col("d") > F.lit("2025-08-31")) | (F.col("d") < F.lit("2020-08-31"))).count() == 0
    copies = df.where(F.col("row_id") >= 100_000).drop("row_id").alias("c")
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"o.{c}")) for c in synthetic.DATA_COLUMNS]
    assert copies.join(orig.drop("row_id").alias("o"), same, "left_anti").count() == 0
    again = synthetic.generate(spark, 1, 1000, 10, 42, dt.date(2025, 8, 31))
    first = synthetic.generate(spark, 1, 1000, 10, 42, dt.date(2025, 8, 31))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    df.unpersist()


def test_defect_and_status_rates(spark):
    rows = spark.range(20_000).select(F.col("id").alias("row_id"))
    drawn = synthetic.status_draw(rows, seed=2)
    counts = {r["status"]: r["count"] for r in drawn.groupBy("status").count().collect()}
    for value, w in synthetic.STATUS_WEIGHTS:
        assert abs(counts[value] / 20_000 - w / 25.5) < 0.01
    silver = spark.range(20_000).select(
        F.concat(F.lit("u"), F.col("id").cast("string"), F.lit("@x.com")).alias("email"),
        F.lit("Ana").alias("name"), F.lit("(555) 123-4567").alias("phone"), F.lit(30).cast("bigint").alias("age"),
        F.lit(10).cast("bigint").alias("salary"), F.lit("1 Main St").alias("address"),
        F.lit("2021-03-04").alias("signup_date"), F.lit("Active").alias("status"))
    d = synthetic.dirty(silver, seed=8)

    def rate(cond):
        return d.where(cond).count() / 20_000

    assert abs(rate(F.col("name").isNull()) - 0.03) < 0.01
    assert abs(rate(F.col("phone") == "5551234567") - 0.2) < 0.01
    assert abs(rate(F.col("signup_date") == "4/3/2021") - 0.1) < 0.01


def test_samples_are_filters_of_their_source(spark, small_dir):
    from lakelayers.sources import bronze as bronze_source
    landed = bronze_source.landed_rows(spark, small_dir)
    files = set(landed.inputFiles())
    assert set(synthetic.sample(bronze_source.ingest(landed), 50).inputFiles()) == files
    assert set(synthetic.add_copies(bronze_source.ingest(landed), 50).inputFiles()) == files


def test_requests_name_their_files_and_rejects_keep_a_reason(spark, tmp_path):
    day = dt.date(2025, 8, 31)
    requests = spark.createDataFrame([(1, "users/a b", 5, 2, 3, day), (2, "users/a b", 4, None, 3, day), (3, None, 3, 0, None, day), (4, "bad", 0, 0, 1, day)],
                                     "request_id long, file_name string, num_records long, num_duplicates long, random_key long, as_of date")
    got = synthetic.generate_requests(spark, requests, str(tmp_path / "out"))
    assert {r["request_id"]: r["count"] for r in got.groupBy("request_id").count().collect()} == {1: 7, 2: 4, 3: 3}
    assert len(list((tmp_path / "out" / "request_id=1").iterdir())) == 1
    assert [(r["request_id"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "out_rejected")).collect()] == [(4, "num_records")]
