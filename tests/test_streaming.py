"""Streams give the batch answer at any batch size and across restarts."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakelayers.plans import silver
from lakelayers.sources import bronze as bronze_source
from lakelayers.streaming import landing, upsert, windows
from lakelayers.streaming.source import record_stream, run_to_end, without_replays


def _split(spark, small_dir, folder, parts=5):
    """Write the landed rows as ``parts`` files in row_id order, one write per file."""
    landed = bronze_source.landed_rows(spark, small_dir)
    bounds = landed.approxQuantile("row_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("row_id") >= lo)
        if hi is not None:
            cond = cond & (F.col("row_id") < hi)
        landed.where(cond).coalesce(1).write.mode("append").parquet(folder)
    return landed.schema


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_landing_is_exactly_once_across_restarts(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    schema = _split(spark, small_dir, src)
    table, ck = str(tmp_path / "bronze"), str(tmp_path / "ck")
    landing.land(record_stream(spark, src, schema, max_files_per_trigger=2), table, ck)
    landing.land(record_stream(spark, src, schema, max_files_per_trigger=1), table, ck)
    got = spark.read.parquet(table).select(*landing.BRONZE_COLUMNS)
    assert _same(got, bronze_source.bronze_ingest(spark, small_dir).select(*landing.BRONZE_COLUMNS))


def test_upsert_stream_equals_batch_silver(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    schema = _split(spark, small_dir, src)
    root = str(tmp_path / "silver")
    handler = upsert.run_silver_stream(spark, record_stream(spark, src, schema, max_files_per_trigger=1), root)
    # restart on the same checkpoint: nothing is merged twice
    handler = upsert.run_silver_stream(spark, record_stream(spark, src, schema, max_files_per_trigger=1), root)
    landed = bronze_source.with_replays(bronze_source.landed_rows(spark, small_dir))
    assert _same(handler.store.silver(), silver.clean(landed))
    assert _same(handler.store.rejects(), silver.rejects(landed).select(*handler.store.rejects().columns))


def test_report_stream_equals_batch_gold(spark, small_dir, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "reports")
    schema = _split(spark, small_dir, src)
    for _ in range(2):      # the second run is a restart, which merges nothing twice
        handler = upsert.run_report_stream(spark, record_stream(spark, src, schema, max_files_per_trigger=2), root)
    landed = bronze_source.with_replays(bronze_source.landed_rows(spark, small_dir))
    from lakelayers.plans import gold
    want = gold.status_summary(silver.clean(landed))
    got = handler.status_summary().select(*want.columns)
    assert sorted((r[0], r[1], round(r[2], 6), round(r[3], 6)) for r in got.collect()) == \
        sorted((r[0], r[1], round(r[2], 6), round(r[3], 6)) for r in want.collect())
    want_m = gold.time_analytics(gold.active_users(silver.clean(landed)))
    got_m = handler.time_analytics().select(*want_m.columns)
    def norm(df):
        return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())

    assert norm(got_m) == norm(want_m)


def test_export_windows_do_not_depend_on_batch_size(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    schema = _split(spark, small_dir, src, parts=4)
    results = []
    for per_batch in (1, 4):
        root = str(tmp_path / f"w{per_batch}")
        handler = windows.ExportWindows(spark, root)
        q = run_to_end(without_replays(record_stream(spark, src, schema, max_files_per_trigger=per_batch))
                       .writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/ck"))
        final = handler.finish(q.lastProgress["batchId"])
        assert final.groupBy("window_start").count().where("count > 1").count() == 0
        results.append(sorted(map(tuple, final.collect())))
    assert results[0] == results[1]
    late = windows.late_rows(bronze_source.landed_rows(spark, small_dir)).select("row_id")
    kept = (bronze_source.bronze_ingest(spark, small_dir).join(late, "row_id", "left_anti")
            .where(F.col("exported_at").isNotNull()))
    assert sum(r[2] for r in results[0]) == kept.count()


def test_hourly_intake_counts_emails_as_stored(spark, small_dir, tmp_path):
    rows = bronze_source.landed_rows(spark, small_dir).orderBy("row_id").limit(4)
    hour = F.lit("2025-07-01 10:05:00").cast("timestamp_ntz")
    odd = F.element_at(F.lit(["NA", "null", "a@example.com", "NA"]), F.row_number().over(Window.orderBy("row_id")))      # null words of CSV files
    rows.withColumns({"email": odd, "ingested_at": hour}).coalesce(1).write.parquet(str(tmp_path / "user_records.parquet"))
    got = windows.stream_hourly_intake(spark, str(tmp_path)).collect()
    assert [(r["rows"], r["emails"]) for r in got] == [(4, 3)]


def test_prefix_maximum_over_many_ranges_equals_a_running_maximum(spark):
    from lakelayers.streaming.windows import prefix_max_before
    values = [(i * 7 % 101 if i % 5 else None) for i in range(300)]
    df = spark.createDataFrame([(i * 3, v) for i, v in enumerate(values)], "row_id long, v long").repartition(5)
    got = {r["row_id"] // 3: r["m"] for r in prefix_max_before(df, "row_id", "v", "m", rows_per_range=20).collect()}
    assert got == {i: max((v for v in values[:i] if v is not None), default=None) for i in range(300)}


def test_ranges_hold_many_rows_however_far_apart_their_ids_are(spark):
    from lakelayers.operators.ranges import in_ranges, range_count
    sparse = spark.range(1000).select((F.col("id") * 12_345_678_901).alias("row_id"))
    got = in_ranges(sparse, "row_id", range_count(1000, 100)).groupBy("_range").agg(F.min("row_id").alias("a"), F.max("row_id").alias("z")).orderBy("_range").collect()
    assert 5 <= len(got) <= 10 and all(x["z"] < y["a"] for x, y in zip(got, got[1:], strict=False))
