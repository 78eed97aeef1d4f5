"""Late files, part years, missing columns and long chains give the right answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakelayers.operators.components import anchored, connected_components
from lakelayers.plans import forecast, incremental, refresh, silver
from lakelayers.sources import bronze as bronze_source


def test_files_merged_in_any_order_equal_a_rebuild(spark, small_dir, tmp_path):
    landed = bronze_source.landed_rows(spark, small_dir)
    later = [r[0] for r in landed.where("ingested_at >= '2025-10-01'").select("file_id").distinct().orderBy("file_id").collect()]
    root = str(tmp_path / "store")
    incremental.merge_by_file(spark, landed.where(~F.col("file_id").isin(later[:-1])), root)
    incremental.merge_by_file(spark, landed.where(~F.col("file_id").isin(later[1:2])), root, files_per_batch=1)
    got = incremental.merge_by_file(spark, landed, root)
    want = silver.clean(bronze_source.with_replays(landed))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_missing_column_is_reported(spark, small_dir, tmp_path):
    landed = bronze_source.landed_rows(spark, small_dir).drop("phone")
    landed.write.parquet(str(tmp_path / "user_records.parquet"))
    gates = {r["gate"]: r for r in refresh.silver_quality_gates(spark, str(tmp_path)).collect()}
    assert gates["bronze_missing_columns"]["violations"] == 1
    assert not gates["bronze_missing_columns"]["passed"]


def test_half_a_year_with_stray_later_dates_is_scaled_up(spark):
    rows = [(f"{year}-{month:02d}-{day:02d}",) for year in (2022, 2023, 2024) for month in range(1, 13) for day in range(1, 21)]
    rows += [(f"2025-{month:02d}-{day:02d}",) for month in range(1, 7) for day in range(1, 21)]
    rows += [(f"2025-{month:02d}-01",) for month in range(7, 13)]
    out = {r["year"]: r for r in forecast.forecast_next_year(spark.createDataFrame(rows, "signup_date string")).collect()}
    assert abs(out[2025]["annualized_users"] - 240) < 5
    assert abs(out[2026]["trend_users"] - 240) < 10


def test_a_long_chain_is_one_component(spark):
    n = 600
    mixed = F.pmod(F.col("id") * 7919, F.lit(n))    # ids along the chain are in no order
    edges = (spark.range(n).select(mixed.alias("node"), F.array(F.col("id"), F.col("id") + 1).alias("k"))
             .select("node", F.explode("k").alias("key")))
    labels = connected_components(spark.range(n).withColumnRenamed("id", "node"), edges)
    assert [tuple(r) for r in labels.groupBy("label").count().collect()] == [(0, n)]


def test_only_records_with_several_anchors_are_searched_in_rounds(spark):
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "b"), (6, "c"), (7, "d"), (7, "e"), (8, "e")], "node long, key string")
    assert anchored(edges).where("anchor != first").isEmpty()
    linked = edges.union(spark.createDataFrame([(3, "b")], edges.schema))
    assert [tuple(r) for r in anchored(linked).where("anchor != first").collect()] == [(3, 3, 1)]
    labels = connected_components(edges.select("node").distinct(), linked)
    assert {tuple(r) for r in labels.collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 6), (7, 7), (8, 7)}
