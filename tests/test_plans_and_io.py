"""Physical plans stay scalable, and CSV round trips keep text exactly.

Values written here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from lakelayers.plans import gold, synthetic
from lakelayers.plans.silver import silver_from_tables
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_has_one_exchange_trimmed_before_it(spark, small_dir):
    plan = _plan(silver_from_tables(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gold_filter_reaches_the_parquet_scan(spark, small_dir, tmp_path):
    path = str(tmp_path / "silver")
    silver_from_tables(spark, small_dir).write.parquet(path)
    active = gold.active_users(spark.read.parquet(path))
    plan = _plan(active)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Active)]" in plan
    yearly = _plan(gold.yearly_growth(spark.read.parquet(path)))
    assert "ReadSchema: struct<signup_date:string>" in yearly


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    odd = [(1, 7, "  Ana  Lima ", 'a"b@x.com', "NA", "   ", "", "a, b\nc\r\nd", "\t", "null")]
    schema = "row_id bigint, file_id bigint, " + ", ".join(f"{c} string" for c in bronze_source.DATA_COLUMNS)
    df = spark.createDataFrame(odd + [(2, 7, None, "x@y.com", None, None, None, None, None, None)], schema)
    back = synthetic.csv_roundtrip(spark, df, str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    again = synthetic.csv_roundtrip(spark, df, str(tmp_path / "csv"))
    assert again.count() == 2


def test_odd_tables_round_trip(spark, odd_dir, tmp_path):
    bronze = bronze_source.bronze_ingest(spark, odd_dir)
    cols = ["row_id", "file_id", *bronze_source.DATA_COLUMNS]
    back = synthetic.csv_roundtrip(spark, bronze, str(tmp_path / "csv"))
    assert back.count() == bronze.count()
    pairs = back.alias("g").join(bronze.alias("w"), "row_id")
    same = F.lit(True)
    for c in cols[1:]:
        same = same & F.col(f"g.{c}").eqNullSafe(F.col(f"w.{c}"))
    assert pairs.count() == bronze.count()
    assert pairs.where(~same).count() == 0


def test_shared_dir_prefers_the_session_setting(spark):
    assert "checkpoints" in lake.shared_dir(spark)
