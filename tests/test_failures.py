"""The gates stop a run with a clear error, and writes are idempotent.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakelayers.plans import gold, refresh, silver, synthetic
from lakelayers.sources import snapshots
from lakelayers.sources.bronze import DATA_COLUMNS

ROW = ("Ana", "a@example.com", "5551234567", "30", "10", "1 Main St", "2021-01-02", "active")


def _bronze(spark, rows, columns=DATA_COLUMNS):
    schema = "row_id bigint, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)


def test_missing_bronze_column_is_named(spark):
    cols = [c for c in DATA_COLUMNS if c != "phone"]
    df = _bronze(spark, [tuple(v for v, c in zip(ROW, DATA_COLUMNS) if c != "phone")], cols)
    with pytest.raises(ValueError, match="phone"):
        silver.clean(df)


def test_extra_column_reaches_silver_and_active_users(spark):
    df = _bronze(spark, [ROW]).withColumn("source_system", F.lit("crm"))
    s = silver.clean(df)
    assert "source_system" in s.columns
    assert "source_system" in gold.active_users(s).columns


def test_named_row_with_null_email_fails_the_job(spark):
    df = _bronze(spark, [ROW, ("Bo", None, *ROW[2:])])
    with pytest.raises(Exception, match="null email"):
        silver.clean(df).collect()
    assert silver.clean(df, on_null_email="drop").count() == 1


def test_nameless_row_with_null_email_is_dropped_quietly(spark):
    df = _bronze(spark, [ROW, (None, None, *ROW[2:])])
    assert silver.clean(df).count() == 1


def test_non_integer_salary_fails(spark):
    df = _bronze(spark, [(*ROW[:4], "12.5", *ROW[5:])])
    with pytest.raises(Exception, match="salary"):
        silver.clean(df).collect()


def test_empty_silver_fails(spark, tmp_path):
    empty = spark.createDataFrame([], "email string, age bigint, salary bigint, signup_date string, status string")
    with pytest.raises(ValueError, match="silver is empty"):
        gold.refresh(spark, empty, str(tmp_path / "gold"))
    assert not (tmp_path / "gold").exists()


def test_no_active_user_names_active_users_and_writes_nothing(spark, tmp_path):
    s = spark.createDataFrame([("a@x.com", 30, 1, "2021-01-01", "Inactive")],
                              "email string, age bigint, salary bigint, signup_date string, status string")
    with pytest.raises(ValueError, match="active_users"):
        gold.refresh(spark, s, str(tmp_path / "gold"))
    assert not (tmp_path / "gold").exists()


def test_all_active_aged_18_names_demographic_analytics(spark, tmp_path):
    s = spark.createDataFrame([("a@x.com", 18, 1, "2021-01-01", "Active")],
                              "email string, age bigint, salary bigint, signup_date string, status string")
    with pytest.raises(ValueError, match="demographic_analytics"):
        gold.refresh(spark, s, str(tmp_path / "gold"))


def test_generator_rejects_invalid_sizes(spark):
    for n, d in [(0, 0), (-1, 0), ("10", 0), (5, -1), (5, 6)]:
        with pytest.raises(ValueError):
            synthetic.generate(spark, 1, n, d, 1, "2025-01-01")


def test_lake_refresh_is_idempotent(spark, small_dir, tmp_path):
    from lakelayers.sources import bronze as bronze_source
    landed = bronze_source.landed_rows(spark, small_dir)
    root = str(tmp_path / "lake")
    first = sorted(tuple(r) for r in refresh.refresh_lake(spark, landed, root).collect())
    gold_first = sorted(tuple(r) for r in snapshots.read(spark, root, "gold", "time_analytics").collect())
    second = sorted(tuple(r) for r in refresh.refresh_lake(spark, landed, root).collect())
    gold_second = sorted(tuple(r) for r in snapshots.read(spark, root, "gold", "time_analytics").collect())
    assert first == second and gold_first == gold_second
    assert [r[1] for r in first if r[0] == "gold"] and len(first) == 7


def test_gold_csv_is_sorted_by_keys(spark, small_dir, tmp_path):
    from lakelayers.sources import bronze as bronze_source
    root = str(tmp_path / "lake")
    refresh.refresh_lake(spark, bronze_source.landed_rows(spark, small_dir), root)
    import glob
    files = glob.glob(f"{root}/gold/time_analytics/*/part-*.csv")
    assert len(files) == 1
    keys = [tuple(int(x.strip('"')) for x in line.split(",")[:2]) for line in open(files[0]).read().splitlines()[1:]]
    assert keys == sorted(keys)


def test_failed_stage_leaves_later_layers_unwritten_and_rerun_needs_no_cleanup(spark, small_dir, tmp_path):
    from lakelayers.sources import bronze as bronze_source
    root = tmp_path / "lake"
    landed = bronze_source.landed_rows(spark, small_dir)
    with pytest.raises(ValueError, match="phone"):
        refresh.refresh_lake(spark, landed.drop("phone"), str(root))
    assert not (root / "silver").exists() and not (root / "gold").exists()
    # silver that has no active user: silver is written, gold stops before writing any table, and nothing is published
    quiet = landed.withColumn("status", F.lit("inactive"))
    with pytest.raises(ValueError, match="active_users"):
        refresh.refresh_lake(spark, quiet, str(root))
    assert (root / "silver").exists() and not (root / "gold").exists() and not snapshots.current(spark, str(root))
    done = {(r[0], r[1]) for r in refresh.refresh_lake(spark, landed, str(root)).collect()}
    assert ("gold", "exec_dashboard") in done and (root / "gold" / "exec_dashboard").exists()
