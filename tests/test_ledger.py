"""The ledger equals a full rebuild after every batch, in any order of batches.

All rows here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakelayers.plans import gold, ledger, silver
from lakelayers.sources import snapshots
from lakelayers.sources.bronze import DATA_COLUMNS

BRONZE = "row_id bigint, " + ", ".join(f"{c} string" for c in DATA_COLUMNS)


def made_up_rows(seed: int, count: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(i, draw.choice(["Ana", "Bo", None]), f"u{draw.randint(0, count // 4)}@example.com", "5551234567", draw.choice(["30", "41", "unknown"]),
             draw.choice(["10", "250000", "999999", None]), "1 Main St", draw.choice(["2021-01-02", "2021-02-03", "junk"]), draw.choice(["active", "pending"]))
            for i in range(count)]


def same(a, b) -> bool:
    def rows(df):
        return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*b.columns).collect())
    return rows(a) == rows(b)


def test_every_batch_gives_what_a_rebuild_gives(spark, tmp_path):
    rows = made_up_rows(5, 240)
    kept, seen, sums = ledger.SilverLedger(spark, str(tmp_path), buckets=8), [], Counter()
    for batch, part in enumerate((rows[160:], rows[60:170], rows[:60])):      # newest first, and some rows twice
        seen += part
        kept.merge(batch, spark.createDataFrame(part, BRONZE))
        kept.merge(batch, spark.createDataFrame(rows, BRONZE))       # was merged before
        want = silver.clean(spark.createDataFrame(seen, BRONZE))
        assert same(kept.silver(), want)
        assert same(kept.status_summary(), gold.status_summary(want))
        assert same(kept.time_analytics(), gold.time_analytics(gold.active_users(want)))
    for r in kept.changes().orderBy("batch", "sign").collect():
        sums[tuple(r)[2:]] += r["sign"]
        assert sums[tuple(r)[2:]] in (0, 1)
    assert {r for r, n in sums.items() if n} == {tuple(r) for r in want.collect()}


def test_a_small_batch_leaves_other_buckets_alone(spark, tmp_path):
    kept = ledger.SilverLedger(spark, str(tmp_path), buckets=16)
    kept.merge(0, spark.createDataFrame(made_up_rows(6, 300), BRONZE))
    before = snapshots.current(spark, str(tmp_path))
    ledger.SilverLedger(spark, str(tmp_path)).merge(1, spark.createDataFrame(made_up_rows(6, 300)[:2], BRONZE).withColumn("row_id", F.col("row_id") + 900))
    after = snapshots.current(spark, str(tmp_path))
    assert sum(before[t] != after[t] for t in before if t.startswith("claims/")) <= 2 and after["changes/1"].rows == 0


def test_a_bad_salary_stops_the_batch_and_changes_nothing(spark, tmp_path):
    kept = ledger.SilverLedger(spark, str(tmp_path))
    kept.merge(0, spark.createDataFrame(made_up_rows(7, 20), BRONZE))
    before = snapshots.current(spark, str(tmp_path))
    with pytest.raises(Exception, match="salary"):
        kept.merge(1, spark.createDataFrame([(-1, "Ana", "new@example.com", None, "30", "12k", None, "2021-01-02", "active")], BRONZE))
    assert snapshots.current(spark, str(tmp_path)) == before


def test_many_files_are_one_load_that_keeps_silver_after_each(spark, tmp_path):
    rows = made_up_rows(8, 240)
    landed = (spark.createDataFrame(rows, BRONZE).withColumns({
        "row_id": F.col("row_id") * 1_000_003, "file_id": F.floor(F.col("row_id") / 30).cast("string"),
        "ingested_at": F.when(F.col("row_id") >= 180, F.lit("2025-11-01")).otherwise(F.lit("2025-08-01")).cast("timestamp_ntz")}))
    kept = ledger.backfill(spark, landed, str(tmp_path))
    assert len([p for p in (tmp_path / snapshots.SNAPSHOTS).iterdir() if p.suffix == ".json" and p.name[0] != "."]) == 2
    for batch in (0, 2, 6):
        want = silver.clean(landed.where(F.col("row_id") >= (180 - 30 * batch) * 1_000_003)).select(*silver.SILVER_COLUMNS)
        assert same(kept.silver(after=batch), want)
        assert same(kept.status_summary(after=batch), gold.status_summary(want))
        assert same(kept.time_analytics(after=batch), gold.time_analytics(gold.active_users(want)))
    assert same(kept.silver(), want) and same(kept.status_summary(), gold.status_summary(want))
