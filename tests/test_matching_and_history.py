"""The matcher against withheld judgments and planted people; versions, audits and recalls against plain Python."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lakelayers.plans import history, matching
from lakelayers.plans import silver as silver_plan
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import snapshots

LANDED = ("row_id long, file_id long, ingested_at timestamp_ntz, name string, email string, phone string, age string, "
          "salary string, address string, signup_date string, status string")
PARTNER = "record_id long, name string, email string, phone string, age string, salary string, address string, signup_date string, status string"


def landed_row(row_id: int, email: str, file_id: int = 1, name: str | None = "Ana Lima", age: str = "30", phone: str = "5550100200",
               address: str = "12 Elm Street 90210", day: int = 0) -> tuple:
    at = datetime(2025, 9, 1) + timedelta(days=day, seconds=row_id)
    return (row_id, file_id, at, name, email, phone, age, "100", address, "2024-05-06", "active")


def test_withheld_pairs_are_judged_right(spark, small_dir):
    landed, partners, labels = (bronze_source.table(spark, small_dir, t) for t in ("user_records", "partner_records", "match_labels"))
    held = F.pmod(F.xxhash64("label_id"), F.lit(2)) == 0
    pairs = matching.match_pairs(landed, partners, labels.withColumn("same_person", F.when(~held, F.col("same_person"))))
    said = F.coalesce(F.col("probability") >= matching.LIKELY, F.lit(False))
    found = {r["same_person"]: r["share"] for r in labels.where(held & F.col("same_person").isNotNull())
             .join(pairs, ["left_id", "right_id"], "left").groupBy("same_person").agg(F.avg(said.cast("int")).alias("share")).collect()}
    assert found[True] >= 0.9 and found[False] <= 0.1


def test_changed_spellings_are_found_among_many_others(spark):
    # Made-up people: the first four are listed by the partner in another spelling, the fifth shares only a name.
    users = [landed_row(1, "a@x.example", name="Dr. Søren Ødegård"), landed_row(2, "b@x.example", name="Olga Zeller", phone="9782711188"),
             landed_row(3, "c@x.example", name="Wren Müller", address="4683 Cedar Street 01661"), landed_row(4, "d@x.example", name="Tara Kowal", phone=None),
             landed_row(5, "e@x.example", name="Hugo Brandt", phone="4072212282", address="6036 Summit Terrace 52772")]
    users += [landed_row(i, f"u{i}@y.example", name=f"Person{i % 7} Other{i}", phone=f"{i:010d}", address=f"{i} Oak Road {i:05d}") for i in range(100, 600)]
    partners = [(1, "ODEGARD, SOREN", None, "5550100200", "30", None, None, None, None), (2, "Olga Zelelr", None, "6782711188", None, None, "", None, None),
                (3, "Wren Mlüler", "w@z.example", "1", "30", None, "4683 CEDAR ST 01661", None, None), (4, "Tara Kowal", "D@x.example", None, None, None, None, None, None),
                (5, "Hugo Brandt", None, "5985665106", "62", None, "9821 Elm Place 02143", None, None), (6, None, None, None, None, None, None, None, None)]
    sides = [matching.describe(spark.createDataFrame(rows, schema), key) for rows, schema, key in ((users, LANDED, "row_id"), (partners, PARTNER, "record_id"))]
    assert {tuple(r) for r in matching.candidates(*sides).collect()} == {(i, i) for i in range(1, 5)}


def test_judged_pairs_of_one_kind_are_refused(spark):
    judged = spark.createDataFrame([(True,)], "same_person boolean").select("same_person", *[F.lit(1.0).alias(f) for f in matching.FEATURES])
    with pytest.raises(ValueError, match="both"):
        matching.fit(judged)


def test_master_holds_everyone_once(spark):
    silver = spark.createDataFrame([(1, "Ana", "a@x.example", None, "Unknown"), (2, "Bo", "b@x.example", "(555) 010-0200", "Elm 1")],
                                   "row_id long, name string, email string, phone string, address string")
    partners = spark.createDataFrame([(7, "ANA", "q", "5550100300", None, None, " Oak  2", None, None), (8, "Ana", None, None, None, None, None, None, None),
                                      (9, None, None, None, None, None, None, None, None)], PARTNER)
    pairs = spark.createDataFrame([(1, 7, 0.9), (1, 8, 0.8), (2, 9, 0.4), (55, 9, 0.9)], "left_id long, right_id long, probability double")
    got = {tuple(r) for r in matching.master(silver, partners, pairs).collect()}
    assert got == {(1, 7, "Ana", "a@x.example", "(555) 010-0300", "Oak 2"), (2, None, "Bo", "b@x.example", "(555) 010-0200", "Elm 1"),
                   (None, 8, "Ana", None, None, None), (None, 9, None, None, None, None)}


@pytest.mark.parametrize("bucket_rows", [1, 3, 1000])
def test_versions_equal_a_plain_reading(spark, bucket_rows):
    ages = ["30", "30", "31", "200", "31", "30", "30.5", "40"]     # 200 is rejected and splits nothing
    rows = [landed_row(i, "a@x.example" if i % 3 else "b@x.example", age=ages[i % 8]) for i in range(40)]
    rows += [rows[4], rows[39], landed_row(50, "a@x.example", name=None), landed_row(51, "no address")]
    want = set()
    for email in ("a@x.example", "b@x.example"):
        kept = [(int(float(r[6])), r) for r in sorted(set(rows[:40])) if r[4] == email and r[6] != "200"]
        runs = [(age, [r for _, r in run]) for age, run in itertools.groupby(kept, key=lambda k: k[0])]
        ends = [run[0][2] for _, run in runs[1:]] + [None]
        want |= {(run[0][0], email, age, len(run), run[0][2], end) for (age, run), end in zip(runs, ends, strict=True)}
    got = history.versions(bronze_source.with_replays(spark.createDataFrame(rows, LANDED)), bucket_rows)
    assert {tuple(r) for r in got.select("first_row_id", "email", "age", "rows", "valid_from", "valid_to").collect()} == want


def test_first_version_is_the_silver_row(spark, odd_dir):
    landed = bronze_source.landed_rows(spark, odd_dir).where("email is not null")
    bronze = bronze_source.with_replays(landed)
    silver = silver_plan.clean(bronze, keep_source=True).withColumnRenamed("row_id", "first_row_id").drop("file_id")
    found = history.versions(bronze).select(silver.columns)
    assert silver.exceptAll(found).isEmpty()


def test_audit_adds_up(spark, small_dir):
    bronze = bronze_source.with_replays(bronze_source.landed_rows(spark, small_dir))
    rows = history.load_audit(bronze).orderBy("batch").collect()
    assert [r["batch"] for r in rows] == list(range(len(rows))) and rows[0]["file_id"] is None
    assert sum(r["admitted"] for r in rows) == silver_plan.clean(bronze).count()
    for r in rows:
        assert r["arrived"] == r["admitted"] + sum(r[reason] for reason in history.REASONS)
        assert r["emails_claimed"] == r["arrived"] - r["null_name"] - r["duplicate_email"]


def test_audit_lists_the_first_build_without_rows(spark):
    late = spark.createDataFrame([landed_row(3, "a@x.example", 9, day=60), landed_row(2, "a@x.example", 4, day=60)], LANDED)
    rows = history.load_audit(bronze_source.with_replays(late)).orderBy("batch").collect()
    assert [(r["batch"], r["file_id"], r["arrived"], r["admitted"], r["duplicate_email"]) for r in rows] == [
        (0, None, 0, 0, 0), (1, 4, 1, 1, 0), (2, 9, 1, 0, 1)]


def test_recalled_files_leave_silver_as_if_never_landed(spark, tmp_path):
    rows = [landed_row(1, "gone@x.example", 1), landed_row(2, "changed@x.example", 1), landed_row(3, "changed@x.example", 2, age="44"),
            landed_row(4, "new@x.example", 1, age="5"), landed_row(5, "new@x.example", 2), landed_row(6, "copy@x.example", 1),
            landed_row(7, "copy@x.example", 2), landed_row(8, "kept@x.example", 2)]
    files = spark.createDataFrame([(1,), (1,)], "file_id long")
    got = history.recall_files(spark.createDataFrame(rows, LANDED), files, str(tmp_path / "repaired"))
    assert {(r["email"], r["change"], r["age"]) for r in got.collect()} == {
        ("gone@x.example", "removed", None), ("changed@x.example", "replaced", 44), ("new@x.example", "added", 30)}
    assert snapshots.read(spark, str(tmp_path / "repaired"), "silver", "silver_users_repaired").count() == 4


def test_versions_move_the_rows_of_a_user_once(spark):
    rows = [landed_row(i * 5_000_000, f"u{i % 7}@x.example", age=str(20 + i % 3)) for i in range(40)]
    plan = history.versions(spark.createDataFrame(rows, LANDED))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1
