"""Published tables survive failed loads, loads resume where they failed, and every refresh is on record.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakelayers.plans import gold, loads, refresh
from lakelayers.sources import snapshots
from lakelayers.sources.bronze import DATA_COLUMNS

LANDED = "row_id bigint, file_id bigint, ingested_at timestamp_ntz, exported_at timestamp_ntz, " + ", ".join(f"{c} string" for c in DATA_COLUMNS)


def landed(spark, *users: tuple[int, str, str, str]):
    """Rows of ``month, email, salary, status``."""
    return spark.createDataFrame(
        [(i, 1, datetime(2025, month, 20), None, "Ana", email, "5551234567", "30", salary, "1 Main St", "2021-01-02", status)
         for i, (month, email, salary, status) in enumerate(users)], LANDED)


def emails(spark, root: str) -> list[str]:
    return sorted(r["email"] for r in snapshots.read(spark, root, "silver", "silver_users").collect())


def test_a_failed_load_leaves_the_last_tables_readable(spark, tmp_path):
    root = str(tmp_path)
    refresh.refresh_lake(spark, landed(spark, (1, "a@x.com", "10", "active")), root)
    before = snapshots.current(spark, root)
    for bad in (landed(spark, (1, "b@x.com", "12k", "active")), landed(spark, (1, "b@x.com", "10", "pending"))):
        with pytest.raises(Exception, match="salary|active_users"):
            refresh.refresh_lake(spark, bad, root)
        assert snapshots.current(spark, root) == before and emails(spark, root) == ["a@x.com"]
        assert [r["signup_year"] for r in snapshots.read(spark, root, "gold", "exec_dashboard").collect()] == ["2021"]


def test_readers_keep_the_version_they_began_with(spark, tmp_path):
    root = str(tmp_path)
    old = snapshots.replace(spark.range(3), root, "silver", "numbers")
    new = snapshots.replace(spark.range(5), root, "silver", "numbers")
    assert (old.count(), new.count(), snapshots.read(spark, root, "silver", "numbers").count()) == (3, 5, 5)
    assert snapshots.current(spark, root)["silver/numbers"].rows == 5
    assert snapshots.write(spark.range(0), root, "silver", "none").rows == 0
    with pytest.raises(ValueError, match="silver/none"):
        snapshots.read(spark, root, "silver", "none")


def test_records_written_at_once_are_all_kept(spark, tmp_path):
    folder, other_run = str(tmp_path / "log"), []

    def make(last):
        if not other_run:       # another run adds a record between reading and writing
            other_run.append(snapshots.add_record(spark, folder, lambda last: {**(last or {}), "theirs": 1}))
        return {**(last or {}), "ours": 1}
    assert snapshots.add_record(spark, folder, make) == {"theirs": 1, "ours": 1} == snapshots.last_record(spark, folder)


def test_a_load_resumes_at_the_failed_stage(spark, tmp_path):
    root, cleaned = str(tmp_path), []

    def rows():
        cleaned.append(1)
        return loads.landed_until(landed(spark, (1, "a@x.com", "10", "active")), date(2025, 1, 1))

    def stop(tables):
        raise RuntimeError("lost")
    stages = {"silver": loads.clean_stage(root, rows), "gold": loads.gold_stage(spark, root)}
    first = loads.run_load(spark, root, "a load/1", {**stages, "gold": stop})
    assert (first.first, first.failed) == ("silver", "gold") and "lost" in first.error and not snapshots.current(spark, root)
    second = loads.run_load(spark, root, "a load/1", stages)
    assert (second.first, second.failed, cleaned) == ("gold", None, [1]) and emails(spark, root) == ["a@x.com"]
    assert loads.run_load(spark, root, "a load/1", stages).first == "silver" and len(cleaned) == 2


def test_history_has_failed_refreshes_and_replaces_repeated_ones(spark, tmp_path):
    rows = landed(spark, (1, "a@x.com", "10", "pending"), (2, "b@x.com", "10", "active"), (4, "c@x.com", "10", "active"), (4, "c@x.com", "10", "active"))
    for _ in range(2):
        got = loads.refresh_history(spark, rows, str(tmp_path)).where("table_name = 'active_users'").orderBy("month").collect()
        assert [tuple(r) for r in got] == [(date(2025, 1, 1), "active_users", 1, None, None), (date(2025, 2, 1), "active_users", 2, 1, None),
                                           (date(2025, 4, 1), "active_users", 3, 2, 100.0)]
        assert snapshots.read(spark, str(tmp_path), "gold", "refresh_history").count() == 3 * len(gold.GOLD_TABLES)
    loads.refresh_history(spark, rows.where(F.month("ingested_at") == 2), str(tmp_path))
    assert snapshots.read(spark, str(tmp_path), "gold", "refresh_history").count() == 3 * len(gold.GOLD_TABLES)


def test_every_request_runs_by_itself(spark, tmp_path):
    day = date(2025, 6, 1)
    requests = [(1, "same name", 300, 20, 5, day), (2, "same name", 200, None, 6, day), (3, "one", 1, 0, 7, day), (4, "none", 0, 0, 8, day), (5, "many", 5, 6, 9, day)]
    frame = spark.createDataFrame(requests, "request_id bigint, file_name string, num_records bigint, num_duplicates bigint, random_key bigint, as_of date")
    got = {r["request_id"]: r for r in loads.run_requests(spark, frame, str(tmp_path)).collect()}
    assert [(r["path"], r["bronze_rows"], r["gold_tables"], r["failed_stage"]) for r in (got[1], got[2])] == [
        ("bronze/same name.csv", 320, 6, None), ("bronze/same name.csv", 200, 6, None)]
    assert all(0 < got[i]["silver_rows"] <= n for i, n in ((1, 300), (2, 200))) and got[3]["failed_stage"] in (None, "gold")
    assert [tuple(got[i])[1:] for i in (4, 5)] == [(None, None, None, 0, "bronze")] * 2
    assert spark.read.csv(f"{tmp_path}/bronze/same name.csv", header=True, multiLine=True).count() == 200
    assert {r["reason"] for r in snapshots.read(spark, str(tmp_path), "bronze", "rejected_requests").collect()} == {"num_records", "num_duplicates"}
    assert emails(spark, f"{tmp_path}/requests/1") != emails(spark, f"{tmp_path}/requests/2")
