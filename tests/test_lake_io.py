"""Lake reads: recursive prefix loads, layer listings and arrival order of outside CSV files.

Files written here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakelayers.plans import refresh, silver
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake

HEADER = "name,email,phone,age,salary,address,signup_date,status\n"


def _row(i, email):
    return f"P{i},{email},5551234567,30,10,1 Main St,2021-01-02,active\n"


def test_prefix_load_reads_nested_folders_and_listing_stays_flat(spark, tmp_path):
    (tmp_path / "bronze" / "2025" / "10").mkdir(parents=True)
    (tmp_path / "bronze" / "2025" / "10" / "a.csv").write_text(HEADER + _row(1, "a@x.com"))
    (tmp_path / "bronze" / "b.csv").write_text(HEADER + _row(2, "b@x.com") + _row(3, "NA"))
    (tmp_path / "bronze" / "empty.csv").write_text("")
    (tmp_path / "bronze" / "marker").mkdir()
    loaded = lake.read_prefix(spark, str(tmp_path / "bronze"))
    assert sorted(r["name"] for r in loaded.collect()) == ["P1", "P2", "P3"]
    assert loaded.where(F.col("email") == "NA").count() == 1  # text as stored; null words are a later step
    listed = {r["path"].rsplit("/", 1)[-1]: r["size_bytes"] for r in lake.list_layer(spark, str(tmp_path), "bronze").collect()}
    assert listed == {"b.csv": len(HEADER) + 2 * len(_row(2, "b@x.com")) - len("b@x.com") + len("NA"), "empty.csv": 0}


def test_arrival_order_is_file_order_at_any_split_size(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    emails = ["hot@x.com" if i % 3 == 0 else f"u{i}@x.com" for i in range(3000)]
    (folder / "part-0.csv").write_text(HEADER + "".join(_row(i, emails[i]) for i in range(1500)))
    (folder / "part-1.csv").write_text(HEADER + "".join(_row(i, emails[i]) for i in range(1500, 3000)))
    results = []
    for split in ("4096", "134217728"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            df = bronze_source.read_bronze_csv(spark, str(folder))
            ids = [(r["row_id"], r["name"]) for r in df.select("row_id", "name").collect()]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(ids) == [(i, f"P{i}") for i in range(3000)]
        hot = silver.clean(df).where(F.col("email") == "hot@x.com").first()
        results.append(hot["name"])
    assert results == ["P0", "P0"]


def test_files_with_other_headers_stop_the_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + _row(1, "a@x.com"))
    (tmp_path / "b.csv").write_text(HEADER.replace("name,email", "email,name") + _row(2, "b@x.com"))
    with pytest.raises(Exception, match="header"):
        bronze_source.read_bronze_csv(spark, str(tmp_path)).collect()


def test_silver_from_dated_folders_takes_the_first_file(spark, tmp_path):
    for day, number in (("02", 1), ("01", 2)):
        (tmp_path / "in" / day).mkdir(parents=True)
        (tmp_path / "in" / day / "users.csv").write_text(HEADER + f'"P, {number}\n",a@x.com,5551234567,30,,"1 ""Main"" St",2021-01-02,active\n')
    found = refresh.silver_from_csv(spark, str(tmp_path / "in"), str(tmp_path / "lake"))
    assert [tuple(r) for r in found.collect()] == [
        ("P, 2", "a@x.com", "(555) 123-4567", 30, None, '1 "Main" St', "2021-01-02", "Active")]
