"""File date orders with a planted order, and month comparisons against exact counts.

All rows here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime

from pyspark.sql import functions as F

from lakelayers.plans import date_order, drift
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import snapshots


def test_each_file_is_read_in_its_own_order(spark, tmp_path):
    dates = {1: ["25/3/2021", "5/3/2021", "2021-04-05", "31/4/2021"], 2: ["3/25/2021", "5/3/2021"], 3: ["5/3/2021", None],
             4: ["25/3/2021", "3/25/2021", "5/3/2021"]}
    rows = [(10 * f + i, f, "Ana", f"u{f}x{i}@example.com", None, "30", "1", None, d, "active") for f, found in dates.items() for i, d in enumerate(found)]
    bronze = spark.createDataFrame(rows, "row_id bigint, file_id bigint, " + ", ".join(f"{c} string" for c in bronze_source.DATA_COLUMNS))
    got = {r["row_id"]: (r["date_order"], r["signup_date"]) for r in date_order.apply_orders(bronze, str(tmp_path)).collect()}
    march, may = date(2021, 3, 5), date(2021, 5, 3)
    assert got == {10: ("day", date(2021, 3, 25)), 11: ("day", march), 13: ("day", None), 20: ("month", date(2021, 3, 25)), 21: ("month", may),
                   30: ("month", may), 40: ("month", date(2021, 3, 25)), 41: ("month", date(2021, 3, 25)), 42: ("month", may)}
    orders = {r["file_id"]: (r["day_first"], r["month_first"]) for r in snapshots.read(spark, str(tmp_path), "bronze", "date_orders").collect()}
    assert orders == {1: (1, 0), 2: (0, 1), 3: (0, 0), 4: (1, 1)}
    silver = {r["email"]: r["signup_date"] for r in snapshots.read(spark, str(tmp_path), "silver", "silver_users").collect()}
    assert silver["u1x1@example.com"] == "2021-03-05" and silver["u1x2@example.com"] == "2021-04-05" and silver["u2x1@example.com"] == "2021-05-03"


def test_drift_is_near_the_exact_figures(spark, small_dir):
    bronze = bronze_source.bronze_ingest(spark, small_dir)
    odd = spark.createDataFrame([(-1, datetime(2026, 2, 1), "new@example.com", None, None)], "row_id bigint, ingested_at timestamp_ntz, email string, salary string, status string")
    rows = bronze.select("row_id", "ingested_at", "email", "salary", "status").unionByName(odd)
    months = defaultdict(lambda: ([], [], Counter()))
    for r in rows.withColumn("month", F.trunc("ingested_at", "month")).collect():
        emails, salaries, _ = months[r["month"]]
        emails.append(r["email"])
        salaries += [int(r["salary"])] if r["salary"] is not None else []
    got = drift.compare_months(drift.month_summaries(rows)).collect()
    assert len(got) == len(months) * (len(months) - 1) // 2
    for r in got:
        (a, pay_a, _), (b, pay_b, _) = months[r["month_a"]], months[r["month_b"]]
        exact = len({*a, *b})
        assert (r["rows_a"], r["rows_b"]) == (len(a), len(b)) and abs(r["emails"] - exact) <= 0.05 * exact
        assert abs(r["new_emails"] - len({*b} - {*a})) <= 0.05 * exact and 0 <= r["status_shift"] <= 1
        if not pay_a or not pay_b:
            assert r["salary_shift"] is None
            continue
        shift = max(abs(sum(x <= p for x in pay_a) / len(pay_a) - sum(x <= p for x in pay_b) / len(pay_b)) for p in {*pay_a, *pay_b})
        assert abs(r["salary_shift"] - shift) <= 0.05
    small = spark.createDataFrame([(i, datetime(2025, m, 1), "e", "1", s) for i, (m, s) in enumerate([(1, "active"), (1, "ACTIVE "), (2, "active"), (2, None)])],
                                  odd.schema)
    assert drift.compare_months(drift.month_summaries(small)).first()["status_shift"] == 0.5
