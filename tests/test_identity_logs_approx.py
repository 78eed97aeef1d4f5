"""Identity clusters against a brute-force union-find, run-log parsing, approximate reports.

Rows and log lines built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakelayers.plans import approx, identity, logs, silver
from lakelayers.sources import bronze as bronze_source


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = {}
    for rid, email, phone in rows:
        e = None if email is None else email.strip().lower()
        d = "".join(ch for ch in (phone or "") if ch.isdigit())
        for k in ([f"e:{e}"] if e is not None and e != "noreply@example.com" else []) + \
                 ([f"p:{d}"] if len(d) == 10 else []):
            if k in keys:
                a, b = find(rid), find(keys[k])
                parent[max(a, b)] = min(a, b)
            else:
                keys[k] = rid
    return {rid: find(rid) for rid, _, _ in rows}


def test_clusters_match_union_find(spark):
    rows = [(1, "a@x.com", "555-000-1111"), (2, " A@X.com ", None), (3, "b@x.com", "(555) 000-1111"),
            (4, "c@x.com", "5550002222"), (5, "noreply@example.com", "5550003333"),
            (6, "noreply@example.com", None), (7, "d@x.com", "555 000 3333"), (8, "c@x.com", "123"),
            (9, "e@x.com", None), (10, "f@x.com", "5550009999"), (11, "g@x.com", "+1 555 000 9999")]
    df = spark.createDataFrame(rows, "row_id bigint, email string, phone string")
    got = {r["row_id"]: (r["cluster_id"], r["cluster_rows"]) for r in identity.clusters(df).collect()}
    want = _union_find(rows)
    sizes = {}
    for v in want.values():
        sizes[v] = sizes.get(v, 0) + 1
    assert got == {k: (v, sizes[v]) for k, v in want.items()}


def test_clusters_on_real_rows_match_union_find(spark, small_dir):
    bronze = bronze_source.bronze_ingest(spark, small_dir)
    rows = [(r["row_id"], r["email"], r["phone"]) for r in bronze.select("row_id", "email", "phone").collect()]
    got = {r["row_id"]: r["cluster_id"] for r in identity.clusters(bronze).collect()}
    # Python's strip() and isdigit() are the reference for white space and digits
    assert got == _union_find(rows)


LINES = [
    (0, 1, "continuation before any header"),
    (1, 1, "2025-07-05 08:02:13,477 - gen - INFO - Generating 100 records with 5 duplicates"),
    (2, 1, "2025-07-05 08:02:15,000 - gen - INFO - Successfully generated data to x.csv"),
    (3, 1, "2025-07-05 08:02:16,000 - store - INFO - Files listed in 'data':"),
    (4, 1, "[Path('a.csv')]"),
    (5, 1, "2025-07-05 08:02:1"),
    (6, 1, "2025-07-05 08:02:17,250 - proc - ERROR - Unexpected error: boom"),
    (7, 1, "Traceback (most recent call last):"),
    (8, 2, "2025-07-06 10:00:00,000 - main - INFO - Run finished successfully"),
    (9, 2, "2025-07-06 10:00:01,000 - main - INFO - "),
]


def test_log_entries_join_continuations(spark):
    df = spark.createDataFrame(LINES, "line_id bigint, run_id bigint, line string")
    e = {r["line_id"]: r for r in logs.parse_entries(df).collect()}
    assert sorted(e) == [0, 1, 2, 3, 6, 8, 9]
    assert e[0]["logged_at"] is None and e[0]["message"] == "continuation before any header"
    assert e[3]["message"] == "Files listed in 'data':\n[Path('a.csv')]\n2025-07-05 08:02:1"
    assert e[6]["level"] == "ERROR" and e[6]["logged_at"] == dt.datetime(2025, 7, 5, 8, 2, 17, 250000)
    assert e[9]["message"] == ""
    out = {r["run_id"]: r for r in logs.outcomes(logs.parse_entries(df)).collect()}
    assert out[1]["outcome"] == "failed" and out[1]["error"] == "Unexpected error: boom"
    assert out[2]["outcome"] == "succeeded"
    t = {(r["run_id"], r["stage"]): r["seconds"] for r in logs.timings(logs.parse_entries(df)).collect()}
    assert t[(1, "generate")] == 1.523 and t[(1, "run")] == 3.773
    heads = [(r["logger"], r["headline"], r["runs"]) for r in logs.errors(logs.parse_entries(df)).collect()]
    assert heads == [("proc", "Unexpected error", 1)]
    resume = {r["run_id"]: (r["last_layer"], r["resume_from"]) for r in
              logs.resume_points(logs.parse_entries(df)).collect()}
    assert resume == {1: ("bronze", "silver")}


def test_approximate_reports_are_within_bounds(spark, tables_dir):
    landed = bronze_source.landed_rows(spark, tables_dir)
    est = {r["day"]: r["emails"] for r in approx.distinct_emails_daily(landed).collect()}
    exact = {r["day"]: r["n"] for r in landed.groupBy(F.to_date("ingested_at").alias("day"))
             .agg(F.count_distinct("email").alias("n")).collect()}
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    s = silver.clean(bronze_source.with_replays(landed))
    deciles = approx.salary_deciles(s).collect()
    by_status = {}
    for r in deciles:
        by_status.setdefault(r["status"], []).append((r["q"], r["salary"]))
    for status, pairs in by_status.items():
        values = sorted(x for (x,) in s.where((F.col("status") == status) & F.col("salary").isNotNull())
                        .select("salary").collect())
        n = len(values)
        pairs.sort()
        assert [p[1] for p in pairs] == sorted(p[1] for p in pairs)
        for q, v in pairs:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
    shares = {r["status"]: r["share"] for r in approx.status_share_sampled(bronze_source.with_replays(landed)).collect()}
    bronze = bronze_source.bronze_ingest(spark, tables_dir)
    n = bronze.count()
    for r in bronze.groupBy("status").count().collect():
        if r["count"] / n >= 0.01:
            assert abs(shares[r["status"]] - r["count"] / n) <= 0.005


def test_forecast_is_the_least_squares_line(spark):
    import numpy as np
    from lakelayers.plans import forecast
    # made-up signup dates: 2020 and 2021 complete, 2022 with three months only
    dates = ([f"2020-{m:02d}-01" for m in range(1, 13)] * 2 + [f"2021-{m:02d}-01" for m in range(1, 13)] * 3
             + ["2022-01-01", "2022-02-01", "2022-03-01"] * 2)
    silver = spark.createDataFrame([(d,) for d in dates], "signup_date string")
    rows = {r["year"]: r for r in forecast.forecast_next_year(silver).collect()}
    years = np.array([2020, 2021, 2022])
    annual = np.array([24, 36, 6 * 12 / 3])
    slope, icpt = np.polyfit(years, annual, 1)
    assert rows[2022]["months_observed"] == 3 and rows[2022]["annualized_users"] == 24
    assert rows[2023]["is_forecast"] and abs(rows[2023]["trend_users"] - (icpt + slope * 2023)) < 1e-6


def test_approximate_median_and_heavy_domains_meet_their_bounds(spark, tables_dir):
    from lakelayers.plans import gold
    from lakelayers.functions.contact import email_domain
    s = silver.silver_from_tables(spark, tables_dir)
    active = gold.active_users(s)
    salaries = {}
    for r in active.where(F.col("salary").isNotNull()).select("signup_year", "signup_month", "salary").collect():
        salaries.setdefault((r[0], r[1]), []).append(r[2])
    for r in approx.median_salary_monthly(active).collect():
        values = sorted(salaries.get((r["signup_year"], r["signup_month"]), []))
        if not values:
            assert r["median_salary"] is None
            continue
        n, v = len(values), r["median_salary"]
        assert v in values
        lo, hi = sum(1 for x in values if x < v), sum(1 for x in values if x <= v)
        assert lo - 0.01 * n - 1 <= n / 2 <= hi + 0.01 * n + 1
    n = s.count()
    exact = {r[0]: r[1] for r in s.groupBy(email_domain(F.col("email"))).count().collect()}
    got = {r["domain"]: r["users"] for r in approx.heavy_domains(s).collect()}
    assert all(d in got for d, c in exact.items() if c >= 0.01 * n)
    assert all(exact[d] >= 0.005 * n and abs(u - exact[d]) <= 0.005 * n for d, u in got.items())
