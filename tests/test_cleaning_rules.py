"""Hand-worked bronze rows through the silver rules, and a small silver table through gold.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakelayers.functions.contact import email_is_valid, normalize_phone
from lakelayers.functions.dates import parse_mixed_date
from lakelayers.functions.numbers import bin_left_closed, bin_right_closed, coerce_whole
from lakelayers.functions.text import clean_address, clean_status, strip
from lakelayers.plans import gold, silver
from lakelayers.sources import bronze as bronze_source

BASE = {"name": "Ana Lima", "phone": "(555) 123-4567", "age": "30", "salary": "1000",
        "address": "1 Main St", "signup_date": "2021-03-04", "status": "Active"}
# (id, changes to the base row, expected change in silver or the rule that drops the row)
CASES = [
    (1, {}, {}), (2, {"email": "u1@example.com"}, "dup"), (3, {"email": "U1@example.com"}, {}),
    (4, {"name": None}, "name"), (5, {"email": "u4@example.com"}, {}), (6, {"age": "unknown"}, "age"),
    (7, {"email": "u6@example.com"}, "dup"), (8, {"name": "\t Ana  Lima "}, {"name": "Ana  Lima"}),
    (9, {"name": "   "}, {"name": ""}), (10, {"email": "u10@example"}, "email"),
    (11, {"email": " u11@example.com"}, "email"), (12, {"email": "u12@example.com\r"}, "email"),
    (13, {"phone": "555.123.4567"}, {"phone": "(555) 123-4567"}),
    (14, {"phone": "+1 555 123 4567"}, {"phone": "15551234567"}),
    (15, {"phone": None, "salary": None, "address": None}, {}),
    (16, {"age": "17"}, "age"), (17, {"age": "18"}, {}), (18, {"age": "75.9"}, {"age": 75}),
    (19, {"age": "76"}, "age"), (20, {"age": "25d"}, "age"), (21, {"salary": "-1"}, {"salary": 0}),
    (22, {"salary": "200001"}, {"salary": 200000}), (23, {"address": "   "}, {"address": "Unknown"}),
    (24, {"address": ' 2  Oak\tRd, "B" '}, {"address": '2 Oak Rd, "B"'}),
    (25, {"signup_date": "5/3/2021"}, {"signup_date": "2021-05-03"}),
    (26, {"signup_date": "13/3/2021"}, {"signup_date": "2021-03-13"}),
    (27, {"signup_date": "29/2/2020"}, {"signup_date": "2020-02-29"}),
    (28, {"signup_date": "29/2/2021"}, "date"), (29, {"signup_date": "31/4/2022"}, "date"),
    (30, {"signup_date": "2021/3/4"}, {"signup_date": "2021-03-04"}), (31, {"signup_date": None}, "date"),
    (32, {"status": " INACTIVE "}, {"status": "Inactive"}), (33, {"status": "ON HOLD"}, {"status": "On hold"}),
    (34, {"status": "  "}, {"status": "Unknown"}), (35, {"status": None}, {"status": "Unknown"}),
]


def _bronze(spark):
    rows = []
    for i, change, _ in CASES:
        row = {"row_id": i, "email": f"u{i}@example.com", **BASE, **change}
        rows.append(row)
    cols = ["row_id", *bronze_source.DATA_COLUMNS]
    schema = "row_id bigint, " + ", ".join(f"{c} string" for c in bronze_source.DATA_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def _expected():
    out = {}
    for i, change, result in CASES:
        if isinstance(result, str):
            continue
        row = {"email": f"u{i}@example.com", **BASE, **change, "age": 30, "salary": 1000, **result}
        if "phone" in change and "phone" not in result:
            row["phone"] = change["phone"]
        if "salary" in change and "salary" not in result:
            row["salary"] = None if change["salary"] is None else int(change["salary"])
        if "address" in change and "address" not in result:
            row["address"] = change["address"]
        if i == 17:
            row["age"] = 18
        out[row["email"]] = row
    return out


def test_edge_rows_reach_silver_as_worked_by_hand(spark):
    got = {r["email"]: r.asDict() for r in silver.clean(_bronze(spark)).collect()}
    want = _expected()
    assert set(got) == set(want)
    for email, row in want.items():
        for c in silver.SILVER_COLUMNS:
            assert got[email][c] == row[c], (email, c, got[email][c], row[c])


def test_rejects_name_the_first_failing_rule(spark):
    reasons = {r["row_id"]: r["reason"] for r in silver.rejects(_bronze(spark)).collect()}
    expected = {2: "duplicate_email", 4: "null_name", 6: "bad_age", 7: "duplicate_email", 10: "bad_email",
                11: "bad_email", 12: "bad_email", 16: "bad_age", 19: "bad_age", 20: "bad_age",
                28: "bad_signup_date", 29: "bad_signup_date", 31: "bad_signup_date"}
    # rows 1 and 6 claim emails u1 and u6: the later rows 2 and 7 repeat them
    assert reasons == expected


@pytest.mark.parametrize("text,want", [
    ("5/3/2021", "2021-05-03"), ("13/3/2021", "2021-03-13"), ("29/2/2021", None), ("31/4/2022", None),
    ("2021/3/4", "2021-03-04"), ("2021-03-04T10:00:00", None), ("March 4", None), ("12/31/2024", "2024-12-31"),
    ("0/1/2021", None), ("2021-13-01", None), (None, None),
])
def test_month_first_date_parsing(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_mixed_date(F.col("s")).cast("string")).first()[0]
    assert got == want


def test_day_first_reading(spark):
    df = spark.createDataFrame([("5/3/2021",), ("3/13/2021",)], "s string")
    got = [r[0] for r in df.select(parse_mixed_date(F.col("s"), dayfirst=True).cast("string")).collect()]
    assert got == ["2021-03-05", None]


@pytest.mark.parametrize("text,want", [
    ("41.5", 41), (" 30 ", 30), ("1e2", 100), ("unknown", -1), ("25d", -1), ("thirty", -1), ("inf", -1),
    ("-0.5", 0), ("17.9", 17), ("+20", 20), (".5", 0), ("1e400", -1), (None, -1),
])
def test_age_coercion(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(coerce_whole(F.col("s"))).first()[0]
    assert got == want


@pytest.mark.parametrize("age,right,left", [
    (18, None, "18-24"), (19, "18-24", "18-24"), (25, "18-24", "25-34"), (26, "25-34", "25-34"),
    (75, "65-74", "75+"), (76, "75+", "75+"), (-1, None, None), (110, "75+", None),
])
def test_age_bins(spark, age, right, left):
    df = spark.createDataFrame([(age,)], "a bigint")
    r = df.select(bin_right_closed(F.col("a")), bin_left_closed(F.col("a"))).first()
    assert (r[0], r[1]) == (right, left)


def test_text_rules(spark):
    df = spark.createDataFrame([("\x1c Ana  ", "ínactive", " a \n b ", "555.123.4567", "a@b.co\n")],
                               "n string, s string, a string, p string, e string")
    r = df.select(strip(F.col("n")), clean_status(F.col("s")), clean_address(F.col("a")),
                  normalize_phone(normalize_phone(F.col("p"))), email_is_valid(F.col("e"))).first()
    assert tuple(r) == ("Ana", "Ínactive", "a b", "(555) 123-4567", False)


SMALL_SILVER = [
    ("a@example.com", 18, 100, "2020-01-05", "Active"),
    ("b@example.com", 25, 200, "2020-01-20", "Active"),
    ("c@example.com", 26, 600, "2020-02-01", "Active"),
    ("d@example.com", 35, 1000, "2022-06-01", "Active"),
    ("e@example.com", 75, None, "2022-06-30", "Active"),
    ("f@example.com", 40, 500, "2020-03-01", "Inactive"),
]


def _small(spark):
    return spark.createDataFrame(SMALL_SILVER, "email string, age bigint, salary bigint, signup_date string, status string")


def _rows(df, *cols):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in (r[c] for c in cols)) for r in df.collect())


def test_gold_tables_worked_by_hand(spark):
    t = gold.build(_small(spark))
    assert _rows(t["active_users"], "email", "age_group") == [
        ("a@example.com", None), ("b@example.com", "18-24"), ("c@example.com", "25-34"),
        ("d@example.com", "25-34"), ("e@example.com", "65-74")]
    assert _rows(t["time_analytics"], "signup_year", "signup_month", "user_count", "avg_age", "avg_salary",
                 "median_salary") == [(2020, 1, 2, 21.5, 150.0, 150.0), (2020, 2, 1, 26.0, 600.0, 600.0),
                                      (2022, 6, 2, 55.0, 1000.0, 1000.0)]
    demo = {r["age_group"]: r for r in t["demographic_analytics"].collect()}
    assert demo["18-24"]["salary_std"] is None and demo["65-74"]["avg_salary"] is None
    assert round(demo["25-34"]["salary_std"], 6) == 282.842712
    assert _rows(t["status_summary"], "status", "user_count", "avg_age", "avg_salary") == [
        ("Active", 5, 35.8, 475.0), ("Inactive", 1, 40.0, 500.0)]
    assert _rows(t["yearly_growth"], "year", "new_users") == [(2020, 4), (2022, 2)]
    growth = {r["year"]: r["growth_pct"] for r in t["yearly_growth"].collect()}
    assert growth[2020] is None and growth[2022] == -50.0
    assert _rows(t["exec_dashboard"], "signup_year", "total_users", "avg_salary") == [
        (2020, 3, 375.0), (2022, 2, 1000.0)]
    assert _rows(gold.exec_dashboard_weighted(t["active_users"]), "signup_year", "avg_salary") == [
        (2020, 300.0), (2022, 1000.0)]
