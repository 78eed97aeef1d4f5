"""Text rules agree with plain Python on generated strings (Unicode white space included)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakelayers.functions.contact import normalize_phone
from lakelayers.functions.text import clean_address, strip

SPACES = ("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029"
          "\u202f\u205f\u3000\u200b")  # \u200b is not white space to Python
ALPHABET = st.sampled_from(list(SPACES) + list("ab,.\"'-()0123456789") + ["\u0663", "\u00e9"])


def python_address(s: str) -> str:
    if s.strip() == "":
        return "Unknown"
    return re.sub(r"\s+", " ", s).strip()


def python_phone(s: str) -> str:
    digits = re.sub(r"\D", "", s)
    return re.sub(r"^(\d{3})(\d{3})(\d{4})$", r"(\1) \2-\3", digits)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(ALPHABET, max_size=20), min_size=300, max_size=300))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", strip(F.col("s")).alias("strip"), clean_address(F.col("s")).alias("address"),
                    normalize_phone(F.col("s")).alias("phone")).collect()
    for r in got:
        s = r["s"]
        assert r["strip"] == s.strip(), repr(s)
        assert r["address"] == python_address(s), repr(s)
        assert r["phone"] == python_phone(s), repr(s)


NUMBER_ALPHABET = st.sampled_from(list("0123456789.eE+- \tinfx\u3000"))


def python_age(s: str) -> int:
    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*", s)
    if not m:
        return -1
    v = float(m.group(1))
    if v != v or abs(v) == float("inf") or abs(v) >= 2 ** 63:
        return -1
    return int(v)


def python_status(s: str | None) -> str:
    if s is None or s.strip() == "":
        return "Unknown"
    return s.strip().capitalize()


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(NUMBER_ALPHABET, max_size=8), min_size=300, max_size=300),
       st.lists(st.text(st.sampled_from(list(SPACES) + list("aBcÍíOn HOLD")), max_size=10), min_size=300,
                max_size=300))
def test_age_and_status_rules_match_python(spark, ages, statuses):
    from lakelayers.functions.numbers import coerce_whole
    from lakelayers.functions.text import clean_status
    df = spark.createDataFrame(list(zip(ages, statuses)), "a string, s string")
    for r in df.select("a", "s", coerce_whole(F.col("a")).alias("age"),
                       clean_status(F.col("s")).alias("status")).collect():
        assert r["age"] == python_age(r["a"]), repr(r["a"])
        assert r["status"] == python_status(r["s"]), repr(r["s"])


def python_date(s: str | None, dayfirst: bool = False):
    import datetime as dt
    if s is None:
        return None
    t = s.replace("/", "-")
    if re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", t):
        y, m, d = (int(x) for x in t.split("-"))
        orders = [(y, m, d)]
    elif re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", t):
        a, b, y = (int(x) for x in t.split("-"))
        orders = [(y, b, a)] if dayfirst else [(y, a, b), (y, b, a)]
    else:
        return None
    for y, m, d in orders:
        try:
            return dt.date(y, m, d).isoformat()
        except ValueError:
            continue
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(
    st.builds(lambda a, b, c, sep: f"{a}{sep}{b}{sep}{c}", st.integers(0, 40), st.integers(0, 40),
              st.integers(0, 2100), st.sampled_from(["/", "-"])),
    st.builds(lambda y, m, d, sep: f"{y:04d}{sep}{m}{sep}{d}", st.integers(0, 2100), st.integers(0, 14),
              st.integers(0, 32), st.sampled_from(["/", "-"])),
    st.text(st.sampled_from(list("0123456789/-T: ")), max_size=12)), min_size=400, max_size=400))
def test_date_rule_matches_python(spark, values):
    from lakelayers.functions.dates import parse_mixed_date
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", parse_mixed_date(F.col("s")).cast("string").alias("m"),
                     parse_mixed_date(F.col("s"), dayfirst=True).cast("string").alias("d")).collect()
    for r in rows:
        assert r["m"] == python_date(r["s"]), repr(r["s"])
        assert r["d"] == python_date(r["s"], dayfirst=True), repr(r["s"])


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.sampled_from(["NA", "null", "", "   ", "#N/A"]),
                          st.text(st.sampled_from(list(',"\n\r \tab\\N;')), max_size=12)),
                min_size=200, max_size=200))
def test_csv_round_trip_keeps_generated_text(spark, tmp_path_factory, values):
    from lakelayers.plans import synthetic
    from lakelayers.sources.bronze import DATA_COLUMNS
    rows = [(i, 1, *[values[(i + k) % len(values)] for k in range(len(DATA_COLUMNS))]) for i in range(len(values))]
    schema = "row_id bigint, file_id bigint, " + ", ".join(f"{c} string" for c in DATA_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    back = synthetic.csv_roundtrip(spark, df, str(tmp_path_factory.mktemp("csv")))
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])
