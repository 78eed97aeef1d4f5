"""Synthetic dirty bronze data, defect injectors and exact sampling.

The generator is a distributed job: a request of ``n`` records is cut into
chunks of ``CHUNK`` row ids, the chunks are spread over tasks, and each row's
values are pure functions of ``(random_key, draw tag, row_id)``. Appended copies
repeat ``num_duplicates`` distinct originals chosen by an exact uniform sample;
since an original is a function of its id, a copy regenerates it rather than
joining it back.

Planted defects and rates (per original row): name null 3%; phone written as
ten bare digits 20% (else ``(AAA) BBB-CCCC``); age ``unknown`` 5% (else 0..150,
weight 15 for 18..65 and 1 elsewhere); salary in 2000..50000 8% (else
-5000..19999); address three spaces 20%; signup date ``D/M/YYYY`` 10% (day
1..31, month 1..12, year 2019..2025, so some are impossible) else ISO within
the five years before ``as_of``; status drawn from active, ACTIVE, inactive,
INACTIVE, pending and the empty string with weights 8, 8, 4, 4, 1, 0.5.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakelayers.operators.sampling import draw, number_rows, smallest_k, uniform
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake
from lakelayers.sources.bronze import DATA_COLUMNS

CHUNK = 100_000
TASK_ROWS = 1_000_000   # rows that one task generates at most, once there are over a thousand tasks

# Word lists for generated people and places (invented for this generator).
FIRST_NAMES = (
    "Ada", "Bruno", "Carla", "Dmitri", "Elena", "Farah", "Gustav", "Hana", "Igor", "Julia",
    "Kenji", "Lena", "Marco", "Nadia", "Oskar", "Priya", "Quinn", "Rosa", "Stefan", "Tara",
    "Umar", "Vera", "Wen", "Ximena", "Yusuf", "Zora",
)
LAST_NAMES = (
    "Abbott", "Brandt", "Castillo", "Dunmore", "Eriksen", "Fischer", "Garrow", "Holm", "Ingram",
    "Jessup", "Kowalski", "Lindqvist", "Merrow", "Novak", "Okafor", "Petrov", "Quist", "Rackham",
    "Sato", "Thorne", "Upton", "Vane", "Whitlock", "Yilmaz", "Zeller",
)
EMAIL_DOMAINS = ("example.com", "example.org", "example.net", "mail.example", "inbox.test", "corp.test")
STREETS = ("Oak", "Maple", "Cedar", "Pine", "Birch", "Harbor", "Ridge", "Summit", "Meadow", "Brook")
STREET_KINDS = ("Street", "Avenue", "Lane", "Court", "Way", "Place", "Drive", "Loop")
CITIES = ("Fairhaven", "Millford", "Redfield", "Southvale", "Northcliff", "Port Ardel", "Eastbury")
STATES = ("AL", "CA", "FL", "KS", "MN", "NY", "OR", "PA", "TX", "WA")
# Generated status spellings and their weights.
STATUS_WEIGHTS = (("active", 8.0), ("ACTIVE", 8.0), ("inactive", 4.0), ("INACTIVE", 4.0),
                  ("pending", 1.0), ("", 0.5))
EMAIL_POOL_FACTOR = 3.1  # distinct-email pool per record; chance collisions as in real exports


def _pick(words: tuple[str, ...], u: Column) -> Column:
    idx = F.floor(u * len(words)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(w) for w in words]), idx)


def _int_between(u: Column, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("bigint")


def weighted_choice(u: Column, choices=STATUS_WEIGHTS) -> Column:
    """Pick a value with the given weights from a uniform draw."""
    total = sum(w for _, w in choices)
    chain, acc = None, 0.0
    for value, w in choices[:-1]:
        acc += w
        cond = u < F.lit(acc / total)
        chain = F.when(cond, F.lit(value)) if chain is None else chain.when(cond, F.lit(value))
    last = F.lit(choices[-1][0])
    return last if chain is None else chain.otherwise(last)


def _age(u_unknown: Column, u_age: Column) -> Column:
    # 0..150 with weight 15 for 18..65 and 1 elsewhere: 18 + 48*15 + 85 = 823 slots.
    r = F.floor(u_age * 823).cast("int")
    age = (F.when(r < 18, r)
           .when(r < 18 + 720, F.lit(18) + F.floor((r - 18) / 15).cast("int"))
           .otherwise(F.lit(66) + (r - 738)))
    return F.when(u_unknown < 0.05, F.lit("unknown")).otherwise(age.cast("string"))


def generated_columns(seed: int, rid: Column, n: Column, as_of: Column) -> dict[str, Column]:
    """The eight bronze columns of generated record ``rid`` (a pure function of seed and id)."""
    def u(tag: str) -> Column:
        return uniform(seed, tag, rid)

    name = F.concat_ws(" ", _pick(FIRST_NAMES, u("first")), _pick(LAST_NAMES, u("last")))
    pool = F.floor(u("email") * F.greatest(F.lit(1.0), n.cast("double") * EMAIL_POOL_FACTOR)).cast("bigint")
    email = F.concat(
        F.lower(F.element_at(F.array(*[F.lit(w) for w in FIRST_NAMES]),
                             (F.pmod(pool, F.lit(len(FIRST_NAMES))) + 1).cast("int"))),
        F.lit("."),
        F.lower(F.element_at(F.array(*[F.lit(w) for w in LAST_NAMES]),
                             (F.pmod(F.floor(pool / len(FIRST_NAMES)), F.lit(len(LAST_NAMES))) + 1).cast("int"))),
        F.floor(pool / (len(FIRST_NAMES) * len(LAST_NAMES))).cast("string"),
        F.lit("@"),
        F.element_at(F.array(*[F.lit(w) for w in EMAIL_DOMAINS]),
                     (F.pmod(pool, F.lit(len(EMAIL_DOMAINS))) + 1).cast("int")),
    )
    phone = F.when(
        u("phone_kind") < 0.2, _int_between(u("phone_bare"), 1_000_000_000, 9_999_999_999).cast("string")
    ).otherwise(F.format_string("(%d) %d-%d", _int_between(u("p1"), 100, 999),
                                _int_between(u("p2"), 100, 999), _int_between(u("p3"), 1000, 9999)))
    salary = F.when(u("salary_kind") < 0.08, _int_between(u("salary_hi"), 2000, 50000)) \
        .otherwise(_int_between(u("salary_lo"), -5000, 19999)).cast("string")
    address = F.when(u("address_kind") < 0.2, F.lit("   ")).otherwise(F.format_string(
        "%d %s %s, %s, %s %05d", _int_between(u("a_num"), 1, 9999), _pick(STREETS, u("a_street")),
        _pick(STREET_KINDS, u("a_kind")), _pick(CITIES, u("a_city")), _pick(STATES, u("a_state")),
        _int_between(u("a_zip"), 501, 99950)))
    start = F.add_months(as_of, -60)
    span = F.datediff(as_of, start) + 1
    iso = F.date_format(F.date_add(start, F.floor(u("date_iso") * span).cast("int")), "yyyy-MM-dd")
    slash = F.concat_ws("/", _int_between(u("d_day"), 1, 31).cast("string"),
                        _int_between(u("d_month"), 1, 12).cast("string"),
                        _int_between(u("d_year"), 2019, 2025).cast("string"))
    return {
        "name": F.when(u("name_null") < 0.03, F.lit(None).cast("string")).otherwise(name),
        "email": email,
        "phone": phone,
        "age": _age(u("age_unknown"), u("age")),
        "salary": salary,
        "address": address,
        "signup_date": F.when(u("date_kind") < 0.1, slash).otherwise(iso),
        "status": weighted_choice(u("status")),
    }


def request_checks(requests: DataFrame) -> DataFrame:
    """Per request: valid, and the first failing field as the reason."""
    n, d = F.col("num_records"), F.coalesce(F.col("num_duplicates"), F.lit(0))
    bad_n = n.isNull() | (n < 1)
    bad_d = (d < 0) | (d > n)
    reason = F.when(bad_n, F.lit("num_records")).when(bad_d, F.lit("num_duplicates"))
    return requests.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"))


def gen_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_checks(bronze_source.table(spark, tables_dir, "gen_requests"))


def _row_ids(spark: SparkSession, request_id: int, count: int, offset: int) -> DataFrame:
    """Row ids offset..offset+count-1, generated chunk by chunk across tasks."""
    chunks = max(1, -(-count // CHUNK))
    tasks = min(chunks, max(1024, count // TASK_ROWS))
    ids = F.sequence(F.col("c") * CHUNK + offset,
                     F.least(F.col("c") * CHUNK + CHUNK, F.lit(count)) + offset - 1)
    return (spark.range(chunks, numPartitions=tasks).withColumnRenamed("id", "c")
            .select(F.lit(request_id).cast("bigint").alias("request_id"), F.explode(ids).alias("row_id")))


def generate(spark: SparkSession, request_id: int, n: int, d: int, seed: int, as_of) -> DataFrame:
    """One request: ``n`` generated records then ``d`` exact copies of distinct originals."""
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"invalid num_records {n!r}: must be a positive integer")
    if d < 0 or d > n:
        raise ValueError(f"invalid num_duplicates {d!r}: must be between 0 and num_records")
    as_of_col = F.lit(as_of).cast("date")
    originals = _row_ids(spark, request_id, n, 0).withColumn("_src", F.col("row_id"))
    parts = [originals]
    if d:
        picks = _row_ids(spark, request_id, n, 0).withColumn("_u", draw(seed, "copy", "row_id"))
        chosen = number_rows(smallest_k(picks, d, "_u", "row_id"), "_u", "row_id", start=n)
        parts.append(chosen.select("request_id", F.col("_n").alias("row_id"), F.col("row_id").alias("_src")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cols = generated_columns(seed, F.col("_src"), F.lit(n), as_of_col)
    return rows.select("request_id", "row_id", *[cols[c].alias(c) for c in DATA_COLUMNS])


def generate_request(spark: SparkSession, request: Row) -> DataFrame:
    """The rows of one valid request. Without a ``random_key`` every run draws other rows."""
    seed = request["random_key"] if request["random_key"] is not None else random.SystemRandom().getrandbits(31)
    return generate(spark, request["request_id"], int(request["num_records"]), int(request["num_duplicates"] or 0), seed, request["as_of"])


def generate_requests(spark: SparkSession, requests: DataFrame, out_path: str) -> DataFrame:
    """Generate every valid request and write its CSV files under ``request_id=<id>/file_name=<name>``.

    Names may repeat or be missing; the request id keeps files apart. Rejected requests are
    written with their reason, as Parquet, to ``<out_path>_rejected``.

    The request table is control input of a few rows; each request becomes its
    own distributed generation, and all requests are written in one job.
    Returns the rows read back from the written CSV.
    """
    checked = requests.join(request_checks(requests), "request_id")
    lake.write_parquet(checked.where(~F.col("valid")).drop("valid"), f"{out_path}_rejected")
    plans = []
    for r in checked.where("valid").orderBy("request_id").collect():
        plans.append(generate_request(spark, r).withColumn("file_name", F.lit(r["file_name"]).cast("string")))
    if not plans:
        return spark.createDataFrame([], "request_id bigint, row_id bigint, " +
                                     ", ".join(f"{c} string" for c in DATA_COLUMNS))
    out = plans[0]
    for p in plans[1:]:
        out = out.unionByName(p)
    (out.write.mode("overwrite").partitionBy("request_id", "file_name").options(**lake.CSV_WRITE_OPTIONS)
     .option("maxRecordsPerFile", 1_000_000).csv(out_path))
    back = lake.read_csv_text(spark, out_path)
    return back.select(F.col("request_id").cast("bigint"), F.col("row_id").cast("bigint"), *DATA_COLUMNS)


def bronze_generate(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = bronze_source.table(spark, tables_dir, "gen_requests")
    return generate_requests(spark, requests, lake.table_path(lake.lake_root(spark), "bronze", "generated"))


def sample(bronze: DataFrame, k: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly ``min(k, n)`` distinct rows, uniformly at random, reproducibly for ``seed``."""
    drawn = bronze.withColumn("_u", draw(seed, "sample", "row_id"))
    return smallest_k(drawn, k, "_u", "row_id").drop("_u")


def sample_exact(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 7) -> DataFrame:
    bronze = bronze_source.bronze_ingest(spark, tables_dir).select("row_id", *DATA_COLUMNS)
    return sample(bronze, k, seed)


def add_copies(bronze: DataFrame, k: int | None = None, seed: int = 11) -> DataFrame:
    """Append ``k`` exact copies of distinct random rows under new, larger row ids.

    A copy's row id is ``max(row_id) + 1 + (original row_id - min(row_id))``:
    distinct for distinct originals and larger than every input id, with no
    ranking step.
    """
    stats = bronze.agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("lo"),
                       F.max("row_id").alias("hi")).first()
    n = stats["n"]
    k = n * 5 // 100 if k is None else k
    if k < 0 or k > n:
        raise ValueError(f"copies must be between 0 and {n}, not {k}")
    base = bronze.select("row_id", *DATA_COLUMNS).withColumn("copied_from", F.lit(None).cast("bigint"))
    if k == 0:
        return base.select("row_id", "copied_from", *DATA_COLUMNS)
    drawn = bronze.select("row_id", *DATA_COLUMNS).withColumn("_u", draw(seed, "copy", "row_id"))
    chosen = smallest_k(drawn, k, "_u", "row_id").drop("_u")
    new_ids = F.lit(stats["hi"] + 1) + (F.col("row_id") - F.lit(stats["lo"]))
    copies = chosen.select(new_ids.alias("row_id"), F.col("row_id").alias("copied_from"), *DATA_COLUMNS)
    return base.select("row_id", "copied_from", *DATA_COLUMNS).unionByName(copies)


def inject_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_copies(bronze_source.bronze_ingest(spark, tables_dir))


def dirty(silver: DataFrame, seed: int = 13) -> DataFrame:
    """Silver rows back to bronze text with the generator's defects planted at its rates."""
    def u(tag: str) -> Column:
        return uniform(seed, tag, F.col("email"))

    phone = F.col("phone")
    formatted = phone.rlike(r"^\([0-9]{3}\) [0-9]{3}-[0-9]{4}\z")
    d = F.to_date("signup_date", "yyyy-MM-dd")
    slash = F.concat_ws("/", F.dayofmonth(d).cast("string"), F.month(d).cast("string"), F.year(d).cast("string"))
    return silver.select(
        "email",
        F.when(u("name") < 0.03, F.lit(None).cast("string")).otherwise(F.col("name")).alias("name"),
        F.when(formatted & (u("phone") < 0.2), F.regexp_replace(phone, "[^0-9]", "")).otherwise(phone).alias("phone"),
        F.when(u("age") < 0.05, F.lit("unknown")).otherwise(F.col("age").cast("string")).alias("age"),
        F.col("salary").cast("string").alias("salary"),
        F.when(u("address") < 0.2, F.lit("   ")).otherwise(F.col("address")).alias("address"),
        F.when(u("date") < 0.1, slash).otherwise(F.col("signup_date")).alias("signup_date"),
        F.col("status").cast("string").alias("status"),
    )


def inject_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    from lakelayers.plans.silver import silver_from_tables
    return dirty(silver_from_tables(spark, tables_dir))


def status_draw(rows: DataFrame, seed: int = 17) -> DataFrame:
    return rows.select("row_id", weighted_choice(uniform(seed, "status", F.col("row_id"))).alias("status"))


def weighted_status_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_draw(bronze_source.bronze_ingest(spark, tables_dir).select("row_id"))


def csv_roundtrip(spark: SparkSession, bronze: DataFrame, path: str) -> DataFrame:
    """Write bronze as CSV with header (overwrite) and read it back as text."""
    cols = ["row_id", "file_id", *DATA_COLUMNS]
    lake.write_csv(bronze.select(*cols), path)
    back = lake.read_csv_text(spark, path)
    return back.select(F.col("row_id").cast("bigint"), F.col("file_id").cast("bigint"), *DATA_COLUMNS)


def bronze_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = lake.table_path(lake.lake_root(spark), "bronze", "roundtrip_csv")
    return csv_roundtrip(spark, bronze_source.bronze_ingest(spark, tables_dir), path)
