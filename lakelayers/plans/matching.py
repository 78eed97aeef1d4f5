"""Which people of a partner's list are among the landed user rows.

Candidates share one of several selective keys: the name with an email, with half of a phone number or
with the numbers of an address, or two contacts without the name. A wrong digit leaves one half of
a phone intact, and swapped letters, accents, titles and word order leave the name's key intact. No key is a name
or a contact alone, so groups stay small as tables grow, and every row that shares a key is compared.

A logistic regression learns from judged pairs how much each agreement tells, and scores all candidates.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayers.functions.contact import digits_only, normalize_phone
from lakelayers.functions.numbers import coerce_whole
from lakelayers.functions.text import clean_address, strip
from lakelayers.operators.sampling import uniform
from lakelayers.plans import silver as silver_plan
from lakelayers.plans.identity import PLACEHOLDER_EMAILS
from lakelayers.sources import bronze as bronze_source
from lakelayers.sources import lake

TEST_SHARE = 0.3
LIKELY = 0.5        # pairs with at least this probability count as one person
TITLES = ("mr", "mrs", "ms", "miss", "mx", "dr", "prof", "sir", "sr", "jr", "md", "phd", "ii", "iii", "iv")
FEATURES = ("name_shared", "same_email", "phone_alike", "same_address", "age_close", "name_and_contact")

# Latin letters with marks and the plain letters below them; the last few have no marks that come off.
_MARKED = [chr(c) for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)) if unicodedata.decomposition(chr(c))[:1].isdigit()]
_ACCENTS = "".join(_MARKED) + "øłđı"
_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _MARKED) + "oldi"


def name_words(name: Column) -> Column:
    """The words of a name without titles and accents, each with its letters in order, so that swapped letters agree."""
    found = F.split(F.lower(F.translate(F.lower(name), _ACCENTS, _PLAIN)), r"[^\p{L}]+")
    known = F.filter(found, lambda w: (F.length(w) > 1) & ~w.isin(*TITLES))
    return F.array_sort(F.array_distinct(F.transform(known, lambda w: F.array_join(F.array_sort(F.split(w, "")), ""))))


def describe(rows: DataFrame, id_column: str) -> DataFrame:
    """``id, words, email, phone, place, age`` of bronze rows: what people are compared by, null where not given."""
    email, age = F.lower(strip(F.col("email"))), coerce_whole(F.col("age"))
    phone, place = digits_only(F.col("phone")), digits_only(F.col("address"))
    return rows.select(
        F.col(id_column).alias("id"), F.coalesce(name_words(F.col("name")), F.array().cast("array<string>")).alias("words"),
        F.when(~email.isin(*PLACEHOLDER_EMAILS) & (email != ""), email).alias("email"),
        F.when(F.length(phone) >= 10, F.substring(phone, -10, 10)).alias("phone"),
        F.when(F.length(place) >= 6, place).alias("place"), F.when(age >= 0, age).alias("age"))


def _keyed(people: DataFrame) -> DataFrame:
    name = F.when(F.size("words") > 0, F.array_join("words", " "))

    def key(tag: str, *parts: Column | str) -> Column:
        cols = [F.col(p) if isinstance(p, str) else p for p in parts]
        given = reduce(lambda a, b: a & b, (c.isNotNull() for c in cols))
        return F.when(given, F.xxhash64(F.lit(tag), *cols))
    keys = F.array(key("name email", name, "email"), key("name phone start", name, F.substring("phone", 1, 5)),
                   key("name phone end", name, F.substring("phone", 6, 5)), key("name place", name, "place"),
                   key("email phone", "email", "phone"), key("email place", "email", "place"), key("phone place", "phone", "place"))
    return people.select("id", F.explode(F.array_distinct(F.array_compact(keys))).alias("key"))


def candidates(users: DataFrame, partners: DataFrame) -> DataFrame:
    """``left_id, right_id`` of described users and partners that share a key, each pair once."""
    left, right = _keyed(users).withColumnRenamed("id", "left_id"), _keyed(partners).withColumnRenamed("id", "right_id")
    return left.join(right, "key").select("left_id", "right_id").distinct()


def with_features(pairs: DataFrame, users: DataFrame, partners: DataFrame) -> DataFrame:
    """Add what both sides of each pair have in common; what either side lacks counts as no agreement."""
    a = users.select(F.col("id").alias("left_id"), F.struct("words", "email", "phone", "place", "age").alias("a"))
    b = partners.select(F.col("id").alias("right_id"), F.struct("words", "email", "phone", "place", "age").alias("b"))

    def given(value: Column) -> Column:
        return F.coalesce(value.cast("double"), F.lit(0.0))
    gap = F.abs(F.col("a.age") - F.col("b.age"))
    alike = 1 - F.levenshtein("a.phone", "b.phone") / 10
    return (pairs.join(a, "left_id").join(b, "right_id").withColumns({
        "name_shared": given(F.try_divide(F.size(F.array_intersect("a.words", "b.words")), F.size(F.array_union("a.words", "b.words")))),
        "same_email": given(F.col("a.email") == F.col("b.email")),
        "phone_alike": given(alike >= 0.8),
        "same_address": given(F.col("a.place") == F.col("b.place")),
        "age_close": given(F.when(gap <= 1, 1.0).when(gap > 1, -1.0))})
        .withColumn("name_and_contact", F.col("name_shared") * F.greatest("same_email", "phone_alike", "same_address"))
        .drop("a", "b"))


def fit(judged: DataFrame):
    """The model of pairs with features and ``same_person``. It needs pairs of both kinds."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    known = judged.where(F.col("same_person").isNotNull()).withColumn("label", F.col("same_person").cast("double"))
    if known.select("label").distinct().count() < 2:
        raise ValueError("the judged pairs must hold both pairs of one person and pairs of different persons")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=0.01)]).fit(known)


def with_probability(pairs: DataFrame, model) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return (model.transform(pairs).withColumn("chance", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction").withColumnRenamed("chance", "probability"))


def distinct_users(landed: DataFrame) -> DataFrame:
    """Landed rows with null words null; rows equal in all data columns are one, under their smallest ``row_id``."""
    return bronze_source.with_replays(landed).groupBy(*bronze_source.DATA_COLUMNS).agg(F.min("row_id").alias("row_id"))


def _sides(landed: DataFrame, partners: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (lake.stored(describe(distinct_users(landed), "row_id"), "match-users"),
            lake.stored(describe(bronze_source.apply_null_words(partners), "record_id"), "match-partners"))


def match_pairs(landed: DataFrame, partners: DataFrame, labels: DataFrame) -> DataFrame:
    """``left_id, right_id, probability`` of every candidate pair of a user row and a partner record."""
    users, others = _sides(landed, partners)
    model = fit(with_features(labels.select("left_id", "right_id", "same_person"), users, others))
    scored = with_probability(with_features(candidates(users, others), users, others), model)
    return scored.select("left_id", "right_id", "probability")


def match_report(landed: DataFrame, partners: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from a part of the judged pairs; ``metric, value`` of the quality on the rest, and the learned weights."""
    users, others = _sides(landed, partners)
    judged = lake.stored(with_features(labels.where("same_person is not null").select("left_id", "right_id", "same_person"), users, others), "judged")
    held_out = uniform(29, "split", F.col("left_id"), F.col("right_id")) < TEST_SHARE
    model = fit(judged.where(~held_out))
    said, true = F.col("probability") >= LIKELY, F.col("same_person")
    quality = with_probability(judged.where(held_out), model).agg(
        F.count("*").cast("double").alias("test_pairs"), F.avg((said == true).cast("double")).alias("test_accuracy"),
        F.try_divide(F.count_if(said & true), F.count_if(said)).alias("test_precision"),
        F.try_divide(F.count_if(said & true), F.count_if(true)).alias("test_recall"))
    learned = model.stages[-1]
    weights = [(f"weight_{f}", float(w)) for f, w in zip(FEATURES, learned.coefficients, strict=True)]
    return (quality.unpivot([], quality.columns, "metric", "value")
            .unionByName(landed.sparkSession.createDataFrame([*weights, ("intercept", float(learned.intercept))], "metric string, value double")))


def master(silver: DataFrame, partners: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per person of silver (with ``row_id``) or the partner's list; see ``person_master``.

    A user and a record are joined if each is the other's most likely partner. Ties go to the smaller id.
    """
    likely = pairs.where(F.col("probability") >= LIKELY).join(silver.select(F.col("row_id").alias("left_id")), "left_id")
    for side, other in (("right_id", "left_id"), ("left_id", "right_id")):     # a few candidates for each person
        best = Window.partitionBy(side).orderBy(F.desc("probability"), other)
        likely = likely.withColumn("_place", F.row_number().over(best)).where("_place = 1").drop("_place")
    cleaned = bronze_source.apply_null_words(partners).select(
        "record_id", strip(F.col("name")).alias("_name"), F.col("email").alias("_email"),
        normalize_phone(F.col("phone")).alias("_phone"), clean_address(F.col("address")).alias("_address"))
    linked = cleaned.join(likely.select(F.col("right_id").alias("record_id"), F.col("left_id").alias("user_row_id")), "record_id", "left")
    known = silver.select(F.col("row_id").alias("_row"), "name", "email", "phone", "address")
    both = known.join(linked, F.col("_row") == F.col("user_row_id"), "full")
    is_user = F.col("_row").isNotNull()

    def given(place: str) -> Column:
        return F.when(F.col(place) != "Unknown", F.col(place))
    return both.select(
        F.col("_row").alias("user_row_id"), "record_id", F.when(is_user, F.col("name")).otherwise(F.col("_name")).alias("name"),
        F.when(is_user, F.col("email")).otherwise(F.col("_email")).alias("email"), F.coalesce("phone", "_phone").alias("phone"),
        F.coalesce(given("address"), given("_address"), "address", "_address").alias("address"))


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(bronze_source.table(spark, tables_dir, t) for t in ("user_records", "partner_records", "match_labels"))


def person_match_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs of landed users and partner records, with the probability that both are one person."""
    return match_pairs(*_tables(spark, tables_dir))


def person_match_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the learned matcher on judged pairs that it has not seen, and its weights."""
    return match_report(*_tables(spark, tables_dir))


def person_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver users and the partner's people, one row per person.

    A user keeps its own values; a missing phone or address is taken from the partner. People
    whom only the partner lists are added with their values cleaned by silver's rules.
    """
    landed, partners, labels = _tables(spark, tables_dir)
    silver = lake.stored(silver_plan.clean(bronze_source.with_replays(landed), keep_source=True), "master-users")
    return master(silver, partners, match_pairs(landed, partners, labels))
