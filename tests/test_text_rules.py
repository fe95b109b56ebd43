"""Text rules against Python's own string semantics, on rows built here."""

import pytest
from pyspark.sql import functions as F

from lexiflow.functions import placeholders, text
from lexiflow.operators import clean, profile

SAMPLES = [
    None, "", "   ", "\t a  b  ", "　x ", "one", " two  words ", "a\u0085b", "x​y",
    "café ٣", "{{Order Number}} and {{Order Number}}", "{{Unknown Slot}}", "{{bad\n}}", "NA", "line\r\n",
]


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "row_id BIGINT, instruction STRING")


def test_strip_matches_python(samples):
    got = {r.row_id: r.s for r in samples.select("row_id", text.strip("instruction").alias("s")).collect()}
    assert got == {i: (s.strip() if s is not None else None) for i, s in enumerate(SAMPLES)}


def test_word_count_matches_python_split(samples):
    got = {r.row_id: r.w for r in samples.select("row_id", text.word_count("instruction").alias("w")).collect()}
    assert got == {i: (len(s.split()) if s is not None else None) for i, s in enumerate(SAMPLES)}


def test_flags(samples):
    row = profile.text_flags(samples).first()
    present = [s for s in SAMPLES if s is not None]
    assert row.rows == len(present)
    assert row.with_placeholder == 2  # '{{bad\n}}' spans a line break, so it is no placeholder
    assert row.with_digit == sum(any(c.isdecimal() for c in s) for s in present) == 1  # U+0663 counts
    assert row.non_ascii == sum(any(ord(c) > 127 for c in s) for s in present)


def test_fill_is_seeded_and_consistent(spark):
    df = spark.createDataFrame([(1, "cancel {{Order Number}} or {{Order Number}} {{Nope}}"), (2, "x $ {{Currency Symbol}}")],
                               "row_id BIGINT, instruction STRING")
    a = {r.row_id: r.t for r in df.select("row_id", placeholders.fill("instruction").alias("t")).collect()}
    b = {r.row_id: r.t for r in df.repartition(2).select("row_id", placeholders.fill("instruction").alias("t")).collect()}
    assert a == b
    first = a[1].split()
    assert first[1] == first[3] and first[1].startswith("ORD-") and 100000 <= int(first[1][4:]) <= 999999
    assert "{{Nope}}" in a[1]
    assert a[2].split()[2] in ("$", "€", "£")


def test_dedup_is_idempotent(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "b", "y"), (4, "a", "x")],
                               "row_id BIGINT, instruction STRING, intent STRING")
    once = clean.dedup_text(df)
    assert sorted((r.row_id, r.copies) for r in once.collect()) == [(1, 3), (3, 1)]
    twice = clean.dedup_text(once.select("row_id", "instruction", "intent"))
    assert sorted(r.copies for r in twice.collect()) == [1, 1]


def test_conflicts(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "y"), (4, "a", "X")],
                               "row_id BIGINT, instruction STRING, intent STRING")
    rows = clean.label_conflicts(df).collect()
    assert [(r.instruction, r.intents, r.rows) for r in rows] == [("a", ["X", "x", "y"], 3)]


def test_redeliveries_add_up_to_profile(spark):
    from lexiflow.plans import ingest
    from tests.oracle import data_dir
    source = data_dir("sf0.01")
    per_topic = {r.topic: r.redelivered for r in ingest.profile_topic_payloads(spark, source).collect()}
    listed = {r.topic: r["count"] for r in ingest.redelivered_records(spark, source).groupBy("topic").count().collect()}
    assert {t: listed.get(t, 0) for t in per_topic} == per_topic
