"""Extending the split corpus, retraining on it, and labels checked across folds."""

import collections

import pytest

from lexiflow.functions.text import WHITESPACE_CHARS
from lexiflow.operators.crossfold import cross_predict, deal
from lexiflow.plans import extension, label_review, splits
from lexiflow.plans.corpus import clean_corpus, prepare
from tests.oracle import data_dir


def stripped(spark, source, name):
    rows = spark.read.parquet(f"{source}/{name}.parquet").select("instruction", "intent").collect()
    return [tuple(None if v is None else v.strip(WHITESPACE_CHARS) for v in r) for r in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_extension_adds_exactly_the_usable_new_texts(spark, tmp_path, scale):
    source = data_dir(scale)
    stored = str(tmp_path / "splits")
    old = {(r.instruction, r.intent, r.split) for r in splits.split_corpus(spark, source, output=stored).collect()}
    out = extension.extend_split_corpus(spark, source, splits=stored).collect()
    assert {(r.instruction, r.intent, r.split) for r in out if not r.is_new} == old
    assert len({r.source_text for r in out}) == len({r.instruction for r in out}) == len(out)

    labels = {r.intent for r in spark.read.parquet(f"{source}/label_map.parquet").collect()}
    earlier = {t for t, _ in stripped(spark, source, "messages")}
    found = collections.defaultdict(set)
    for text, intent in stripped(spark, source, "lake_commands") + stripped(spark, source, "retrain_rows"):
        if text and intent in labels:
            found[text].add(intent)
    usable = {(t, *i) for t, i in found.items() if len(i) == 1 and t not in earlier and "{{" not in t}
    new = {(r.source_text, r.intent) for r in out if r.is_new}
    assert {x for x in new if "{{" not in x[0]} <= usable
    taken = {r.instruction for r in out}
    assert all(t in taken for t, _ in usable)
    n = len(new)
    sizes = collections.Counter(r.split for r in out if r.is_new)
    held = -(-n // 5)
    assert (sizes["test"], sizes["validation"]) == (held, -(-(n - held) // 8))


def test_new_rows_are_left_out_for_the_first_reason_that_applies(spark):
    rows = spark.createDataFrame([
        (None, "a"), (" ", "a"), ("x", None), ("odd", "A"), ("two", "a"), ("two", "b"), ("two b", "a"), ("two b", "B"), ("old", "a"),
        ("{{What}}", "a"), ("taken", "b"), ("NA", "a"), (" NA ", "a")], "instruction STRING, intent STRING")
    labels = spark.createDataFrame([("a",), ("b",)], "intent STRING")
    out = extension.judge_new(rows, labels, spark.createDataFrame([("old",)], "source_text STRING"),
                              spark.createDataFrame([("taken",)], "instruction STRING")).collect()
    assert collections.Counter((r.source_text, r.reason, r.copies) for r in out) == collections.Counter([
        (None, "null_or_blank", 1), ("", "null_or_blank", 1), ("x", "null_or_blank", 1), ("odd", "unknown_label", 1),
        ("two", "conflicting_label", 1), ("two", "conflicting_label", 1), ("two b", None, 1), ("two b", "unknown_label", 1),
        ("old", "known_text", 1), ("{{What}}", "unresolved_placeholder", 1), ("taken", "same_filled_text", 1), ("NA", None, 2)])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_folds_are_even_and_labels_mostly_confirmed(spark, tmp_path, scale):
    source, folder = data_dir(scale), str(tmp_path / "review")
    out = label_review.find_mislabeled_messages(spark, source, output=folder).collect()
    corpus = {r.row_id: r.intent for r in clean_corpus(spark, source).collect()}
    assert {r.row_id: r.intent for r in out} == corpus and len(out) == len(corpus)
    sizes = collections.Counter((r.intent, r.fold) for r in out)
    for intent in set(corpus.values()):
        counts = [sizes[intent, k] for k in range(1, 6)]
        assert max(counts) - min(counts) <= 1
        if sum(counts) == 1:
            assert all(r.suspect and r.intent_probability == 0 for r in out if r.intent == intent)
    assert all(r.suspect == (r.predicted_intent != r.intent) and 0 <= r.intent_probability <= 1 for r in out)
    assert sum(not r.suspect for r in out) > max(collections.Counter(corpus.values()).values())
    assert spark.read.parquet(f"{folder}/review").count() == sum(r.suspect for r in out)


def test_a_planted_wrong_label_is_found_and_a_lone_row_has_no_prediction(spark):
    rows = [(i, f"cancel my order number {i}", "cancel") for i in range(20)] + [(i, f"where is the parcel {i}", "track") for i in range(20, 40)]
    rows[7] = (7, "cancel my order number 7", "track")
    schema = "row_id BIGINT, instruction STRING, intent STRING"
    judged = cross_predict(deal(spark.createDataFrame(rows, schema))).collect()
    assert [r.row_id for r in judged if r.predicted != r.intent] == [7]
    lone = cross_predict(deal(spark.createDataFrame(rows[:1], schema))).first()
    assert lone.predicted is None and lone.probability == 0


def test_preparing_reads_the_messages_once_for_their_groups(spark):
    rows = [(1, "pay {{Invoice Number}}", "pay"), (2, "hello", "greet"), (3, "hello", "other"), (4, None, "pay")]
    given = spark.createDataFrame(rows, "row_id BIGINT, instruction STRING, intent STRING").alias("given")
    prepared = prepare(given)
    # The rows are read twice more, for the blank ones and for those with conflicting labels.
    assert prepared._jdf.queryExecution().analyzed().toString().count("SubqueryAlias given") == 2
    assert {r.row_id: r.status for r in prepared.collect()} == {
        1: "kept", 2: "conflicting_label", 3: "conflicting_label", 4: "null_or_blank"}
