"""Metrics, reports and selection rules on small hand-made predictions."""

import pytest
from pyspark.sql import functions as F

from lexiflow.operators import evaluate as ev


@pytest.fixture(scope="module")
def pred(spark):
    pairs = [("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("b", "c")]
    return spark.createDataFrame([("m", "v", i, a, p) for i, (a, p) in enumerate(pairs)],
                                 "candidate STRING, split STRING, row_id BIGINT, actual STRING, predicted STRING")


@pytest.fixture(scope="module")
def vocab(spark):
    return spark.createDataFrame([(x, i) for i, x in enumerate("abcd")], "intent STRING, label_id INT")


def test_metrics(pred):
    m = ev.classification_metrics(pred).first()
    assert m.rows == 5
    assert m.accuracy == pytest.approx(0.6)
    assert m.macro_f1 == pytest.approx(0.433333, abs=1e-6)
    assert m.weighted_f1 == pytest.approx(0.68)


def test_report_counts_absent_labels(pred, vocab):
    rows = {r.label: r for r in ev.classification_report(pred, vocab).collect()}
    assert rows["macro avg"].f1 == pytest.approx(0.325)
    assert rows["d"].f1 == 0.0 and rows["d"].support == 0
    assert rows["accuracy"].precision is None and rows["accuracy"].f1 == pytest.approx(0.6)


def test_confusion_matrix_is_complete(pred, vocab):
    rows = ev.confusion_matrix(pred, vocab).collect()
    assert len(rows) == 16 and sum(r.rows for r in rows) == 5


def test_band_winner(spark):
    m = spark.createDataFrame([("A", 0.990, 9.0), ("B", 0.986, 3.0), ("C", 0.980, 1.0)],
                              "candidate STRING, macro_f1 DOUBLE, cost DOUBLE")
    rows = {r.candidate: r for r in ev.compare_candidates(m).collect()}
    assert [rows[c]["rank"] for c in "ABC"] == [1, 2, 3]
    assert [rows[c].is_winner for c in "ABC"] == [False, True, False]
    assert rows["C"].in_band is False


def test_variant_acceptance(spark):
    cases = [(0.99, 0.005), (0.989, 0.0), (1.0, 0.006), (0.995, -0.01)]
    parity = spark.createDataFrame([(f"v{i}", f"b{i}", a, 0.0) for i, (a, _) in enumerate(cases)],
                                   "candidate STRING, base_candidate STRING, agreement DOUBLE, max_score_diff DOUBLE")
    base = spark.createDataFrame([(f"b{i}", 0.9) for i in range(4)], "base_candidate STRING, base_macro_f1 DOUBLE")
    var = spark.createDataFrame([(f"v{i}", 0.9 - d) for i, (_, d) in enumerate(cases)],
                                "candidate STRING, variant_macro_f1 DOUBLE")
    got = {r.candidate: r.accepted for r in ev.accept_variant(parity, base, var).collect()}
    assert [got[f"v{i}"] for i in range(4)] == [True, False, False, True]


def test_argmax_first_on_ties(spark, vocab):
    df = spark.createDataFrame([([1.0, 3.0, 3.0, 0.0],)], "scores ARRAY<FLOAT>")
    assert ev.decode_scores(df, vocab).select("label_id", "predicted").first() == (1, "b")
