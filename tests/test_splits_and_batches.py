"""Split sizes, determinism and gates; retraining-batch gates on made-up rows."""

import pytest
from pyspark.sql import functions as F
from lexiflow.operators import splits as sp


@pytest.fixture(scope="module")
def skewed(spark):
    # 2 rows of one class, 98 of another, plus a third class of 50 rows.
    rows = [(i, f"text {i}", "small" if i < 2 else ("big" if i < 100 else "mid")) for i in range(150)]
    return spark.createDataFrame(rows, "row_id BIGINT, instruction STRING, intent STRING")


def test_split_sizes_follow_quotas(skewed):
    out = sp.stratified_split(skewed)
    counts = {(r.split, r.intent): r.rows for r in sp.split_counts_by_intent(out).collect()}
    total = {s: sum(v for (k, _), v in counts.items() if k == s) for s in sp.SPLITS}
    assert total["test"] == 30 and total["validation"] == 15 and total["train"] == 105
    assert out.count() == 150 and out.select("row_id").distinct().count() == 150


def test_split_is_deterministic_across_partitionings(skewed):
    a = {(r.row_id, r.split) for r in sp.stratified_split(skewed).collect()}
    b = {(r.row_id, r.split) for r in sp.stratified_split(skewed.repartition(7)).collect()}
    assert a == b


def test_bucketed_rank_equals_plain_rank(spark):
    df = spark.range(3000).select(F.col("id").alias("row_id"), F.lit("c").alias("intent"),
                                  F.md5(F.col("id").cast("string")).alias("h"))
    ranked = sp.rank_within_class(df, (), "intent", "h", "row_id", bucket_digits=2).collect()
    plain = sorted(((r.h, r.row_id) for r in ranked))
    assert {(r.h, r.row_id): r.class_rank for r in ranked} == {k: i + 1 for i, k in enumerate(plain)}


def test_holdout_small_class_keeps_both(spark):
    rows = [(1, f"t{i}", "small" if i < 2 else "big") for i in range(100)]
    out = sp.stratified_holdout(spark.createDataFrame(rows, "batch_id BIGINT, instruction STRING, intent STRING"))
    held = {r.intent: r.n for r in out.where("split = 'validation'").groupBy("intent").agg(F.count("*").alias("n")).collect()}
    assert held == {"big": 20}


def test_leakage_and_coverage(spark):
    df = spark.createDataFrame([(1, "a", "x", "train"), (2, "a", "x", "test"), (3, "b", "y", "train"),
                                (4, "c", "x", "validation"), (5, "d", "z", "validation")],
                               "row_id BIGINT, instruction STRING, intent STRING, split STRING")
    assert [(r.instruction, r.splits) for r in sp.split_leakage(df).collect()] == [("a", ["test", "train"])]
    got = sorted(tuple(r) for r in sp.label_coverage(df).collect())
    assert got == [("test", "y", "missing"), ("validation", "y", "missing"), ("validation", "z", "extra")]


@pytest.mark.parametrize("total", [2_550_019, 50_000_017, 5_000_000_029])
def test_quotas_of_very_large_corpora_are_exact(spark, total):
    counts = {"a": 5, "b": 7, "c": 1_000_003, "d": total - 1_000_015}
    table = spark.createDataFrame([(k, n) for k, n in counts.items()], "intent STRING, n_c BIGINT")
    got = {r.intent: r.quota for r in sp.quotas_from_counts(table, (), "intent", sp.ceil_fraction(1, 5)).collect()}
    keep = total - -(-total // 5)
    want = {k: n * keep // total for k, n in counts.items()}
    for k in sorted(counts, key=lambda k: (-(counts[k] * keep % total), k))[:keep - sum(want.values())]:
        want[k] += 1
    assert got == want
