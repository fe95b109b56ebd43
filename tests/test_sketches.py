"""Approximate profiles stay within their stated error of the exact values."""

from lexiflow.functions.text import word_count
from lexiflow.plans import corpus
from tests.oracle import data_dir


def test_length_quantiles_rank_error(spark):
    source = data_dir("sf0.001")
    approx = corpus.approx_length_quantiles(spark, source).first().asDict()
    counts = sorted(r.w for r in corpus.clean_corpus(spark, source).select(word_count("instruction").alias("w"))
                    .collect())
    n = len(counts)
    values = list(approx.values())
    assert values == sorted(values)
    for name, value in approx.items():
        p = int(name[1:]) / 100
        positions = [i for i, v in enumerate(counts) if v == value]
        assert positions, name
        assert min(abs(i - p * (n - 1)) for i in positions) <= 0.01 * n, name


def test_distinct_texts_within_five_percent(spark):
    source = data_dir("sf0.01")
    from lexiflow.operators import clean
    m = clean.valid_pairs(clean.strip_text(corpus.messages(spark, source)))
    exact = {r.intent: r.n for r in m.select("intent", "instruction").distinct().groupBy("intent").count()
             .withColumnRenamed("count", "n").collect()}
    got = {r.intent: r.distinct_texts for r in corpus.approx_distinct_texts(spark, source).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
