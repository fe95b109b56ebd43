"""Corpus profiles: quality counts, class balance, lengths, flags and slot inventories.

Every profile is one aggregation pass with partial (map-side) aggregation; the
results are small, class- or bin-sized tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.placeholders import KNOWN_PLACEHOLDERS
from ..functions.text import (PLACEHOLDER, has_digit, has_non_ascii, has_placeholder, is_blank,
                              word_count)


def quality_profile(df: DataFrame, cols: tuple[str, ...] = ("instruction", "intent")) -> DataFrame:
    """Per column: nulls, blanks (nulls included) and distinct non-null raw values."""
    aggs = []
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__missing"),
            F.count_if(is_blank(c)).alias(f"{c}__blank"),
            F.count_distinct(c).alias(f"{c}__unique"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__missing`, `{c}__blank`, `{c}__unique`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) AS (column, missing, blank, unique)").select(
        "column",
        F.col("missing").cast("long"),
        F.col("blank").cast("long"),
        F.col("unique").cast("long"),
    )


def word_counts(df: DataFrame, key: str = "row_id", text: str = "instruction") -> DataFrame:
    return df.select(key, word_count(text).alias("words"))


def class_distribution(df: DataFrame, label: str = "intent") -> DataFrame:
    """Rows per label and the largest/smallest class ratio on every row."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The class table has one row per label, so an unpartitioned window over
    # it is cheap whatever the corpus size.
    w = Window.partitionBy()
    return counts.select(
        label, "rows", (F.max("rows").over(w) / F.min("rows").over(w)).cast("double").alias("imbalance_ratio")
    )


def length_summary(df: DataFrame, text: str = "instruction") -> DataFrame:
    """Word-count summary with exact, linearly interpolated percentiles."""
    w = word_count(text)
    return df.select(w.alias("w")).agg(
        F.count("w").alias("n"),
        F.avg("w").alias("mean"),
        F.stddev_samp("w").alias("std"),
        F.min("w").alias("min"),
        F.percentile("w", 0.05).alias("p5"),
        F.percentile("w", 0.5).alias("p50"),
        F.percentile("w", 0.95).alias("p95"),
        F.max("w").alias("max"),
    )


def length_histogram(df: DataFrame, text: str = "instruction", bins: int = 16) -> DataFrame:
    """Equal-width histogram of word counts; the last bin is closed.

    The texts are read once, into rows per distinct word count (a table no
    longer than the longest text).  Bounds, bins and counts come from that
    table; the unpartitioned window runs over it, not over the corpus.  All
    bins appear, empty ones with zero rows; if every text has the same length
    all rows fall in the middle bin.
    """
    freq = df.select(word_count(text).alias("w")).where(F.col("w").isNotNull()).groupBy("w").agg(
        F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    lo, hi = F.min("w").over(everything), F.max("w").over(everything)
    binned = freq.select(
        F.when(hi == lo, F.lit(bins // 2)).otherwise(
            F.least(F.lit(bins - 1), F.floor((F.col("w") - lo) * bins / (hi - lo)))).cast("int").alias("bin"),
        "n", lo.alias("lo"), hi.alias("hi"))
    counts = binned.groupBy("bin").agg(F.sum("n").alias("rows"), F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    all_bins = counts.agg(F.first("lo").alias("lo"), F.first("hi").alias("hi")).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi")
    width = (F.col("hi") - F.col("lo")) / bins
    return (
        all_bins.join(counts.select("bin", "rows"), "bin", "left")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * width).cast("double").alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * width).cast("double").alias("upper"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        )
    )


def text_flags(df: DataFrame, text: str = "instruction") -> DataFrame:
    """Rows holding a placeholder, a digit (any script) or a non-ASCII character."""
    t = df.where(F.col(text).isNotNull())
    return t.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_placeholder(text)).alias("with_placeholder"),
        F.count_if(has_digit(text)).alias("with_digit"),
        F.count_if(has_non_ascii(text)).alias("non_ascii"),
    )


def placeholder_slots(df: DataFrame, key: str = "row_id", text: str = "instruction") -> DataFrame:
    """Every distinct placeholder string, whether it is a known slot, and how often it occurs."""
    found = df.where(F.col(text).isNotNull()).select(
        key, F.explode(F.regexp_extract_all(text, F.lit("(" + PLACEHOLDER + ")"), 1)).alias("placeholder")
    )
    per_row = found.groupBy("placeholder", key).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("placeholder").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("rows")
    ).select("placeholder", F.col("placeholder").isin(*KNOWN_PLACEHOLDERS).alias("known"), "occurrences", "rows")


def approx_length_quantiles(df: DataFrame, text: str = "instruction",
                            probs: tuple[float, ...] = (0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Word-count percentiles from a mergeable quantile sketch.

    ``percentile_approx`` with ``accuracy`` A has a rank error of at most
    n/A and always returns a value that occurs in the data.
    """
    q = F.percentile_approx("w", list(probs), accuracy)
    names = [f"p{round(p * 100)}" for p in probs]
    return df.select(word_count(text).alias("w")).agg(q.alias("q")).select(
        *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_texts(df: DataFrame, text: str = "instruction", label: str = "intent",
                          rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct-text estimate per label."""
    return df.groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(text, rsd).cast("long").alias("distinct_texts"),
    )
