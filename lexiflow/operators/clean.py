"""Cleaning, validity gates and deduplication of labelled messages.

Texts are compared exactly (binary, case-sensitive).  Grouping by text uses
partial aggregation, so a text repeated in a third of all rows collapses on the
map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, null_like, strip


def strip_text(df: DataFrame, cols: tuple[str, ...] = ("instruction", "intent")) -> DataFrame:
    """Strip surrounding whitespace from ``cols``; everything else is unchanged."""
    return df.select(*[strip(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_invalid(df: DataFrame, text: str = "instruction", label: str = "intent") -> DataFrame:
    """Lenient clean: drop nulls, strip, drop blanks.  Values like 'NA' are kept."""
    out = strip_text(df.where(F.col(text).isNotNull() & F.col(label).isNotNull()), (text, label))
    return out.where((F.col(text) != "") & (F.col(label) != ""))


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Fail when ``df`` is empty."""
    if df.isEmpty():
        raise ValueError(f"no valid rows left in {what}")
    return df


def invalid_rows(df: DataFrame, key: str = "row_id", cols: tuple[str, ...] = ("instruction", "intent")) -> DataFrame:
    """Strict gate: one row per (key, column) whose value is null or blank."""
    parts = [
        df.where(is_blank(c)).select(
            F.col(key),
            F.lit(c).alias("column"),
            F.when(F.col(c).isNull(), "null").otherwise("blank").alias("reason"),
        )
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_missing(df: DataFrame, cols: tuple[str, ...] = ("instruction", "intent")) -> DataFrame:
    """Raw-corpus reading rule: NA-like tokens and '' become null, then strip."""
    return df.select(*[strip(null_like(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def valid_pairs(df: DataFrame, text: str = "instruction", label: str = "intent") -> DataFrame:
    """Rows whose (already stripped) text and label are both non-null and non-empty."""
    return df.where(F.col(text).isNotNull() & F.col(label).isNotNull() & (F.col(text) != "") & (F.col(label) != ""))


def text_groups(df: DataFrame, key: str = "row_id", text: str = "instruction", label: str = "intent") -> DataFrame:
    """One row per text: first key, its label, row count and whether labels disagree.

    A single partial aggregation serves conflict detection and deduplication:
    labels conflict exactly when their min and max differ.
    """
    return df.groupBy(text).agg(
        F.min(key).alias(key),
        F.min_by(label, key).alias(label),
        F.count(F.lit(1)).alias("copies"),
        (F.min(label) != F.max(label)).alias("conflicting"),
    )


def dedup_text(df: DataFrame, key: str = "row_id", text: str = "instruction", label: str = "intent") -> DataFrame:
    """Keep the first row of each exact text; ``copies`` counts the rows it stood for."""
    g = text_groups(df, key, text, label)
    return g.select(key, text, label, "copies")


def label_conflicts(df: DataFrame, text: str = "instruction", label: str = "intent") -> DataFrame:
    """Gate: texts carrying two or more distinct labels, with the sorted labels."""
    g = df.groupBy(text).agg(
        F.sort_array(F.collect_set(label)).alias("intents"),
        F.count(F.lit(1)).alias("rows"),
        (F.min(label) != F.max(label)).alias("conflicting"),
    )
    return g.where("conflicting").select(text, "intents", "rows")


def clean_corpus(messages: DataFrame, key: str = "row_id", text: str = "instruction", label: str = "intent") -> DataFrame:
    """Clean corpus: NA-like to null, strip, drop invalid, drop conflicting texts, first row per text."""
    prepared = valid_pairs(normalize_missing(messages.select(key, text, label), (text, label)), text, label)
    g = text_groups(prepared, key, text, label)
    return g.where(~F.col("conflicting")).select(key, text, label)


def dedup_pairs(df: DataFrame, group: tuple[str, ...] = ("batch_id",), text: str = "instruction",
                label: str = "intent") -> DataFrame:
    """Distinct (group, text, label) with their row counts; conflicting labels both survive."""
    return df.groupBy(*group, text, label).agg(F.count(F.lit(1)).alias("copies"))
