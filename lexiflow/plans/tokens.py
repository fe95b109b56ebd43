"""Tokenizing jobs over the corpus and the subword vocabulary (``token_vocab``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WORD_RUN, strip
from ..operators import tokenize as tk
from ..sources.tables import load
from .corpus import clean_corpus, messages


def vocab(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "token_vocab", ["token", "token_id"])


def tokenize_subwords(spark: SparkSession, source_dir: str, max_length: int = 24) -> DataFrame:
    """Uncased WordPiece ids with [CLS]/[SEP], truncated to ``max_length``, and the full length."""
    m = messages(spark, source_dir).where(F.col("instruction").isNotNull())
    m = m.select("row_id", strip("instruction").alias("instruction"))
    return tk.tokenize_subwords(m, vocab(spark, source_dir), max_length)


def tokenize_words(spark: SparkSession, source_dir: str, max_length: int = 24) -> DataFrame:
    """Word-level ids with [CLS]/[SEP] and a length cap, and the word count."""
    m = messages(spark, source_dir).where(F.col("instruction").isNotNull())
    return tk.tokenize_words(m, vocab(spark, source_dir), max_length)


TOKENIZE_WORDS_SQL = f"""
WITH w AS (SELECT row_id, regexp_extract_all(lower(instruction), '{WORD_RUN}') AS ws FROM messages
           WHERE instruction IS NOT NULL),
v AS (SELECT map(list(token), list(token_id)) AS m FROM token_vocab),
ids AS (SELECT row_id, ws, [101] || list_transform(ws, lambda x: coalesce(m[x], 100)) || [102] AS full_ids
        FROM w CROSS JOIN v)
SELECT row_id, CASE WHEN len(full_ids) > 24 THEN full_ids[1:23] || [102] ELSE full_ids END AS input_ids,
       CAST(len(ws) AS INTEGER) AS words FROM ids
"""


def _clean_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    ids = tk.with_subword_ids(clean_corpus(spark, source_dir).select("instruction"), vocab(spark, source_dir))
    return ids.select(F.size("input_ids").alias("length"))


def token_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token limit from the exact 99.9th percentile of clean-corpus subword lengths."""
    return tk.token_budget(_clean_lengths(spark, source_dir)).select(
        F.col("rows").cast("long"), F.col("p999").cast("double"), "max_length",
        F.col("truncated_share").cast("double"))


def approx_token_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token limit from a sketch of the 99.9th percentile (rank error ≤ n/10000)."""
    return tk.token_budget(_clean_lengths(spark, source_dir), exact=False).select(
        F.col("rows").cast("long"), F.col("p999").cast("long"), "max_length",
        F.col("truncated_share").cast("double"))


