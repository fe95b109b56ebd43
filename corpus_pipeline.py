"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import decontaminate, line_dedup, line_quality, near_duplicates, packing, queries
from lexiflow.llm.tables import written


def quality_rules(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that pass the base rules and consist mostly of content lines."""
    judged = line_quality.assess(docs, queries.line_model(spark, docs, source))
    return judged.where("kept").select(docs.columns)


def line_deduplication(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing is left go."""
    kept = line_dedup.drop_repeated_lines(docs)
    emptied = (F.size("removed_lines") > 0) & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    return kept.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    return decontaminate.keep_clean(docs, queries.table(spark, source, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 2048."""
    return packing.pack(docs, queries.byte_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near-duplicates", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what its predecessor stored."""
    docs = queries.table(spark, source, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
