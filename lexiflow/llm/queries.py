"""The corpus operators applied to whole tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import (
    clusters, context_trees, decontaminate, language, license_scan, licenses, line_dedup, line_quality, near_duplicates, packing, personal_data,
    token_alignment, url_filter,
)


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def line_model(spark: SparkSession, docs: DataFrame, source: str) -> line_quality.LineModel:
    """The content and boilerplate model learnt from the documents with a quality label."""
    return line_quality.train(docs, table(spark, source, "labels"))


def quality(spark: SparkSession, source: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    docs = table(spark, source, "documents")
    return line_quality.assess(docs.select("doc_id", "text"), line_model(spark, docs, source)).drop("text")


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document also stand in benchmark items, and in which."""
    found = decontaminate.contamination(table(spark, source, "documents"), table(spark, source, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.concat_ws(",", "item_ids"), 256)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def byte_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return packing.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def piece_model() -> bytes:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(table(spark, source, "documents"), byte_vocabulary(), with_ids=False)


def languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    docs = table(spark, source, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    model = language.train(docs, fold != 2)
    found = language.identify(docs, model)
    return found.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, source, "documents"))


URL_RULES = (
    url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/"), url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"), url_filter.Rule("block", "com/de/"),
)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether each page's URL is worth fetching."""
    return url_filter.judge(table(spark, source, "pages"), URL_RULES)


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how much of the wording matches."""
    return license_scan.scan(table(spark, source, "documents"), licenses.templates())


def personal_spans(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the spans to hide."""
    found = personal_data.find_personal_data(table(spark, source, "documents"))

    def listed(spans, kind):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base, more = listed(F.col("spans"), lambda s: s["kind"]), listed(F.col("revealing"), lambda s: F.lit("term"))
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(base, 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(more, F.lit(""))).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the lines that a similar line elsewhere makes redundant."""
    return line_dedup.drop_repeated_lines(table(spark, source, "documents").select("doc_id", "text"))


def text_probabilities(spark: SparkSession, source: str) -> DataFrame:
    """How likely every document is under a model of the corpus; a seventh is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = context_trees.score(table(spark, source, "documents"), ~held_out)
    return found.withColumn("learnt", ~F.col("learnt")).withColumnRenamed("learnt", "held_out")


def vector_clusters(spark: SparkSession, source: str) -> DataFrame:
    """The cluster of every embedding, with how tight it is."""
    found = clusters.cluster(table(spark, source, "embeddings"))
    return found.withColumn("centroid", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).withColumnRenamed(
        "centroid", "centroid_sha256")


def aligned_tokens(spark: SparkSession, source: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their pairs are."""
    found = token_alignment.align(table(spark, source, "documents"), byte_vocabulary(), piece_model())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.col("best").alias("n_best"), F.col("count").alias("count_sum"), "groups_sha256")
