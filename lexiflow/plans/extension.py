"""Adding messages gathered since to the split corpus, without moving any earlier one."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.placeholders import fill
from ..functions.text import has_placeholder, strip
from ..operators import splits as sp
from ..session import bounded_broadcast, enforce, fresh_path, written
from ..sources import snapshots
from ..sources.tables import load
from .splits import existing_or_new

log = logging.getLogger("lexiflow")

COLUMNS = ["source_text", "instruction", "intent", "split", "is_new"]


def judge_new(rows: DataFrame, labels: DataFrame, earlier: DataFrame, taken: DataFrame, seed: int = 42) -> DataFrame:
    """One row per distinct new (text, intent) with ``copies``, its filled ``instruction`` and why it is left out.

    ``reason`` is null for texts to add.  The rules apply in this order: ``null_or_blank``,
    ``unknown_label`` (not in ``labels``), ``conflicting_label`` (among the rows still left),
    ``known_text`` (in ``earlier``), ``unresolved_placeholder``, and ``same_filled_text`` (equal
    to one in ``taken`` or to that of a smaller new text).
    """
    pairs = rows.select(strip("instruction").alias("source_text"), strip("intent").alias("intent")) \
        .groupBy("source_text", "intent").agg(F.count("*").alias("copies"))
    known = bounded_broadcast(labels.select("intent").distinct().withColumn("_known", F.lit(True)))
    blank = F.coalesce(F.col("source_text") == "", F.lit(True)) | F.coalesce(F.col("intent") == "", F.lit(True))
    pairs = pairs.join(known, "intent", "left").withColumn("reason", F.when(blank, "null_or_blank").when(F.col("_known").isNull(), "unknown_label"))
    left = pairs.where("reason is null")
    texts = left.groupBy("source_text").agg((F.count("*") > 1).alias("_conflict")).join(
        earlier.select("source_text").distinct().withColumn("_earlier", F.lit(True)), "source_text", "left")
    # Stored, since three of the steps below read them.
    filled = written(left.drop("reason").join(texts, "source_text").withColumn("instruction", fill("source_text", seed)).withColumn(
        "reason", F.when(F.col("_conflict"), "conflicting_label").when(F.col("_earlier"), "known_text")
        .when(has_placeholder("instruction"), "unresolved_placeholder")), "filled_texts")
    firsts = filled.where("reason is null").groupBy("instruction").agg(F.min("source_text").alias("_first")).join(
        taken.select("instruction").distinct(), "instruction", "left_anti")
    resolved = filled.where("reason is null").join(firsts, "instruction", "left").withColumn(
        "reason", F.when(~F.col("_first").eqNullSafe(F.col("source_text")), "same_filled_text"))
    keep = ["source_text", "instruction", "intent", "copies", "reason"]
    return (pairs.where("reason is not null").withColumn("instruction", F.lit(None).cast("string")).select(keep)
            .union(filled.where("reason is not null").select(keep)).union(resolved.select(keep)))


def extend_split_corpus(spark: SparkSession, source_dir: str, seed: int = 42, splits: str | None = None,
                        output: str | None = None) -> DataFrame:
    """The split corpus and, split among themselves by the same rule, all labelled messages gathered since.

    Earlier rows keep their split, so models trained before and after can be compared on the same
    test rows.  ``splits`` names stored splits to extend instead of cutting the corpus anew.  What
    readers of ``output`` saw before is replaced once no text is in two splits; new rows that were
    left out are kept beside it in ``quarantine`` with the reason.
    """
    root = output or fresh_path(spark, "extended_splits")
    run = snapshots.new_folder(root)
    messages = load(spark, source_dir, "messages", ["row_id", "instruction"]).select("row_id", strip("instruction").alias("source_text"))
    old = written(existing_or_new(spark, source_dir, splits).join(messages, "row_id").withColumn("is_new", F.lit(False)).select(COLUMNS), "earlier_splits")
    gathered = load(spark, source_dir, "lake_commands", ["instruction", "intent"]).unionByName(
        load(spark, source_dir, "retrain_rows", ["instruction", "intent"]))
    judge_new(gathered, load(spark, source_dir, "label_map", ["intent"]), messages.where("source_text is not null"), old, seed) \
        .write.mode("errorifexists").parquet(f"{run}/judged")
    judged = spark.read.parquet(f"{run}/judged")
    judged.where("reason is not null").write.mode("errorifexists").partitionBy("reason").parquet(f"{run}/quarantine")
    added = sp.stratified_split(judged.where("reason is null").select("source_text", "instruction", "intent"), key="source_text", seed=seed)
    old.unionByName(added.withColumn("is_new", F.lit(True)).select(COLUMNS)).write.mode("errorifexists").partitionBy("split").parquet(f"{run}/splits")
    out = spark.read.parquet(f"{run}/splits").select(COLUMNS)
    enforce(sp.split_leakage(out), "split_leakage")
    snapshots.make_current(spark, root, f"{run}/splits")
    return out
