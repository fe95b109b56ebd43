"""Which labels of the corpus to look at again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.crossfold import cross_predict, deal
from ..session import fresh_path
from .corpus import clean_corpus


def find_mislabeled_messages(spark: SparkSession, source_dir: str, seed: int = 42, output: str | None = None) -> DataFrame:
    """Every message of the clean corpus with the intent that a classifier trained without it predicts.

    ``suspect`` marks messages whose stored intent differs.  They are written with their texts,
    the least probable labels first, to ``review`` under ``output``.
    """
    out = output or fresh_path(spark, "label_review")
    rows = clean_corpus(spark, source_dir).select("row_id", "instruction", "intent")
    deal(rows, seed=seed).write.mode("errorifexists").parquet(f"{out}/folds")
    judged = cross_predict(spark.read.parquet(f"{out}/folds")).select(
        "row_id", "instruction", "intent", "fold", F.col("predicted").alias("predicted_intent"),
        F.col("probability").alias("intent_probability"), (~F.col("predicted").eqNullSafe(F.col("intent"))).alias("suspect"))
    judged.write.mode("errorifexists").parquet(f"{out}/judged")
    stored = spark.read.parquet(f"{out}/judged")
    stored.where("suspect").drop("suspect").orderBy("intent_probability", "row_id").write.mode("errorifexists").parquet(f"{out}/review")
    return stored.drop("instruction")
