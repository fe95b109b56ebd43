"""What the unlabelled stream tells without labels: which messages to label next, and how far it has drifted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip
from ..session import bounded_broadcast, fresh_path
from ..sources import topic
from ..sources.tables import load
from .corpus import clean_corpus
from .ingest import topic_records
from .live_model import published_model, week_start


def stream_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``instruction`` (stripped, not empty) and broker time of every record of the unlabelled topic."""
    records = topic_records(spark, source_dir).where(F.col("topic") == topic.STREAM_TOPIC)
    return topic.decode_records(records).select(strip("instruction").alias("instruction"), "kafka_timestamp").where("instruction <> ''")


def numbered(df: DataFrame, *order, name: str = "rank") -> DataFrame:
    """``df`` with its rows numbered from 1 in the given order.

    The sorted parts are stored with a number within each part, to which the sizes of the parts
    before it are added, so the numbering never passes through one task.
    """
    path = fresh_path(df.sparkSession, "sorted")
    df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    sizes = rows.groupBy("_part").agg(F.count("*").alias("n"))  # one row per task of the sort
    before = sizes.select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("_before"))
    return rows.join(F.broadcast(before), "_part").select(
        (F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).alias(name), *df.columns)


def rank_for_labeling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unlabelled text that has no published label anywhere, those the live model is least sure of first."""
    labels = bounded_broadcast(load(spark, source_dir, "label_map", ["intent"]))
    known = reduce(DataFrame.union, [
        load(spark, source_dir, name, ["instruction", "intent"]).select(strip("instruction").alias("instruction"), strip("intent").alias("intent"))
        for name in ("messages", "lake_commands", "retrain_rows")]).join(labels, "intent", "left_semi").select("instruction").distinct()
    texts = stream_texts(spark, source_dir).groupBy("instruction").agg(F.count("*").alias("records")).join(known, "instruction", "left_anti")
    scored = published_model(spark, source_dir).predict(texts, details=True).select(
        "instruction", "records", "predicted_intent", F.round("margin", 6).alias("margin"))
    return numbered(scored, "margin", F.desc("records"), "instruction")


def stream_drift_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week, the share of word pieces the live model never learnt, and how its predictions differ from those for the corpus.

    ``intent_shift`` is half the summed difference between the shares of the intents: 0 for the same
    mix, 1 if no intent is predicted for both.
    """
    model = published_model(spark, source_dir)
    rows = stream_texts(spark, source_dir).select("instruction", week_start("kafka_timestamp"))
    scored = model.predict(rows, details=True).groupBy("week_start", "predicted_intent").agg(
        F.count("*").alias("n"), F.sum("pieces").alias("pieces"), F.sum("unlearned").alias("unlearned"))
    corpus = model.predict(clean_corpus(spark, source_dir).select("instruction")).groupBy("predicted_intent").agg(F.count("*").alias("n"))
    # At most one row per intent, so the mix of the corpus fits into one array.
    mix = corpus.agg(F.collect_list(F.struct(F.col("predicted_intent").alias("intent"), "n"))).scalar()
    week = scored.groupBy("week_start").agg(
        F.sum("n").alias("messages"), F.sum("pieces").alias("pieces"), F.sum("unlearned").alias("unlearned"),
        F.collect_list(F.struct(F.col("predicted_intent").alias("intent"), "n")).alias("own")).withColumn("mix", mix)
    total = F.aggregate("mix", F.lit(0).cast("long"), lambda s, x: s + x["n"])

    def share(side: str, intent, of):
        return F.aggregate(F.filter(side, lambda x: x["intent"] == intent), F.lit(0.0), lambda s, x: s + x["n"]) / of

    intents = F.array_union(F.transform("own", lambda x: x["intent"]), F.transform("mix", lambda x: x["intent"]))
    apart = F.aggregate(intents, F.lit(0.0), lambda s, i: s + F.abs(share("own", i, F.col("messages")) - share("mix", i, total)))
    return week.select("week_start", "messages", F.try_divide("unlearned", "pieces").alias("unlearned_share"),
                       F.when(total > 0, apart / 2).alias("intent_shift"))
