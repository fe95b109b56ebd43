"""Training, selecting, publishing and applying intent classifiers.

A model registry is a folder holding one bundle per version (``v<N>/``) and a
``model_versions`` table of manifests; the live model is the highest version.
Bundles are written before their manifest row is appended, so a reader never
sees a version without its files.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import evaluate as ev
from ..operators import model as md
from ..functions.text import is_blank
from ..operators.clean import invalid_rows, require_rows
from ..operators.splits import label_vocabulary
from ..session import enforce, exists, fresh_path
from ..sources.tables import load
from .splits import split_corpus

log = logging.getLogger("lexiflow")

HISTORY_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()), T.StructField("train_loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("macro_f1", T.DoubleType()),
    T.StructField("weighted_f1", T.DoubleType()), T.StructField("is_best", T.BooleanType())])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("model_name", T.StringType()),
    T.StructField("source_checkpoint", T.StringType()), T.StructField("precision", T.StringType()),
    T.StructField("model_path", T.StringType()), T.StructField("tokenizer_path", T.StringType()),
    T.StructField("labels_path", T.StringType()), T.StructField("max_length", T.IntegerType()),
    T.StructField("validation_macro_f1", T.DoubleType()), T.StructField("batch_id", T.LongType()),
    T.StructField("published_at", T.TimestampType())])


def history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    """The per-round history (at most a handful of rows) as a DataFrame."""
    return spark.createDataFrame([(h["round"], h["train_loss"], h["accuracy"], h["macro_f1"], h["weighted_f1"],
                                   h["is_best"]) for h in history], HISTORY_SCHEMA)


def train_classifier(spark: SparkSession, source_dir: str, config: md.ModelConfig | None = None) -> DataFrame:
    """Fit on the train split for up to five rounds, scoring validation each round; keep the best.

    The best round's model and the round history are saved; the history is
    returned.
    """
    config = config or md.ModelConfig()
    out = fresh_path(spark, "train_classifier")
    splits = split_corpus(spark, source_dir)
    vocab = label_vocabulary(splits)
    train = md.labelled(splits.where(F.col("split") == "train"), vocab, config)
    validation = md.labelled(splits.where(F.col("split") == "validation"), vocab, config)
    model, history = md.train_rounds(train, validation, vocab, config)
    model.save(f"{out}/model")
    history_frame(spark, history).write.mode("errorifexists").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


# --- registry ------------------------------------------------------------------

def registry_versions(spark: SparkSession, registry: str) -> DataFrame | None:
    path = f"{registry}/model_versions"
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path) if exists(spark, path) else None


def live_version(spark: SparkSession, registry: str) -> dict | None:
    versions = registry_versions(spark, registry)
    if versions is None:
        return None
    row = versions.orderBy(F.col("version").desc()).limit(1).collect()
    return row[0].asDict() if row else None


def bundle_root(model_path: str) -> str:
    return model_path.rsplit("/", 1)[0]


def publish(spark: SparkSession, registry: str, model, config: md.ModelConfig, vocab: DataFrame,
            token_vocab: DataFrame | None, *, model_name: str, source_checkpoint: str, validation_macro_f1,
            batch_id=None, reports: dict[str, DataFrame] | None = None) -> dict:
    """Write a new version's bundle, then append its manifest row to the registry."""
    current = live_version(spark, registry)
    version = (current["version"] if current else 0) + 1
    path = f"{registry}/v{version}"
    manifest = {"version": version, "model_name": model_name, "source_checkpoint": source_checkpoint,
                "precision": "fp32", "validation_macro_f1": validation_macro_f1, "batch_id": batch_id}
    md.save_bundle(spark, path, model, config, vocab, token_vocab, manifest, reports)
    row = (version, model_name, source_checkpoint, "fp32", f"{path}/model", f"{path}/tokenizer", f"{path}/labels",
           config.max_length, None if validation_macro_f1 is None else float(validation_macro_f1),
           batch_id, dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], MANIFEST_SCHEMA).write.mode("append").parquet(f"{registry}/model_versions")
    log.info("published version %d at %s", version, path)
    return dict(zip(MANIFEST_SCHEMA.names, row))


def _scored_pairs(model, df: DataFrame, vocab: DataFrame) -> DataFrame:
    lookup = vocab.select(F.col("label_id").cast("int"), "intent")
    scored = md.score(model, df)
    return (scored.join(F.broadcast(lookup.withColumnRenamed("intent", "predicted")), "label_id", "left")
            .join(F.broadcast(lookup.withColumnRenamed("label_id", "label_id_true").withColumnRenamed(
                "intent", "actual")), "label_id_true", "left"))


def train_and_select(spark: SparkSession, source_dir: str, registry: str | None = None,
                     tolerance: float = 0.005) -> DataFrame:
    """Train every full-precision candidate, select by validation macro-F1 band and latency, publish.

    Steps: prepare and split the corpus; per candidate train rounds on the
    train split with the published label ids; compare on validation; save the
    winner and check that the reloaded copy predicts every validation label
    the same; score the test split once, with the winner only; publish the
    bundle with its reports.  Returns the candidate summary.
    """
    registry = registry or fresh_path(spark, "registry")
    splits = split_corpus(spark, source_dir)
    vocab = load(spark, source_dir, "label_map", ["intent", "label_id"])
    token_vocab = load(spark, source_dir, "token_vocab", ["token", "token_id"])
    candidates = load(spark, source_dir, "candidate_models").where(F.col("base_candidate").isNull())
    configs = [(r["candidate"], r["checkpoint"], float(r["latency_ms"]),
                md.ModelConfig(name=r["candidate"], max_length=int(r["max_length"])))
               for r in candidates.orderBy("candidate").collect()]
    trained, rows = {}, []
    for name, checkpoint, cost, config in configs:
        train = md.labelled(splits.where(F.col("split") == "train"), vocab, config)
        validation = md.labelled(splits.where(F.col("split") == "validation"), vocab, config)
        model, history = md.train_rounds(train, validation, vocab, config)
        m = ev.classification_metrics(_scored_pairs(model, validation, vocab).withColumn("g", F.lit(1)), ("g",)).first()
        trained[name] = (model, config, checkpoint, history, validation)
        rows.append((name, float(m["accuracy"]), float(m["macro_f1"]), float(m["weighted_f1"]), cost))
    metrics = spark.createDataFrame(rows, "candidate STRING, accuracy DOUBLE, macro_f1 DOUBLE, weighted_f1 DOUBLE, "
                                          "cost DOUBLE")
    ranked = ev.compare_candidates(metrics, tolerance)
    winner = ranked.where("is_winner").first()["candidate"]
    model, config, checkpoint, history, validation = trained[winner]

    staged = fresh_path(spark, "winner")
    model.save(staged)
    reloaded = md.MODEL_CLASSES[config.learner].load(staged)
    agree = (md.score(model, validation).select("row_id", F.col("label_id").alias("a"))
             .join(md.score(reloaded, validation).select("row_id", F.col("label_id").alias("b")), "row_id"))
    enforce(agree.where(F.col("a") != F.col("b")), "export_parity")

    test = md.labelled(splits.where(F.col("split") == "test"), vocab, config)
    test_pairs = _scored_pairs(model, test, vocab).withColumn("g", F.lit(1))
    test_metrics = ev.classification_metrics(test_pairs, ("g",)).first()
    summary = ranked.select(
        "candidate", "accuracy", "macro_f1", "weighted_f1", F.col("cost").alias("latency_ms"), "is_winner",
        *[F.when(F.col("is_winner"), F.lit(float(test_metrics[c]))).alias(f"test_{c}")
          for c in ("accuracy", "macro_f1", "weighted_f1")])
    reports = {
        "candidates": summary,
        "history": history_frame(spark, history),
        "test_report": ev.classification_report(test_pairs.withColumn("candidate", F.lit(winner)).withColumn(
            "split", F.lit("test")), vocab),
        "confusion": ev.confusion_matrix(test_pairs.withColumn("candidate", F.lit(winner)).withColumn(
            "split", F.lit("test")), vocab),
    }
    winner_f1 = ranked.where("is_winner").first()["macro_f1"]
    publish(spark, registry, model, config, vocab, token_vocab, model_name=winner, source_checkpoint=checkpoint,
            validation_macro_f1=winner_f1, reports=reports)
    return spark.read.parquet(f"{bundle_root(live_version(spark, registry)['model_path'])}/reports/candidates")


def predict_messages(spark: SparkSession, messages: DataFrame, bundle_path: str, rejects: str | None = None,
                     key: str = "row_id", text: str = "instruction") -> DataFrame:
    """Score every valid message with a bundle; null or blank texts are reported, not scored."""
    require_rows(messages, "prediction input")
    target = rejects or fresh_path(spark, "rejected_messages")
    invalid_rows(messages, key, (text,)).write.mode("errorifexists").parquet(target)
    valid = messages.where(~is_blank(text))
    bundle = md.load_bundle(spark, bundle_path)
    return md.predict(bundle, valid, key, text).select(key, "predicted_intent", F.col("label_id").cast("int"))


def live_bundle_path(spark: SparkSession, registry: str) -> str:
    live = live_version(spark, registry)
    if live is None:
        raise RuntimeError(f"no published model in {registry}")
    return bundle_root(live["model_path"])


def manifest_frame(spark: SparkSession, manifest: dict) -> DataFrame:
    return spark.createDataFrame([tuple(manifest[c] for c in MANIFEST_SCHEMA.names)], MANIFEST_SCHEMA)


def predict_with_onnx_bundle(spark: SparkSession, messages: DataFrame, bundle: str, key: str = "row_id",
                             text: str = "instruction") -> DataFrame:
    """Score texts with an exported bundle: ``manifest`` (JSON with ``model_path`` and ``max_length``),
    ``tokenizer`` (token, token_id) and ``labels`` (intent, label_id) folders and the ONNX model file.

    Texts are validated and stripped, tokenized with the bundle's own
    vocabulary and token limit, scored with ONNX Runtime and decoded by
    arg-max to the bundle's labels.
    """
    from ..functions.text import strip
    from ..operators import onnx_scoring, tokenize as tk
    from ..operators.evaluate import decode_scores
    manifest = spark.read.json(f"{bundle}/manifest").first().asDict()
    model_path = manifest["model_path"]
    if "/" not in model_path:
        model_path = f"{bundle}/{model_path}"
    require_rows(messages, "prediction input")
    valid = messages.where(~is_blank(text))
    ids = tk.tokenize_subwords(valid.select(key, strip(text).alias(text)), spark.read.parquet(f"{bundle}/tokenizer"),
                               int(manifest["max_length"]), text, key)
    scored = onnx_scoring.score_ids(ids, onnx_scoring.read_model_bytes(spark, model_path))
    decoded = decode_scores(scored, spark.read.parquet(f"{bundle}/labels"))
    return decoded.select(key, F.col("predicted").alias("predicted_intent"), "label_id", "scores")
