"""Jobs on retraining batches (``retrain_rows``, ``batch_log``) and the model registry table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import sql_strip, strip
from ..operators import batches as bt
from ..operators.clean import require_rows
from ..session import bounded_broadcast, fresh_path
from ..sources.tables import load

log = logging.getLogger("lexiflow")


def _rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "retrain_rows", ["batch_id", "instruction", "intent"])


def _vocab(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "label_map", ["intent", "label_id"])


def drop_invalid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned batch rows (nulls dropped, stripped, blanks dropped); fails when none is left."""
    return require_rows(bt.clean_batches(_rows(spark, source_dir)), "retraining batches")


CLEAN_BATCH_CTE = f"""
cleaned AS (SELECT batch_id, {sql_strip('instruction')} AS instruction, {sql_strip('intent')} AS intent
            FROM retrain_rows WHERE instruction IS NOT NULL AND intent IS NOT NULL),
clean AS (SELECT * FROM cleaned WHERE instruction <> '' AND intent <> '')"""

DROP_INVALID_SQL = f"WITH {CLEAN_BATCH_CTE} SELECT batch_id, instruction, intent FROM clean"


def unknown_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch, cleaned labels that the published vocabulary lacks."""
    return bt.unknown_labels(bt.clean_batches(_rows(spark, source_dir)), _vocab(spark, source_dir))


UNKNOWN_LABELS_SQL = f"""
WITH {CLEAN_BATCH_CTE}
SELECT batch_id, intent, CAST(count(*) AS BIGINT) AS rows FROM clean
WHERE intent NOT IN (SELECT intent FROM label_map) GROUP BY batch_id, intent
"""


def dedup_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (batch, text, label) of the cleaned rows with their copies."""
    from ..operators.clean import dedup_pairs as pairs
    return pairs(bt.clean_batches(_rows(spark, source_dir)), ("batch_id",))


DEDUP_PAIRS_SQL = f"""
WITH {CLEAN_BATCH_CTE}
SELECT batch_id, instruction, intent, CAST(count(*) AS BIGINT) AS copies FROM clean GROUP BY ALL
"""


def rare_classes(spark: SparkSession, source_dir: str, min_rows: int = 2) -> DataFrame:
    """Per batch, labels with fewer than ``min_rows`` distinct examples."""
    return bt.rare_classes(bt.clean_batches(_rows(spark, source_dir)), min_rows)


RARE_CLASSES_SQL = f"""
WITH {CLEAN_BATCH_CTE}, p AS (SELECT DISTINCT batch_id, instruction, intent FROM clean)
SELECT batch_id, intent, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY batch_id, intent HAVING count(*) < 2
"""


def encode_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned batch rows with the published label id (null when unknown)."""
    return bt.encode_labels(bt.clean_batches(_rows(spark, source_dir)), _vocab(spark, source_dir))


ENCODE_LABELS_SQL = f"""
WITH {CLEAN_BATCH_CTE}
SELECT c.batch_id, c.instruction, c.intent, l.label_id FROM clean c LEFT JOIN label_map l ON l.intent = c.intent
"""


def stratified_holdout(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Per batch, a stratified 20% validation holdout of the distinct cleaned pairs.

    A batch fails, and has no rows here, if it would keep fewer training rows than it has labels.
    """
    from ..operators.clean import dedup_pairs as pairs
    from ..operators.splits import holdout_failures, stratified_holdout as holdout
    p = pairs(bt.clean_batches(_rows(spark, source_dir)), ("batch_id",)).select("batch_id", "instruction", "intent")
    p = p.join(holdout_failures(p).select("batch_id"), "batch_id", "left_anti")
    return holdout(p, seed=seed).select("batch_id", "instruction", "intent", "split")


HOLDOUT_CTE = f"""
{CLEAN_BATCH_CTE},
p AS (SELECT DISTINCT batch_id, instruction, intent FROM clean),
h AS (SELECT *, md5('42|holdout|' || instruction) AS hh, md5(instruction || '|' || intent) AS k FROM p),
n AS (SELECT batch_id, intent, CAST(count(*) AS HUGEINT) AS n_c FROM p GROUP BY ALL),
t AS (SELECT batch_id, sum(n_c) AS n, count(*) AS c FROM n GROUP BY batch_id),
b AS (SELECT n.batch_id, intent, n_c, t.n - greatest(t.c, (t.n + 2) // 5) AS keep, t.c,
             (n_c * (t.n - greatest(t.c, (t.n + 2) // 5))) // t.n AS base,
             (n_c * (t.n - greatest(t.c, (t.n + 2) // 5))) % t.n AS rem FROM n JOIN t USING (batch_id)),
q AS (SELECT batch_id, intent, keep, c, base + CASE WHEN row_number() OVER (PARTITION BY batch_id ORDER BY rem DESC, intent)
             <= keep - sum(base) OVER (PARTITION BY batch_id) THEN 1 ELSE 0 END AS quota FROM b),
r AS (SELECT h.batch_id, h.instruction, h.intent,
             row_number() OVER (PARTITION BY h.batch_id, h.intent ORDER BY hh, k) AS rk, q.quota, q.keep, q.c
      FROM h JOIN q USING (batch_id, intent))"""

STRATIFIED_HOLDOUT_SQL = f"""
WITH {HOLDOUT_CTE}
SELECT batch_id, instruction, intent, CASE WHEN rk > quota THEN 'validation' ELSE 'train' END AS split FROM r WHERE keep >= c
"""


def prepare_retrain_batch(spark: SparkSession, source_dir: str, seed: int = 42,
                          failures: str | None = None) -> DataFrame:
    """Training input (label ids and train/validation split) of every batch that passes all gates.

    Each failing batch is reported with the first gate it fails, in a
    (batch_id, gate) table under ``failures`` (a fresh folder by default).
    """
    rows, vocab = _rows(spark, source_dir), _vocab(spark, source_dir)
    path = failures or fresh_path(spark, "retrain_gate_failures")
    bt.failed_batches(rows, vocab).write.mode("errorifexists").parquet(path)
    failed = spark.read.parquet(path)
    log.info("batches rejected by a gate are listed in %s", path)
    return bt.prepare_batches(rows, vocab, seed=seed, failed=failed)


PREPARE_RETRAIN_BATCH_SQL = f"""
WITH {HOLDOUT_CTE},
unknown AS (SELECT DISTINCT batch_id FROM clean WHERE intent NOT IN (SELECT intent FROM label_map)),
rare AS (SELECT DISTINCT batch_id FROM (SELECT batch_id, intent FROM p GROUP BY ALL HAVING count(*) < 2)),
small AS (SELECT DISTINCT batch_id FROM q WHERE keep < c),
bad AS (SELECT batch_id FROM unknown UNION SELECT batch_id FROM rare UNION SELECT batch_id FROM small)
SELECT r.batch_id, r.instruction, r.intent, l.label_id,
       CASE WHEN rk > quota THEN 'validation' ELSE 'train' END AS split
FROM r LEFT JOIN label_map l ON l.intent = r.intent WHERE r.batch_id NOT IN (SELECT batch_id FROM bad)
"""


def retrain_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One gate outcome per batch: row counts, unknown and rare labels, passed."""
    return bt.gate_report(_rows(spark, source_dir), _vocab(spark, source_dir))


RETRAIN_GATE_REPORT_SQL = f"""
WITH {CLEAN_BATCH_CTE},
ids AS (SELECT batch_id, count(*) AS rows_in FROM retrain_rows GROUP BY batch_id),
c AS (SELECT batch_id, count(*) AS rows_clean, count(DISTINCT (instruction, intent)) AS pairs FROM clean
      GROUP BY batch_id),
u AS (SELECT batch_id, count(DISTINCT intent) AS unknown_labels FROM clean
      WHERE intent NOT IN (SELECT intent FROM label_map) GROUP BY batch_id),
r AS (SELECT batch_id, count(*) AS rare_labels FROM
        (SELECT batch_id, intent FROM (SELECT DISTINCT batch_id, instruction, intent FROM clean)
         GROUP BY ALL HAVING count(*) < 2) GROUP BY batch_id)
SELECT ids.batch_id, CAST(rows_in AS BIGINT) AS rows_in, CAST(coalesce(rows_clean, 0) AS BIGINT) AS rows_clean,
       CAST(coalesce(pairs, 0) AS BIGINT) AS pairs, CAST(coalesce(unknown_labels, 0) AS BIGINT) AS unknown_labels,
       CAST(coalesce(rare_labels, 0) AS BIGINT) AS rare_labels,
       coalesce(rows_clean, 0) > 0 AND coalesce(unknown_labels, 0) = 0 AND coalesce(rare_labels, 0) = 0 AS passed
FROM ids LEFT JOIN c USING (batch_id) LEFT JOIN u USING (batch_id) LEFT JOIN r USING (batch_id)
"""


def pending_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unprocessed batches with their row counts and the one retraining takes next."""
    return bt.pending_batches(load(spark, source_dir, "batch_log"), load(spark, source_dir, "retrain_rows",
                                                                         ["batch_id"]))


PENDING_BATCHES_SQL = """
WITH c AS (SELECT batch_id, count(*) AS rows FROM retrain_rows GROUP BY batch_id),
p AS (SELECT b.batch_id, b.path, b.arrived_at, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
      FROM batch_log b LEFT JOIN c USING (batch_id) WHERE b.processed_at IS NULL)
SELECT batch_id, path, arrived_at, rows,
       rows > 0 AND row_number() OVER (ORDER BY CASE WHEN rows > 0 THEN 0 ELSE 1 END, arrived_at, batch_id) = 1
           AS is_next
FROM p
"""


def live_manifest(versions: DataFrame) -> DataFrame:
    """The row with the highest version (the registry is one row per published model)."""
    w = Window.orderBy(F.col("version").desc())
    return versions.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def current_model_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of the live model: the highest version in the registry."""
    return live_manifest(load(spark, source_dir, "model_versions"))


CURRENT_MODEL_MANIFEST_SQL = "SELECT * FROM model_versions ORDER BY version DESC LIMIT 1"


def build_retrain_batch(spark: SparkSession, source_dir: str, landing: str | None = None) -> DataFrame:
    """The next retraining batch: labelled lakehouse commands whose text no model has been trained on.

    Everything is written to ``landing`` (a fresh folder by default): ``rows/status=batch`` is the
    batch, the other partitions hold the rows left out, by reason, and ``batch_log`` has the
    pending batch unless it is empty.
    """
    out = landing or fresh_path(spark, "retrain_batch")
    pairs = load(spark, source_dir, "lake_commands", ["instruction", "intent"]).select(
        strip("instruction").alias("instruction"), strip("intent").alias("intent")).distinct()
    labels = bounded_broadcast(_vocab(spark, source_dir).select("intent", F.lit(True).alias("labelled")))
    blank = F.coalesce((F.col("instruction") == "") | (F.col("intent") == ""), F.lit(True))
    known = pairs.join(labels, "intent", "left").withColumn(
        "status", F.when(blank, "blank").when(F.col("labelled").isNull(), "unknown_label"))
    usable = known.where("status is null")
    texts = usable.groupBy("instruction").agg(F.min("intent").alias("first"), F.max("intent").alias("last"))
    seen = (load(spark, source_dir, "messages", ["instruction"]).union(load(spark, source_dir, "retrain_rows", ["instruction"]))
            .select(strip("instruction").alias("instruction")).distinct().withColumn("seen", F.lit(True)))
    judged = texts.join(seen, "instruction", "left").withColumn(
        "status", F.when(F.col("first") != F.col("last"), "conflicting_label").when(F.col("seen"), "known_text"))
    counts = judged.where("status is null").groupBy("first").agg(F.count("*").alias("texts"))
    judged = judged.join(bounded_broadcast(counts), "first", "left").select("instruction", F.coalesce(
        "status", F.when(F.col("texts") < 2, "rare_label"), F.lit("batch")).alias("status"))
    rows = known.where("status is not null").select("instruction", "intent", "status").union(
        usable.drop("status").join(judged, "instruction").select("instruction", "intent", "status"))
    rows.write.mode("errorifexists").partitionBy("status").parquet(f"{out}/rows")
    batch = spark.read.schema("instruction STRING, intent STRING, status STRING").parquet(f"{out}/rows").where(
        "status = 'batch'").select("instruction", "intent")
    if not batch.isEmpty():
        spark.range(1).select(F.unix_micros(F.current_timestamp()).alias("batch_id"), F.lit(f"{out}/rows/status=batch").alias("path"),
                              F.current_timestamp().alias("arrived_at"), F.lit(None).cast("timestamp").alias("processed_at")
                              ).write.mode("errorifexists").parquet(f"{out}/batch_log")
    return batch


BUILD_RETRAIN_BATCH_SQL = f"""
WITH p AS (SELECT DISTINCT {sql_strip('instruction')} AS instruction, {sql_strip('intent')} AS intent FROM lake_commands),
u AS (SELECT * FROM p WHERE instruction <> '' AND intent IN (SELECT intent FROM label_map)),
t AS (SELECT instruction, min(intent) AS intent FROM u GROUP BY instruction HAVING count(*) = 1),
seen AS (SELECT {sql_strip('instruction')} AS i FROM messages UNION SELECT {sql_strip('instruction')} FROM retrain_rows),
f AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM seen WHERE i = t.instruction))
SELECT instruction, intent FROM f WHERE intent IN (SELECT intent FROM f GROUP BY intent HAVING count(*) > 1)
"""


def salvage_retrain_batches(spark: SparkSession, source_dir: str, landing: str | None = None) -> DataFrame:
    """The rejected batches without what a gate rejected them for; labels that differ only in case are put right.

    Under ``landing`` are the repaired ``batches`` by id, the ``quarantine`` of pairs left out with the
    reason, and ``batch_log``, the entries that make the repaired batches pending.
    """
    out = landing or fresh_path(spark, "salvaged")
    rows, labels = _rows(spark, source_dir), _vocab(spark, source_dir).select("intent")
    failed = bt.gate_report(rows, labels).where("not passed").select("batch_id")
    clean = bt.clean_batches(rows).join(failed, "batch_id", "left_semi").distinct()
    exact = labels.select("intent", F.col("intent").alias("published"))
    folded = labels.groupBy(F.lower("intent").alias("folded")).agg(F.min("intent").alias("near"), F.count("*").alias("n")).where("n = 1")
    named = (clean.join(bounded_broadcast(exact), "intent", "left").withColumn("folded", F.lower("intent"))
             .join(bounded_broadcast(folded), "folded", "left").select("batch_id", "instruction", "intent", F.coalesce("published", "near").alias("label")))
    sizes = named.where("label is not null").groupBy("batch_id", "label").agg(F.count_distinct("instruction").alias("pairs"))
    reason = F.when(F.col("label").isNull(), "unknown_label").when(F.col("pairs") < 2, "rare_label")
    judged = named.join(sizes, ["batch_id", "label"], "left").withColumn("reason", reason)
    judged.where("reason is not null").select("batch_id", "instruction", "intent", "reason").write.parquet(f"{out}/quarantine")
    kept = judged.where("reason is null").select("batch_id", "instruction", F.col("label").alias("intent")).distinct()
    kept.write.partitionBy("batch_id").parquet(f"{out}/batches")
    repaired = spark.read.schema("instruction STRING, intent STRING, batch_id BIGINT").parquet(f"{out}/batches").select("batch_id", "instruction", "intent")
    repaired.select("batch_id").distinct().select(
        "batch_id", F.concat(F.lit(f"{out}/batches/batch_id="), "batch_id").alias("path"), F.current_timestamp().alias("arrived_at"),
        F.lit(None).cast("timestamp").alias("processed_at")).write.parquet(f"{out}/batch_log")
    return repaired


SALVAGE_RETRAIN_BATCHES_SQL = f"""
WITH {CLEAN_BATCH_CTE},
p AS (SELECT DISTINCT batch_id, instruction, intent FROM clean),
bad AS (SELECT batch_id FROM (SELECT batch_id, intent, count(*) AS n FROM p GROUP BY ALL)
        WHERE n < 2 OR intent NOT IN (SELECT intent FROM label_map)),
near AS (SELECT lower(intent) AS folded, min(intent) AS label FROM label_map GROUP BY 1 HAVING count(*) = 1),
q AS (SELECT DISTINCT batch_id, instruction, coalesce(m.intent, near.label) AS intent
      FROM p LEFT JOIN label_map m ON m.intent = p.intent LEFT JOIN near ON near.folded = lower(p.intent)
      WHERE batch_id IN (SELECT batch_id FROM bad))
SELECT batch_id, instruction, intent FROM q WHERE intent IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY batch_id, intent) >= 2
"""
