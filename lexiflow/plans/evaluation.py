"""Jobs on stored candidate scores (``model_scores``): metrics, reports, selection, parity."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as ev
from ..session import fresh_path
from ..sources.tables import load

log = logging.getLogger("lexiflow")


def decoded_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    scores = load(spark, source_dir, "model_scores", ["candidate", "row_id", "split", "actual", "scores"])
    return ev.decode_scores(scores, load(spark, source_dir, "label_map"))


def decode_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted label id (arg-max, first on ties) and intent for every scored row."""
    return decoded_scores(spark, source_dir).select("candidate", "row_id", "split", "actual", "label_id", "predicted")


DECODED_CTE = """
decoded AS (SELECT m.candidate, m.row_id, m.split, m.actual, m.scores,
                   CAST(list_position(m.scores, list_max(m.scores)) - 1 AS INTEGER) AS label_id FROM model_scores m),
pred AS (SELECT d.*, l.intent AS predicted FROM decoded d LEFT JOIN label_map l ON l.label_id = d.label_id)
"""

DECODE_SCORES_SQL = f"""
WITH {DECODED_CTE} SELECT candidate, row_id, split, actual, label_id, predicted FROM pred
"""


def _metrics_sql(where: str = "", group: str = "candidate, split") -> str:
    return f"""
pairs AS (SELECT {group}, actual, predicted, count(*) AS n FROM pred {where} GROUP BY ALL),
roles AS (SELECT {group}, actual AS label, n AS support, CASE WHEN actual = predicted THEN n ELSE 0 END AS tp,
                 0 AS pcount FROM pairs
          UNION ALL SELECT {group}, predicted, 0, 0, n FROM pairs WHERE predicted IS NOT NULL),
stats AS (SELECT {group}, label, sum(tp) AS tp, sum(support) AS support, sum(pcount) AS pcount,
                 coalesce(2.0 * sum(tp) / nullif(sum(support) + sum(pcount), 0), 0.0) AS f1
          FROM roles GROUP BY ALL),
metrics AS (SELECT {group}, CAST(sum(support) AS BIGINT) AS rows, sum(tp) / sum(support) AS accuracy,
                   avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1 FROM stats GROUP BY ALL)"""


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, macro-F1 and weighted F1 per candidate and split."""
    return ev.classification_metrics(decoded_scores(spark, source_dir))


CLASSIFICATION_METRICS_SQL = f"""
WITH {DECODED_CTE}, {_metrics_sql()}
SELECT candidate, split, rows, CAST(accuracy AS DOUBLE) AS accuracy, CAST(macro_f1 AS DOUBLE) AS macro_f1,
       CAST(weighted_f1 AS DOUBLE) AS weighted_f1 FROM metrics
"""


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-label precision/recall/F1/support with accuracy, macro and weighted rows."""
    return ev.classification_report(decoded_scores(spark, source_dir), load(spark, source_dir, "label_map"))


CLASSIFICATION_REPORT_SQL = f"""
WITH {DECODED_CTE}, {_metrics_sql()},
groups AS (SELECT candidate, split, sum(n) AS total, sum(CASE WHEN actual = predicted THEN n ELSE 0 END) AS correct
           FROM pairs GROUP BY ALL),
lab AS (SELECT g.candidate, g.split, l.intent AS label, coalesce(s.tp, 0) AS tp, coalesce(s.support, 0) AS support,
               coalesce(s.pcount, 0) AS pcount
        FROM groups g CROSS JOIN label_map l
        LEFT JOIN stats s ON s.candidate = g.candidate AND s.split = g.split AND s.label = l.intent),
per AS (SELECT candidate, split, label, coalesce(tp / nullif(pcount, 0), 0.0) AS precision,
               coalesce(tp / nullif(support, 0), 0.0) AS recall,
               coalesce(2.0 * tp / nullif(support + pcount, 0), 0.0) AS f1, support FROM lab)
SELECT candidate, split, label, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall,
       CAST(f1 AS DOUBLE) AS f1, CAST(support AS BIGINT) AS support FROM per
UNION ALL
SELECT candidate, split, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
FROM per GROUP BY candidate, split
UNION ALL
SELECT candidate, split, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM per GROUP BY candidate, split
UNION ALL
SELECT candidate, split, 'accuracy', NULL, NULL, correct / total, CAST(total AS BIGINT) FROM groups
"""


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual × predicted counts per candidate and split, every vocabulary pair included."""
    return ev.confusion_matrix(decoded_scores(spark, source_dir), load(spark, source_dir, "label_map"))


CONFUSION_MATRIX_SQL = f"""
WITH {DECODED_CTE},
pairs AS (SELECT candidate, split, actual, predicted, count(*) AS n FROM pred GROUP BY ALL),
groups AS (SELECT DISTINCT candidate, split FROM pairs)
SELECT g.candidate, g.split, a.intent AS actual, p.intent AS predicted, CAST(coalesce(pairs.n, 0) AS BIGINT) AS rows
FROM groups g CROSS JOIN label_map a CROSS JOIN label_map p
LEFT JOIN pairs ON pairs.candidate = g.candidate AND pairs.split = g.split AND pairs.actual = a.intent
     AND pairs.predicted = p.intent
"""


def _candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "candidate_models")


def validation_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    pred = decoded_scores(spark, source_dir).where(F.col("split") == "validation")
    return ev.classification_metrics(pred, ("candidate",))


def compare_candidates(spark: SparkSession, source_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Full-precision candidates ranked by validation macro-F1 then latency; band and winner marked."""
    full = _candidates(spark, source_dir).where(F.col("base_candidate").isNull()).select(
        "candidate", F.col("latency_ms").alias("cost"))
    m = validation_metrics(spark, source_dir).join(full, "candidate")
    return ev.compare_candidates(m, tolerance).select(
        "candidate", "macro_f1", "cost", F.col("rank").cast("int"), "in_band", "is_winner")


_SELECT_CTE = f"""
{DECODED_CTE}, {_metrics_sql("WHERE split = 'validation'", "candidate")},
fullp AS (SELECT c.candidate, m.accuracy, m.macro_f1, m.weighted_f1, c.latency_ms AS cost
         FROM metrics m JOIN candidate_models c USING (candidate) WHERE c.base_candidate IS NULL),
banded AS (SELECT *, round(macro_f1 - max(macro_f1) OVER () + 0.005, 9) >= 0 AS in_band,
                  row_number() OVER (ORDER BY macro_f1 DESC, cost, candidate) AS rank FROM fullp),
chosen AS (SELECT *, in_band AND row_number() OVER (ORDER BY in_band DESC, cost, candidate) = 1 AS is_winner
           FROM banded)"""

COMPARE_CANDIDATES_SQL = f"""
WITH {_SELECT_CTE}
SELECT candidate, CAST(macro_f1 AS DOUBLE) AS macro_f1, cost, CAST(rank AS INTEGER) AS rank, in_band, is_winner
FROM chosen
"""


def evaluate_and_select_candidate(spark: SparkSession, source_dir: str, tolerance: float = 0.005,
                                  output: str | None = None) -> DataFrame:
    """Validation metrics per candidate, the winner by the tolerance band, and the winner's test metrics.

    Only the winner's test rows are read.  The candidate summary is written
    under ``output`` (a fresh folder by default) and returned from there.
    """
    full = _candidates(spark, source_dir).where(F.col("base_candidate").isNull()).select(
        "candidate", F.col("latency_ms").alias("cost"))
    m = validation_metrics(spark, source_dir).join(full, "candidate")
    ranked = ev.compare_candidates(m, tolerance)
    winner = [r["candidate"] for r in ranked.where("is_winner").select("candidate").collect()]
    test_pred = decoded_scores(spark, source_dir).where(
        (F.col("split") == "test") & F.col("candidate").isin(*winner))
    test = ev.classification_metrics(test_pred, ("candidate",)).select(
        "candidate", F.col("accuracy").alias("test_accuracy"), F.col("macro_f1").alias("test_macro_f1"),
        F.col("weighted_f1").alias("test_weighted_f1"))
    summary = ranked.join(test, "candidate", "left").select(
        "candidate", "accuracy", "macro_f1", "weighted_f1", F.col("cost").alias("latency_ms"), "is_winner",
        "test_accuracy", "test_macro_f1", "test_weighted_f1")
    out = output or fresh_path(spark, "candidate_summary")
    summary.write.mode("errorifexists").parquet(out)
    log.info("winner %s", winner)
    return spark.read.parquet(out)


EVALUATE_AND_SELECT_CANDIDATE_SQL = f"""
WITH {_SELECT_CTE},
win AS (SELECT candidate FROM chosen WHERE is_winner),
tpred AS (SELECT * FROM pred WHERE split = 'test' AND candidate IN (SELECT candidate FROM win)),
tpairs AS (SELECT candidate, actual, predicted, count(*) AS n FROM tpred GROUP BY ALL),
troles AS (SELECT candidate, actual AS label, n AS support, CASE WHEN actual = predicted THEN n ELSE 0 END AS tp,
                  0 AS pcount FROM tpairs
           UNION ALL SELECT candidate, predicted, 0, 0, n FROM tpairs WHERE predicted IS NOT NULL),
tstats AS (SELECT candidate, label, sum(tp) AS tp, sum(support) AS support,
                  coalesce(2.0 * sum(tp) / nullif(sum(support) + sum(pcount), 0), 0.0) AS f1 FROM troles GROUP BY ALL),
tm AS (SELECT candidate, sum(tp) / sum(support) AS test_accuracy, avg(f1) AS test_macro_f1,
              sum(f1 * support) / sum(support) AS test_weighted_f1 FROM tstats GROUP BY candidate)
SELECT c.candidate, CAST(c.accuracy AS DOUBLE) AS accuracy, CAST(c.macro_f1 AS DOUBLE) AS macro_f1,
       CAST(c.weighted_f1 AS DOUBLE) AS weighted_f1, c.cost AS latency_ms, c.is_winner,
       CAST(tm.test_accuracy AS DOUBLE) AS test_accuracy, CAST(tm.test_macro_f1 AS DOUBLE) AS test_macro_f1,
       CAST(tm.test_weighted_f1 AS DOUBLE) AS test_weighted_f1
FROM chosen c LEFT JOIN tm USING (candidate)
"""


def _variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return _candidates(spark, source_dir).where(F.col("base_candidate").isNotNull()).select(
        "candidate", "base_candidate")


def prediction_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label agreement and largest score difference of each reduced variant against its base, per split."""
    return ev.prediction_parity(decoded_scores(spark, source_dir), _variants(spark, source_dir)).select(
        "candidate", "base_candidate", "split", "rows", "agreement", "max_score_diff", "all_agree")


_PARITY_CTE = f"""
{DECODED_CTE},
variants AS (SELECT candidate, base_candidate FROM candidate_models WHERE base_candidate IS NOT NULL),
joined AS (SELECT v.candidate, v.base_candidate, a.split, a.label_id = b.label_id AS same,
                  list_max(list_transform(range(1, len(a.scores) + 1),
                      lambda i: abs(CAST(a.scores[i] AS DOUBLE) - CAST(b.scores[i] AS DOUBLE)))) AS diff
           FROM variants v JOIN decoded a ON a.candidate = v.candidate
           JOIN decoded b ON b.candidate = v.base_candidate AND b.row_id = a.row_id AND b.split = a.split)"""

PREDICTION_PARITY_SQL = f"""
WITH {_PARITY_CTE}
SELECT candidate, base_candidate, split, CAST(count(*) AS BIGINT) AS rows, avg(CAST(same AS DOUBLE)) AS agreement,
       max(diff) AS max_score_diff, avg(CAST(same AS DOUBLE)) = 1 AS all_agree
FROM joined GROUP BY candidate, base_candidate, split
"""


def accept_reduced_variant(spark: SparkSession, source_dir: str, min_agreement: float = 0.99,
                           max_drop: float = 0.005) -> DataFrame:
    """Whether each reduced variant may replace its base, judged on validation rows."""
    decoded = decoded_scores(spark, source_dir).where(F.col("split") == "validation")
    parity = ev.prediction_parity(decoded, _variants(spark, source_dir)).drop("split", "rows", "all_agree")
    f1 = ev.classification_metrics(decoded, ("candidate",)).select("candidate", "macro_f1")
    base = f1.select(F.col("candidate").alias("base_candidate"), F.col("macro_f1").alias("base_macro_f1"))
    variant = f1.select("candidate", F.col("macro_f1").alias("variant_macro_f1"))
    return ev.accept_variant(parity, base, variant, min_agreement, max_drop).select(
        "candidate", "base_candidate", "agreement", "max_score_diff", "base_macro_f1", "variant_macro_f1", "drop",
        "accepted")


ACCEPT_REDUCED_VARIANT_SQL = f"""
WITH {_PARITY_CTE.replace("a.split, a.label_id", "a.split AS split, a.label_id")},
{_metrics_sql("WHERE split = 'validation'", "candidate")},
par AS (SELECT candidate, base_candidate, avg(CAST(same AS DOUBLE)) AS agreement, max(diff) AS max_score_diff
        FROM joined WHERE split = 'validation' GROUP BY candidate, base_candidate)
SELECT par.candidate, par.base_candidate, par.agreement, par.max_score_diff,
       CAST(b.macro_f1 AS DOUBLE) AS base_macro_f1, CAST(v.macro_f1 AS DOUBLE) AS variant_macro_f1,
       CAST(b.macro_f1 - v.macro_f1 AS DOUBLE) AS "drop",
       coalesce(round(par.agreement - 0.99, 9) >= 0 AND round(b.macro_f1 - v.macro_f1 - 0.005, 9) <= 0, false)
           AS accepted
FROM par LEFT JOIN metrics b ON b.candidate = par.base_candidate LEFT JOIN metrics v ON v.candidate = par.candidate
"""


def confused_label_pairs(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Per candidate, the most frequent validation mistakes (actual → predicted) and their share."""
    pred = decoded_scores(spark, source_dir).where(F.col("split") == "validation")
    return ev.confused_label_pairs(ev.pair_counts(pred, ("candidate",)), top)


CONFUSED_LABEL_PAIRS_SQL = f"""
WITH {DECODED_CTE},
pairs AS (SELECT candidate, actual, predicted, count(*) AS n FROM pred WHERE split = 'validation' GROUP BY ALL),
totals AS (SELECT candidate, sum(n) AS total FROM pairs GROUP BY candidate),
ranked AS (SELECT *, row_number() OVER (PARTITION BY candidate ORDER BY n DESC, actual, predicted) AS position
           FROM pairs WHERE actual <> predicted)
SELECT r.candidate, r.actual, r.predicted, CAST(r.n AS BIGINT) AS rows, CAST(r.n / t.total AS DOUBLE) AS share,
       CAST(r.position AS INTEGER) AS position
FROM ranked r JOIN totals t USING (candidate) WHERE r.position <= 10
"""
