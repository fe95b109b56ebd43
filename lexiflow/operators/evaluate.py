"""Evaluation of scored predictions and model selection.

All metrics derive from one partial aggregation: the count of rows per
(group, actual, predicted).  That table has at most labels² rows per group, so
everything after it (per-label precision/recall/F1, macro and weighted means,
confusion matrices, rankings) is cheap whatever the number of scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scores import argmax, max_abs_diff
from ..session import bounded_broadcast

GROUP = ("candidate", "split")


def improves(history: list[float], value: float, min_delta: float = 1e-6) -> bool:
    """Whether ``value`` beats the best of the rounds before it."""
    return not history or value > max(history) + min_delta


def decode_scores(scored: DataFrame, vocab: DataFrame, scores: str = "scores") -> DataFrame:
    """Add ``label_id`` (arg-max position, first on ties) and ``predicted`` (its label)."""
    lookup = vocab.select(F.col("label_id").cast("int").alias("label_id"), F.col("intent").alias("predicted"))
    return scored.withColumn("label_id", argmax(scores)).join(bounded_broadcast(lookup), "label_id", "left")


def pair_counts(pred: DataFrame, group: tuple[str, ...] = GROUP, actual: str = "actual",
                predicted: str = "predicted") -> DataFrame:
    """Rows per (group, actual, predicted)."""
    return pred.groupBy(*group, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))


def label_stats(pairs: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Per (group, label): tp, support (actual count) and pcount (predicted count).

    Each pair row is exploded into its two roles (as the actual and as the
    predicted label), so the pair counts are computed once.
    """
    roles = F.explode(F.array(
        F.struct(F.col("actual").alias("label"), F.col("n").alias("support"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp"),
                 F.lit(0).cast("long").alias("pcount")),
        F.struct(F.col("predicted").alias("label"), F.lit(0).cast("long").alias("support"),
                 F.lit(0).cast("long").alias("tp"), F.col("n").alias("pcount")),
    )).alias("r")
    both = pairs.select(*group, roles).select(*group, "r.*").where(F.col("label").isNotNull())
    return both.groupBy(*group, "label").agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("support"), F.sum("pcount").alias("pcount"))


def _f1(tp: Column, support: Column, pcount: Column) -> Column:
    return F.coalesce(F.try_divide(2 * tp, support + pcount), F.lit(0.0)).cast("double")


def metrics_from_pairs(pairs: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Accuracy, macro-F1 over labels seen as actual or predicted, support-weighted F1."""
    stats = label_stats(pairs, group).withColumn("f1", _f1(F.col("tp"), F.col("support"), F.col("pcount")))
    return stats.groupBy(*group).agg(
        F.sum("support").cast("long").alias("rows"),
        (F.sum("tp") / F.sum("support")).cast("double").alias("accuracy"),
        F.avg("f1").cast("double").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).cast("double").alias("weighted_f1"),
    )


def classification_metrics(pred: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    return metrics_from_pairs(pair_counts(pred, group), group)


def _vocab_labels(vocab: DataFrame) -> Column:
    """The vocabulary as one sorted array, evaluated once as a scalar subquery."""
    return vocab.select(
        F.transform(F.sort_array(F.collect_list(F.struct("label_id", "intent"))), lambda s: s["intent"])
    ).scalar()


def classification_report(pred: DataFrame, vocab: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Per-label precision, recall, F1, support over the whole vocabulary plus summary rows."""
    pairs = pair_counts(pred, group)
    stats = label_stats(pairs, group)
    groups = pairs.groupBy(*group).agg(F.sum("n").alias("total"), F.sum(
        F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("correct"))
    per_label = (
        groups.select(*group, "total", F.explode(_vocab_labels(vocab)).alias("label"))
        .join(stats, [*group, "label"], "left")
        .select(*group, "label", "total",
                F.coalesce("tp", F.lit(0)).alias("tp"),
                F.coalesce("support", F.lit(0)).alias("support"),
                F.coalesce("pcount", F.lit(0)).alias("pcount"))
        .select(*group, "label", "total", "support",
                F.coalesce(F.try_divide(F.col("tp"), F.col("pcount")), F.lit(0.0)).cast("double").alias("precision"),
                F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0)).cast("double").alias("recall"),
                _f1(F.col("tp"), F.col("support"), F.col("pcount")).alias("f1"))
    )
    summary = per_label.groupBy(*group).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").alias("rows")).join(groups, list(group))
    none = F.lit(None).cast("double")
    rows = F.explode(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("rows").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1"), F.col("rows").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), none.alias("precision"), none.alias("recall"),
                 (F.col("correct") / F.col("total")).alias("f1"), F.col("total").alias("support")),
    )).alias("s")
    summary_rows = summary.select(*group, rows).select(*group, "s.*")
    labels = per_label.select(*group, "label", "precision", "recall", "f1", "support")
    out = labels.unionByName(summary_rows)
    return out.select(*group, "label", F.col("precision").cast("double"), F.col("recall").cast("double"),
                      F.col("f1").cast("double"), F.col("support").cast("long"))


def confusion_matrix(pred: DataFrame, vocab: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Actual × predicted counts over the whole vocabulary, zeros included."""
    pairs = pair_counts(pred, group)
    labels = _vocab_labels(vocab)
    grid = (pairs.select(*group).distinct()
            .select(*group, F.explode(labels).alias("actual"))
            .select(*group, "actual", F.explode(labels).alias("predicted")))
    return grid.join(pairs, [*group, "actual", "predicted"], "left").select(
        *group, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("rows"))


def _band(score: Column, best: Column, tolerance: float) -> Column:
    # Rounded so that a difference of exactly the tolerance counts as inside.
    return F.round(score - best + F.lit(tolerance), 9) >= 0


def compare_candidates(metrics: DataFrame, tolerance: float = 0.005, name: str = "candidate",
                       score: str = "macro_f1", cost: str = "cost") -> DataFrame:
    """Rank by score then cost then name; the winner is the cheapest inside the band.

    ``metrics`` has one row per candidate, so the unpartitioned windows here
    run over a candidate-sized table.
    """
    all_rows = Window.partitionBy()
    ranked = metrics.withColumn("best", F.max(score).over(all_rows)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(score).desc(), F.col(cost).asc(), F.col(name).asc())))
    banded = ranked.withColumn("in_band", F.coalesce(_band(F.col(score), F.col("best"), tolerance), F.lit(False)))
    by_cost = Window.orderBy(F.col("in_band").desc(), F.col(cost).asc(), F.col(name).asc())
    return banded.withColumn("is_winner", F.col("in_band") & (F.row_number().over(by_cost) == 1)).drop("best")


def prediction_parity(decoded: DataFrame, pairs_of_models: DataFrame, on: tuple[str, ...] = ("row_id", "split"),
                      scores: str = "scores") -> DataFrame:
    """Per (variant, split): joined rows, label agreement, largest score difference."""
    variants = decoded.join(bounded_broadcast(pairs_of_models.select("candidate", "base_candidate")), "candidate")
    base = decoded.select(F.col("candidate").alias("base_candidate"), *on,
                          F.col("label_id").alias("base_label_id"), F.col(scores).alias("base_scores"))
    joined = variants.join(base, ["base_candidate", *on])
    return joined.groupBy("candidate", "base_candidate", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label_id") == F.col("base_label_id")).cast("double")).alias("agreement"),
        F.max(max_abs_diff(scores, "base_scores")).cast("double").alias("max_score_diff"),
    ).withColumn("all_agree", F.col("agreement") == 1.0)


def accept_variant(parity: DataFrame, base_f1: DataFrame, variant_f1: DataFrame,
                   min_agreement: float = 0.99, max_drop: float = 0.005) -> DataFrame:
    """Accept a cheaper variant only with enough agreement and a small enough macro-F1 drop."""
    out = (parity.join(base_f1, "base_candidate", "left").join(variant_f1, "candidate", "left")
           .withColumn("drop", F.col("base_macro_f1") - F.col("variant_macro_f1")))
    ok = (F.round(F.col("agreement") - min_agreement, 9) >= 0) & (F.round(F.col("drop") - max_drop, 9) <= 0)
    return out.withColumn("accepted", F.coalesce(ok, F.lit(False)))


def confused_label_pairs(pairs: DataFrame, top: int = 10, group: tuple[str, ...] = ("candidate",)) -> DataFrame:
    """The ``top`` most frequent actual→predicted mistakes per group, with their share."""
    totals = pairs.groupBy(*group).agg(F.sum("n").alias("total"))
    errors = pairs.where(F.col("actual") != F.col("predicted"))
    w = Window.partitionBy(*group).orderBy(F.col("n").desc(), F.col("actual"), F.col("predicted"))
    ranked = errors.withColumn("position", F.row_number().over(w)).where(F.col("position") <= top)
    return ranked.join(totals, list(group)).select(
        *group, "actual", "predicted", F.col("n").cast("long").alias("rows"),
        (F.col("n") / F.col("total")).cast("double").alias("share"), F.col("position").cast("int"))
