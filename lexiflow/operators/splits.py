"""Reproducible stratified splits and the gates that check them.

Split sizes follow integer quota rules (largest remainder per class).  Which
rows are held out is decided by ranking each class's rows by
``md5(seed|stage|text)`` and then ``row_id``: the same on every run, on any
partitioning, and independent of row order.

Ranking uses no window over a whole class.  Rows are first bucketed by the
leading hex digits of their hash (an ordered prefix of the sort key); a small
table of per-(class, bucket) counts gives each bucket's starting offset, and
rows are numbered only within their bucket.  A class holding a third of all
rows is thus spread over thousands of independent sort tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

SPLITS = ("train", "validation", "test")


def rank_hash(text: str | Column, stage: str, seed: int = 42) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.md5(F.concat(F.lit(f"{seed}|{stage}|"), t))


def class_quotas(df: DataFrame, groups: tuple[str, ...], label: str,
                 held: Callable[[Column, Column], Column]) -> DataFrame:
    """Rows each class keeps in one stage, by the largest-remainder rule.

    ``held(N, C)`` gives the rows to hold out from a group of N rows and C
    classes.  Class c keeps floor(n_c·keep/N); the spare kept rows go one each
    to the largest remainders n_c·keep mod N, ties by label.  Products are
    exact decimals, safe past billions of rows.  The result has one row per
    (group, class), so its windows are cheap.
    """
    counts = df.groupBy(*groups, label).agg(F.count(F.lit(1)).alias("n_c"))
    return quotas_from_counts(counts, groups, label, held)


def rank_within_class(df: DataFrame, groups: tuple[str, ...], label: str, order_key: str, tiebreak: str,
                      bucket_digits: int = 3) -> DataFrame:
    """Add ``class_rank``: 1-based position in (groups, label) ordered by (order_key, tiebreak)."""
    keys = [*groups, label]
    bucketed = df.withColumn("_bucket", F.substring(order_key, 1, bucket_digits))
    sizes = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order_key, tiebreak)
    # The offsets table has at most classes × 16^digits rows; AQE measures it
    # after its shuffle and broadcasts it when small, else keeps a shuffle join.
    return (bucketed.join(offsets, [*keys, "_bucket"])
            .withColumn("class_rank", F.col("_offset") + F.row_number().over(inner))
            .drop("_bucket", "_offset"))


def quotas_from_counts(counts: DataFrame, groups: tuple[str, ...], label: str,
                       held: Callable[[Column, Column], Column]) -> DataFrame:
    """:func:`class_quotas` on a table of (groups, label, n_c) counts that is already aggregated."""
    g = Window.partitionBy(*groups)
    dec = "decimal(38,0)"
    t = counts.withColumn("N", F.sum("n_c").over(g)).withColumn("C", F.count(F.lit(1)).over(g))
    t = t.withColumn("held", held(F.col("N"), F.col("C")).cast("long")).withColumn("keep", F.col("N") - F.col("held"))
    prod = F.col("n_c").cast(dec) * F.col("keep").cast(dec)
    # Integer division: "/" would round a long quotient up before floor() sees it.
    t = (t.withColumn("_prod", prod.cast(dec)).withColumn("base", F.expr(f"_prod div cast(N as {dec})"))
         .withColumn("rem", (F.col("_prod") % F.col("N").cast(dec)).cast(dec)))
    t = t.withColumn("spare", F.col("keep") - F.sum("base").over(g))
    order = Window.partitionBy(*groups).orderBy(F.col("rem").desc(), F.col(label).asc())
    return t.withColumn(
        "quota", F.col("base") + F.when(F.row_number().over(order) <= F.col("spare"), 1).otherwise(0)
    ).select(*groups, label, "n_c", "N", "C", "held", "keep", "quota")


def stratified_stage(df: DataFrame, held: Callable[[Column, Column], Column], stage: str, *,
                     groups: tuple[str, ...] = (), label: str = "intent", text: str = "instruction",
                     key: str = "row_id", seed: int = 42, quotas: DataFrame | None = None) -> DataFrame:
    """Add boolean ``held_out`` for one stratified stage (``quotas`` may be given precomputed)."""
    if quotas is None:
        quotas = class_quotas(df, groups, label, held)
    quotas = quotas.select(*groups, label, "quota")
    ranked = rank_within_class(df.withColumn("_h", rank_hash(text, stage, seed)), groups, label, "_h", key)
    return (ranked.join(quotas, [*groups, label])
            .withColumn("held_out", F.col("class_rank") > F.col("quota"))
            .drop("_h", "class_rank", "quota"))


def ceil_fraction(numerator: int, denominator: int) -> Callable[[Column, Column], Column]:
    """held = ceil(N·numerator/denominator), in integer arithmetic."""
    return lambda n, c: F.floor((n * numerator + (denominator - 1)) / denominator).cast("long")


def stratified_split(df: DataFrame, *, label: str = "intent", text: str = "instruction", key: str = "row_id",
                     seed: int = 42) -> DataFrame:
    """70/10/20 split: test holds ceil(0.2·N); validation ceil(0.125·K) of the K rows left.

    The class counts are aggregated once: the rows a class keeps in the test
    stage are exactly its quota, so the validation quotas follow from the
    first quota table without another pass.  The first stage's result is
    checkpointed to the shared checkpoint folder, so the second stage and the
    final union read it instead of recomputing it.
    """
    first_quotas = class_quotas(df, (), label, ceil_fraction(1, 5))
    first = stratified_stage(df, ceil_fraction(1, 5), "test", label=label, text=text, key=key, seed=seed,
                             quotas=first_quotas)
    first = cut_lineage(first)
    second_counts = first_quotas.where(F.col("quota") > 0).select(label, F.col("quota").alias("n_c"))
    second_quotas = quotas_from_counts(second_counts, (), label, ceil_fraction(1, 8))
    test = first.where("held_out").drop("held_out").withColumn("split", F.lit("test"))
    rest = first.where(~F.col("held_out")).drop("held_out")
    second = stratified_stage(rest, ceil_fraction(1, 8), "validation", label=label, text=text, key=key, seed=seed,
                              quotas=second_quotas)
    rest_split = second.withColumn("split", F.when(F.col("held_out"), "validation").otherwise("train")).drop("held_out")
    return rest_split.unionByName(test)


def holdout_size() -> Callable[[Column, Column], Column]:
    """held = max(C, round-half-even(0.2·N)); N/5 never ends in .5, so plain rounding is exact."""
    return lambda n, c: F.greatest(c, F.floor((n + 2) / 5)).cast("long")


def stratified_holdout(df: DataFrame, *, groups: tuple[str, ...] = ("batch_id",), label: str = "intent",
                       text: str = "instruction", seed: int = 42) -> DataFrame:
    """Per group, hold out max(C, round(0.2·N)) rows as 'validation', by class quotas."""
    keyed = df.withColumn("_key", F.md5(F.concat_ws("|", F.col(text), F.col(label))))
    out = stratified_stage(keyed, holdout_size(), "holdout", groups=groups, label=label, text=text, key="_key",
                           seed=seed)
    return out.withColumn("split", F.when(F.col("held_out"), "validation").otherwise("train")).drop(
        "held_out", "_key")


def holdout_failures(df: DataFrame, *, groups: tuple[str, ...] = ("batch_id",), label: str = "intent") -> DataFrame:
    """Groups whose kept rows would be fewer than their classes (keep < C)."""
    q = class_quotas(df, groups, label, holdout_size())
    return q.select(*groups, "N", "C", "held", "keep").distinct().where(F.col("keep") < F.col("C"))


def split_summary(split_df: DataFrame, split: str = "split", label: str = "intent") -> DataFrame:
    return split_df.groupBy(split).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(label).alias("intents"))


def split_counts_by_intent(split_df: DataFrame, split: str = "split", label: str = "intent") -> DataFrame:
    return split_df.groupBy(split, label).agg(F.count(F.lit(1)).alias("rows"))


def split_leakage(split_df: DataFrame, text: str = "instruction", split: str = "split") -> DataFrame:
    """Gate: texts present in more than one split, with the sorted split names."""
    g = split_df.groupBy(text).agg(F.sort_array(F.collect_set(split)).alias("splits"))
    return g.where(F.size("splits") > 1)


def label_coverage(split_df: DataFrame, split: str = "split", label: str = "intent", train: str = "train") -> DataFrame:
    """Gate: labels of the training split missing from another split, or extra to it."""
    observed = split_df.select(split, label).distinct()
    per_label = observed.groupBy(label).agg(F.collect_set(split).alias("in_splits"))
    all_splits = observed.select(F.sort_array(F.collect_set(split))).scalar()
    in_train = F.array_contains("in_splits", train)
    missing = per_label.where(in_train).select(
        F.explode(F.array_except(all_splits, F.col("in_splits"))).alias(split), label, F.lit("missing").alias("status"))
    extra = per_label.where(~in_train).select(
        F.explode("in_splits").alias(split), label, F.lit("extra").alias("status"))
    return missing.unionByName(extra)


def label_vocabulary(split_df: DataFrame, split: str = "split", label: str = "intent", train: str = "train",
                     expected: int | None = None) -> DataFrame:
    """Sorted distinct training labels numbered from 0 (the label table is small)."""
    labels = split_df.where(F.col(split) == train).select(label).distinct()
    vocab = labels.select(label, (F.row_number().over(Window.orderBy(label)) - 1).cast("int").alias("label_id"))
    if expected is not None:
        n = vocab.count()
        if n != expected:
            raise ValueError(f"label vocabulary has {n} labels, expected {expected}")
    return vocab
