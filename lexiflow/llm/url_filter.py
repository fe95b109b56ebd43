"""URL filtering by host rules and character language models, in Spark's own functions throughout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.tables import written
from lexiflow.session import bounded_broadcast

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
START = "\x02"  # stands before the first character of a URL


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, from a path on: ``example.org/news/``."""

    verdict: str
    prefix: str

    @property
    def host(self) -> str:
        return self.prefix.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.prefix.partition("/")[2]


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to the path, query or fragment, with A-Z lower-cased."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.prefix)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule, verdict = F.when(fits, r.prefix).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return rule, verdict


def grams(urls: DataFrame, order: int) -> DataFrame:
    """Every character of ``url`` with its zero to ``order`` predecessors, as ``gram``, keeping the other columns."""
    text = F.concat(F.lit(START * order), "url")
    ends = F.explode(F.sequence(F.lit(order + 1), F.char_length("url") + order)).alias("end")
    seen = urls.where(F.char_length("url") > 0).select("*", text.alias("padded"), ends)
    length = F.explode(F.lit(list(range(1, order + 2)))).alias("n")
    return seen.select(*urls.columns, "padded", "end", length).select(
        *urls.columns, "n", F.expr("substring(padded, end - n + 1, n)").alias("gram"))


def log_ratios(labelled: DataFrame, order: int) -> DataFrame:
    """What each gram adds to the log-likelihood difference of the accepted and the rejected model.

    ``labelled`` has ``url`` and ``accepted``.  Both models are variable-order Markov models: a
    character's probability after a context mixes what was counted there with its probability
    after the context without the oldest character; the more different characters followed,
    the more the shorter context weighs (Witten-Bell smoothing).  At scoring, the longest context
    seen in training counts.  ``gain`` is therefore the log-ratio of a gram less that of the gram
    without its first character, so the gains of all grams that end at a character add up to the
    log-ratio of the longest one.
    """
    counts = written(grams(labelled, order).groupBy("n", "gram").agg(
        F.sum(F.col("accepted").cast("long")).alias("yes"), F.sum((~F.col("accepted")).cast("long")).alias("no")), "url-grams")
    contexts = (counts.withColumn("context", F.expr("left(gram, n - 1)")).groupBy("n", "context").agg(
        F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"),
        F.sum((F.col("yes") > 0).cast("long")).alias("kinds_yes"), F.sum((F.col("no") > 0).cast("long")).alias("kinds_no")))
    alphabet = counts.where("n = 1").agg(F.count("*").alias("size")).scalar()
    full = counts.withColumn("context", F.expr("left(gram, n - 1)")).join(contexts, ["n", "context"])
    lower, gains = None, None
    for n in range(1, order + 2):
        level = full.where(F.col("n") == n)
        if lower is None:
            level = level.withColumn("low_yes", 1 / alphabet).withColumn("low_no", 1 / alphabet)
        else:
            level = level.withColumn("shorter", F.expr("substring(gram, 2)")).join(
                lower.select(F.col("gram").alias("shorter"), F.col("p_yes").alias("low_yes"), F.col("p_no").alias("low_no")), "shorter")
        mixed = [((F.col(k) + F.greatest(F.col(f"kinds_{k}"), F.lit(1)) * F.col(f"low_{k}"))
                  / (F.col(f"all_{k}") + F.greatest(F.col(f"kinds_{k}"), F.lit(1)))).alias(f"p_{k}") for k in ("yes", "no")]
        lower = written(level.select("gram", *mixed, "low_yes", "low_no"), f"url-model-{n}")
        ratio = F.log(F.col("p_yes") / F.col("p_no"))
        gain = lower.select("gram", (ratio if n == 1 else ratio - F.log(F.col("low_yes") / F.col("low_no"))).alias("gain"))
        gains = gain if gains is None else gains.union(gain)
    return gains


def mean_log_ratio(urls: DataFrame, gains: DataFrame, order: int) -> DataFrame:
    """``score`` per distinct ``url``: the log-likelihood difference divided by its length.

    A gram is a few characters long, so the models' size follows from their row count; up to a
    million rows they are sent to every task, larger ones are joined by a shuffle.
    """
    return (grams(urls.select("url"), order).join(bounded_broadcast(gains), "gram").groupBy("url").agg(F.sum("gain").alias("total"))
            .select("url", (F.col("total") / F.char_length("url")).alias("score")))


def judge(pages: DataFrame, rules: Sequence[Rule], url_column: str = "url", id_column: str = "page_id",
          order: int = 4, error_share: float = 0.05) -> DataFrame:
    """A verdict for every URL: the longest fitting rule's, else the language models'.

    URLs that a rule allows or blocks teach the two models what accepted and rejected URLs look
    like; all of them are counted, except every fifth, which calibrates the threshold: halfway between the
    score that ``error_share`` of the allowed URLs there fall below and the one that as large a
    share of the blocked URLs exceeds.

    Returns the id, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (0 for a URL without
    characters that the models know).  A null URL or one without ``://`` has an empty host and
    path and fits no rule.  Without URLs of both kinds to learn from every score is 0, and other
    URLs are allowed.  Repeated rows get equal verdicts.
    """
    url = F.col("url")
    rows = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url")).select(
        "page", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = written(rows.select("*", rule.alias("rule"), verdict.alias("ruled")), "ruled-urls")
    known = ruled.where("ruled is not null").select("url", (F.col("ruled") == "allow").alias("accepted")).distinct()
    control = F.crc32("url") % 5 == 0
    gains = written(log_ratios(known.where(~control), order), "url-gains")
    scores = written(mean_log_ratio(ruled.select("url").distinct(), gains, order), "url-scores")
    both = known.agg((F.min("accepted") != F.max("accepted")).alias("both")).first().both
    if both:
        kinds = [(F.col("accepted"), error_share), (~F.col("accepted"), 1 - error_share)]
        ends = scores.join(known.where(control), "url").agg(
            *[F.percentile_approx(F.when(kind, F.col("score")), share, 10_000) for kind, share in kinds]).first()
        found = [x for x in ends if x is not None]
        least = sum(found) / max(len(found), 1)
    else:
        scores, least = scores.withColumn("score", F.lit(0.0)), 0.0
    score = F.coalesce("score", F.lit(0.0))
    chosen = F.when(score >= least, "allow").otherwise("block")
    return ruled.join(scores, "url", "left").select(
        F.col("page").alias(id_column), "host", "path", "rule", F.coalesce("ruled", chosen).alias("verdict"), score.alias("score"))
