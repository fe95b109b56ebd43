"""Benchmark decontamination by winnowed fingerprints, in Spark's own functions throughout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.tables import let, may_contain, membership_filter, written

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of ASCII letters and digits and of all other characters above them."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), SEPARATORS), "")


def gram_hashes(words: Column, k: int) -> Column:
    """The hash of every ``k`` consecutive words."""
    starts = F.when(F.size(words) >= k, F.sequence(F.lit(1), F.size(words) - (k - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, k)))


def _windows(words: Column, length: int) -> Column:
    """The start of every window of ``length`` words, from 1."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1))).otherwise(
        F.array().cast("array<int>"))


def _least(hashes: Column, start: Column, grams: int) -> Column:
    """The fingerprint of the window at ``start``: the smallest of its gram hashes."""
    return F.array_min(F.slice(hashes, start, grams))


def benchmark_windows(items: DataFrame, id_column: str, text_column: str, span: int, gram: int) -> DataFrame:
    """Every distinct window of the benchmark: ``window``, ``length``, ``print`` and the ``items`` that hold it."""
    words = items.select(F.col(id_column).alias("item"), words_of(F.col(text_column)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(span))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = words.select("item", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("w"))
    least = F.when(F.col("length") == span, F.array_min(gram_hashes(F.col("w"), gram))).otherwise(F.xxhash64("w"))
    return (windows.select("item", "length", F.concat_ws(" ", "w").alias("window"), least.alias("print"))
            .groupBy("window", "length", "print").agg(F.collect_set("item").alias("items")))


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text", span: int = 10, gram: int = 5) -> DataFrame:
    """How much of every document also stands in the benchmark.

    A window is ``span`` consecutive words of a benchmark item; a shorter item is one window.
    Documents and benchmark are winnowed: of the ``gram``-word hashes in each window the
    smallest is its fingerprint.  Equal windows have equal fingerprints, so joining on them
    finds every shared span of ``span`` words; the hits are then compared word by word and
    merged into the document's covered words.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside a shared
    window), ``n_items``, ``item_ids`` (sorted as strings) and ``contaminated``.  Null and empty
    texts have no words and no hits; an empty benchmark hits nothing.  Repeated benchmark ids
    count once, items without an id contaminate but are not listed.
    """
    windows = written(benchmark_windows(items, item_column, item_text, span, gram), "benchmark-windows")
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # at most ``span`` values
    known = F.col("known")

    def hits(words: Column, length: int) -> Column:
        k = gram if length == span else length
        hit = let(gram_hashes(words, k), lambda hashes: F.transform(
            F.filter(_windows(words, length), lambda s: may_contain(known, _least(hashes, s, length - k + 1))),
            lambda s: F.struct(s.alias("start"), _least(hashes, s, length - k + 1).alias("print"),
                               F.concat_ws(" ", F.slice(words, s, length)).alias("window"))))
        return hit

    none = F.array().cast("array<struct<start:int,print:bigint,window:string>>")
    found = let(words_of(F.col("text")), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), F.concat(none, *[hits(words, n) for n in lengths]).alias("hits")))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc"), F.col(text_column).alias("text"),
                        membership_filter(windows, "print").scalar().alias("known"))
    rows = written(texts.select("row", "doc", found.alias("f")).select("row", "doc", "f.*"), "winnowed-documents")
    shared = (rows.where(F.size("hits") > 0).select("row", F.inline("hits")).join(windows, ["print", "window"])
              .groupBy("row").agg(
                  F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>")).alias("item_ids")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")), lambda acc, s: F.struct(
        F.greatest(acc["upto"], s["end"]).alias("upto"),
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["upto"], s["start"]))).alias("n")), lambda acc: acc["n"])
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (rows.select("row", "doc", "n_words").join(shared, "row", "left")
            .select(F.col("doc").alias(id_column), "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                    F.size(ids).cast("long").alias("n_items"), ids.alias("item_ids"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def keep_clean(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without contaminated ones (see ``contamination`` for the options).

    Contamination depends on the text alone, so rows are matched by a digest of it and need no id.
    """
    digest = F.md5(F.coalesce(F.col(text_column), F.lit("")))
    hit = contamination(docs.select(digest.alias("text_digest"), F.col(text_column).alias("text")), items, "text_digest", "text", **options)
    dropped = hit.where("contaminated").select("text_digest").distinct()
    rows = docs.select(F.struct("*").alias("own"), digest.alias("text_digest"))
    return rows.join(dropped, "text_digest", "left_anti").select("own.*")
