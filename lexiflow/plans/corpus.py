"""Jobs on the raw labelled corpus (``messages``): cleaning, profiles, placeholders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.placeholders import fill, sql_fill
from ..functions.text import PLACEHOLDER, has_placeholder, sql_null_like, sql_strip, sql_word_count, strip
from ..operators import clean, profile
from ..session import enforce, fresh_path, written
from ..sources.tables import CORPUS_SCHEMA, load, read_declared, table_path

log = logging.getLogger("lexiflow")

COLS = ["row_id", "instruction", "intent"]


def messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "messages", COLS)


def clean_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_corpus(messages(spark, source_dir))


# --- row-level jobs -----------------------------------------------------------

def strip_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages with surrounding whitespace removed from text and label."""
    return clean.strip_text(messages(spark, source_dir))


STRIP_TEXT_SQL = f"""
SELECT row_id, {sql_strip('instruction')} AS instruction, {sql_strip('intent')} AS intent FROM messages
"""


def invalid_rows(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Null or blank texts and labels; with ``strict`` any such row fails the job."""
    found = clean.invalid_rows(messages(spark, source_dir))
    return enforce(found, "invalid_rows") if strict else found


INVALID_ROWS_SQL = f"""
SELECT row_id, 'instruction' AS "column", CASE WHEN instruction IS NULL THEN 'null' ELSE 'blank' END AS reason
FROM messages WHERE instruction IS NULL OR {sql_strip('instruction')} = ''
UNION ALL
SELECT row_id, 'intent', CASE WHEN intent IS NULL THEN 'null' ELSE 'blank' END
FROM messages WHERE intent IS NULL OR {sql_strip('intent')} = ''
"""


def quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank and distinct counts of text and label."""
    return profile.quality_profile(messages(spark, source_dir))


QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE {c} IS NULL OR {sql_strip(c)} = '') AS BIGINT) AS blank,
       CAST(count(DISTINCT {c}) AS BIGINT) AS "unique" FROM messages"""
    for c in ("instruction", "intent")
)

_STRIPPED_VALID = f"""
stripped AS (SELECT row_id, {sql_strip('instruction')} AS instruction, {sql_strip('intent')} AS intent FROM messages),
valid AS (SELECT * FROM stripped WHERE instruction IS NOT NULL AND intent IS NOT NULL
          AND instruction <> '' AND intent <> '')
"""


def label_conflicts(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Stripped texts carrying two or more distinct stripped labels; with ``strict`` any such text fails the job."""
    found = clean.label_conflicts(clean.valid_pairs(clean.strip_text(messages(spark, source_dir))))
    return enforce(found, "label_conflicts") if strict else found


LABEL_CONFLICTS_SQL = f"""
WITH {_STRIPPED_VALID}
SELECT instruction, list_sort(list(DISTINCT intent)) AS intents, CAST(count(*) AS BIGINT) AS rows
FROM valid GROUP BY instruction HAVING count(DISTINCT intent) > 1
"""


def dedup_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """First row per stripped text and the number of rows it stands for."""
    m = clean.valid_pairs(clean.strip_text(messages(spark, source_dir)))
    return clean.dedup_text(m)


DEDUP_TEXT_SQL = f"""
WITH {_STRIPPED_VALID}
SELECT min(row_id) AS row_id, instruction, arg_min(intent, row_id) AS intent, CAST(count(*) AS BIGINT) AS copies
FROM valid GROUP BY instruction
"""


def fill_placeholders(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Texts with known ``{{Slot}}`` placeholders replaced by seeded pool values."""
    m = messages(spark, source_dir).where(F.col("instruction").isNotNull())
    return m.select("row_id", fill("instruction", seed).alias("instruction"))


FILL_PLACEHOLDERS_SQL = f"""
SELECT row_id, {sql_fill('instruction')} AS instruction FROM messages WHERE instruction IS NOT NULL
"""


def placeholder_audit(spark: SparkSession, source_dir: str, seed: int = 42, strict: bool = False) -> DataFrame:
    """Templated texts, their filled form, and whether a placeholder is left unresolved.

    With ``strict`` the filled texts are reported (see :func:`audit_report`) and an unresolved one fails the job.
    """
    m = messages(spark, source_dir).where(F.col("instruction").isNotNull() & has_placeholder("instruction"))
    filled = m.select("row_id", F.col("instruction").alias("original"), fill("instruction", seed).alias("filled"))
    audit = filled.withColumn("unresolved", has_placeholder("filled"))
    if strict:
        audit_report(audit)
    return audit


PLACEHOLDER_AUDIT_SQL = f"""
WITH t AS (SELECT row_id, instruction AS original, {sql_fill('instruction')} AS filled FROM messages
           WHERE instruction IS NOT NULL AND regexp_matches(instruction, '{PLACEHOLDER}'))
SELECT row_id, original, filled, regexp_matches(filled, '{PLACEHOLDER}') AS unresolved FROM t
"""


def audit_report(audit: DataFrame, examples: int = 5) -> dict:
    """Filled-row count and examples; raises when any placeholder is unresolved."""
    counts = audit.agg(F.count(F.lit(1)).alias("rows"), F.count_if("unresolved").alias("unresolved")).first()
    sample = [r.asDict() for r in audit.where(~F.col("unresolved")).orderBy("row_id").limit(examples).collect()]
    report = {"filled": counts["rows"] - counts["unresolved"], "examples": sample}
    log.info("placeholders filled in %d rows, e.g. %s", report["filled"], sample)
    enforce(audit.where("unresolved"), "unresolved_placeholders")
    return report


def word_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitespace-separated words per text (null for a null text)."""
    return profile.word_counts(messages(spark, source_dir))


WORD_COUNTS_SQL = f"""
SELECT row_id, {sql_word_count('instruction')} AS words FROM messages
"""


def text_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a placeholder, a digit of any script, or a non-ASCII character."""
    return profile.text_flags(messages(spark, source_dir))


TEXT_FLAGS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE regexp_matches(instruction, '{PLACEHOLDER}')) AS BIGINT) AS with_placeholder,
       CAST(count(*) FILTER (WHERE regexp_matches(instruction, '\\p{{Nd}}')) AS BIGINT) AS with_digit,
       CAST(count(*) FILTER (WHERE regexp_matches(instruction, '[^\\x00-\\x7F]')) AS BIGINT) AS non_ascii
FROM messages WHERE instruction IS NOT NULL
"""


def placeholder_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct placeholder strings, known or not, with occurrence and row counts."""
    return profile.placeholder_slots(messages(spark, source_dir))


_KNOWN_SQL = ", ".join("'{{" + s + "}}'" for s in (
    "Order Number", "Account Type", "Person Name", "Account Category", "Refund Amount", "Currency Symbol",
    "Delivery City", "Delivery Country", "Invoice Number"))

PLACEHOLDER_SLOTS_SQL = f"""
WITH found AS (SELECT row_id, unnest(regexp_extract_all(instruction, '{PLACEHOLDER}')) AS placeholder
               FROM messages WHERE instruction IS NOT NULL)
SELECT placeholder, placeholder IN ({_KNOWN_SQL}) AS known, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT row_id) AS BIGINT) AS rows
FROM found GROUP BY placeholder
"""


def read_parquet_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus read with a declared schema; a missing declared column fails the read."""
    return read_declared(spark, table_path(source_dir, "messages"), CORPUS_SCHEMA)


READ_PARQUET_CORPUS_SQL = "SELECT row_id, instruction, intent FROM messages"

# --- the clean corpus and its profiles ----------------------------------------

CLEAN_CORPUS_CTE = f"""
normalized AS (SELECT row_id, {sql_strip(sql_null_like('instruction'))} AS instruction,
                      {sql_strip(sql_null_like('intent'))} AS intent FROM messages),
nvalid AS (SELECT * FROM normalized WHERE instruction IS NOT NULL AND intent IS NOT NULL
           AND instruction <> '' AND intent <> ''),
ngroups AS (SELECT instruction, min(row_id) AS row_id, arg_min(intent, row_id) AS intent,
                   min(intent) <> max(intent) AS conflicting FROM nvalid GROUP BY instruction),
clean AS (SELECT row_id, instruction, intent FROM ngroups WHERE NOT conflicting)
"""


def length_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word-count summary of the clean corpus with exact interpolated percentiles."""
    return profile.length_summary(clean_corpus(spark, source_dir))


LENGTH_SUMMARY_SQL = f"""
WITH {CLEAN_CORPUS_CTE}, w AS (SELECT {sql_word_count('instruction')} AS w FROM clean)
SELECT CAST(count(w) AS BIGINT) AS n, avg(w) AS mean, stddev_samp(w) AS std, min(w) AS "min",
       quantile_cont(w, 0.05) AS p5, quantile_cont(w, 0.5) AS p50, quantile_cont(w, 0.95) AS p95, max(w) AS "max"
FROM w
"""


def length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen equal-width word-count bins over the clean corpus."""
    return profile.length_histogram(clean_corpus(spark, source_dir))


LENGTH_HISTOGRAM_SQL = f"""
WITH {CLEAN_CORPUS_CTE}, w AS (SELECT {sql_word_count('instruction')} AS w FROM clean),
b AS (SELECT min(w) AS lo, max(w) AS hi FROM w),
c AS (SELECT CAST(CASE WHEN hi = lo THEN 8 ELSE least(15, floor((w - lo) * 16 / (hi - lo))) END AS INTEGER) AS bin,
             count(*) AS rows FROM w, b GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(16))
SELECT bins.bin, CAST(lo + bins.bin * (hi - lo) / 16 AS DOUBLE) AS lower,
       CAST(lo + (bins.bin + 1) * (hi - lo) / 16 AS DOUBLE) AS upper, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin
"""


def class_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per intent in the clean corpus and the largest/smallest ratio."""
    return profile.class_distribution(clean_corpus(spark, source_dir))


CLASS_DISTRIBUTION_SQL = f"""
WITH {CLEAN_CORPUS_CTE}, c AS (SELECT intent, count(*) AS rows FROM clean GROUP BY intent)
SELECT intent, CAST(rows AS BIGINT) AS rows, CAST(max(rows) OVER () AS DOUBLE) / min(rows) OVER () AS imbalance_ratio
FROM c
"""


def approx_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word-count percentiles of the clean corpus from a quantile sketch (rank error ≤ n/10000)."""
    return profile.approx_length_quantiles(clean_corpus(spark, source_dir))


def approx_distinct_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and an estimate of distinct stripped texts per stripped intent (about 1% error)."""
    m = clean.valid_pairs(clean.strip_text(messages(spark, source_dir)))
    return profile.approx_distinct_texts(m)


# --- preparing the corpus ------------------------------------------------------

def prepare(messages_df: DataFrame, seed: int = 42) -> DataFrame:
    """Clean → gate conflicts → dedup → fill → quarantine unresolved → gate conflicts → dedup.

    Returns one row per prepared message (``status`` ``kept``) and one per
    quarantined row, whose status says why: ``null_or_blank``,
    ``conflicting_label``, ``unresolved_placeholder`` or
    ``conflicting_label_after_fill``.  Rows removed as duplicates are not
    listed; ``copies`` counts the valid input rows an output row stands for
    and ``merged`` the filled rows a kept row stands for, so the rows each
    dedup removed follow from the output.

    Texts are grouped with partial aggregation, so a text held by a third
    of all rows collapses before the shuffle; only rows of conflicting texts
    are joined back to the groups.  The groups are stored with their filled
    texts, since every status but ``null_or_blank`` follows from them.
    """
    missing = [c for c in COLS if c not in messages_df.columns]
    if missing:
        raise ValueError(f"corpus lacks column(s) {missing}")
    normalized = clean.normalize_missing(messages_df.select(*COLS))
    bad = (F.col("instruction").isNull() | F.col("intent").isNull() | (F.col("instruction") == "")
           | (F.col("intent") == ""))
    valid = normalized.where(~bad)
    g1 = written(clean.text_groups(valid).withColumn("filled", F.when(~F.col("conflicting"), fill("instruction", seed))), "text_groups")
    conflicted = valid.join(g1.where("conflicting").select("instruction"), "instruction", "left_semi").select(
        "row_id", "instruction", "intent", F.col("instruction").alias("original"),
        F.lit("conflicting_label").alias("status"), F.lit(None).cast("long").alias("copies"),
        F.lit(None).cast("long").alias("merged"))
    filled = g1.where(~F.col("conflicting")).select(
        "row_id", F.col("filled").alias("instruction"), "intent", F.col("instruction").alias("original"), "copies")
    unresolved = filled.where(has_placeholder("instruction")).select(
        "row_id", "instruction", "intent", "original", F.lit("unresolved_placeholder").alias("status"), "copies",
        F.lit(None).cast("long").alias("merged"))
    resolved = filled.where(~has_placeholder("instruction"))
    g2 = resolved.groupBy("instruction").agg(
        F.min("row_id").alias("row_id"), F.min_by("intent", "row_id").alias("intent"),
        F.min_by("original", "row_id").alias("original"), F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("merged"), (F.min("intent") != F.max("intent")).alias("conflicting"))
    kept = g2.where(~F.col("conflicting")).select(
        "row_id", "instruction", "intent", "original", F.lit("kept").alias("status"), "copies", "merged")
    conflicted_after = resolved.join(g2.where("conflicting").select("instruction"), "instruction", "left_semi").select(
        "row_id", "instruction", "intent", "original", F.lit("conflicting_label_after_fill").alias("status"),
        "copies", F.lit(None).cast("long").alias("merged"))
    invalid = normalized.where(bad).select(
        "row_id", "instruction", "intent", F.col("instruction").alias("original"),
        F.lit("null_or_blank").alias("status"), F.lit(None).cast("long").alias("copies"),
        F.lit(None).cast("long").alias("merged"))
    return invalid.unionByName(conflicted).unionByName(unresolved).unionByName(conflicted_after).unionByName(kept)


def prepare_corpus(spark: SparkSession, source_dir: str, seed: int = 42, output: str | None = None) -> DataFrame:
    """Prepared corpus: clean, conflict-free, deduplicated and placeholder-filled; written as a table.

    The prepared rows and the quarantine are written once under ``output``
    (a fresh folder by default), partitioned by status: ``status=kept`` is the
    prepared corpus and the other partitions are the quarantine with its
    reasons.  The
    returned DataFrame reads the kept partition back, so later jobs do not
    recompute the preparation.
    """
    out = output or fresh_path(spark, "prepared")
    prepare(messages(spark, source_dir), seed).write.mode("errorifexists").partitionBy("status").parquet(out)
    rows = spark.read.parquet(out)
    report = rows.agg(
        F.sum(F.col("copies") - F.coalesce(F.col("merged"), F.lit(1))).alias("removed_first_dedup"),
        F.sum(F.col("merged") - 1).alias("removed_second_dedup"),
        F.count_if((F.col("status") == "kept") & (F.col("original") != F.col("instruction"))).alias("filled"),
    ).first()
    examples = (rows.where((F.col("status") == "kept") & (F.col("original") != F.col("instruction")))
                .select("row_id", "original", "instruction").orderBy("row_id").limit(5).collect())
    log.info("prepared corpus: %s; filled e.g. %s", report.asDict(), [r.asDict() for r in examples])
    return rows.where(F.col("status") == "kept").select(*COLS)


PREPARE_CORPUS_SQL = f"""
WITH {CLEAN_CORPUS_CTE},
filled AS (SELECT row_id, {sql_fill('instruction')} AS instruction, intent FROM clean),
resolved AS (SELECT * FROM filled WHERE NOT regexp_matches(instruction, '{PLACEHOLDER}')),
fgroups AS (SELECT instruction, min(row_id) AS row_id, arg_min(intent, row_id) AS intent,
                   min(intent) <> max(intent) AS conflicting FROM resolved GROUP BY instruction)
SELECT row_id, instruction, intent FROM fgroups WHERE NOT conflicting
"""


def label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored labels that are not published labels, with the published label they match after
    stripping and lower-casing (null when none does) and their row count.

    This is the list behind a label-normalisation rule: padded or upper- and
    title-cased spellings of a known intent, and values that match nothing.
    """
    from ..sources.tables import load as load_table
    vocab = load_table(spark, source_dir, "label_map", ["intent"])
    stored = messages(spark, source_dir).where(F.col("intent").isNotNull()).groupBy("intent").agg(
        F.count(F.lit(1)).alias("rows"))
    unknown = stored.join(F.broadcast(vocab), "intent", "left_anti").withColumn(
        "_folded", F.lower(strip("intent")))
    canonical = vocab.select(F.col("intent").alias("canonical"))
    return unknown.join(F.broadcast(canonical), F.col("_folded") == F.col("canonical"), "left").select(
        "intent", "canonical", F.col("rows").cast("long"))


LABEL_VARIANTS_SQL = f"""
WITH s AS (SELECT intent, count(*) AS rows FROM messages WHERE intent IS NOT NULL GROUP BY intent),
u AS (SELECT * FROM s WHERE intent NOT IN (SELECT intent FROM label_map))
SELECT u.intent, l.intent AS canonical, CAST(u.rows AS BIGINT) AS rows
FROM u LEFT JOIN label_map l ON lower({sql_strip('u.intent')}) = l.intent
"""
