"""Splitting the prepared corpus and checking the splits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import splits as sp
from ..session import enforce, fresh_path
from ..sources import snapshots
from .corpus import PREPARE_CORPUS_SQL, prepare_corpus

log = logging.getLogger("lexiflow")


def write_splits(df: DataFrame, path: str) -> DataFrame:
    """Write splits partitioned by ``split`` to a new folder, read back and check them."""
    df.write.mode("errorifexists").partitionBy("split").parquet(path)
    return _read(df.sparkSession, path)


def read_splits(spark: SparkSession, root: str) -> DataFrame:
    """The splits that the last successful run of :func:`split_corpus` put into ``root``."""
    path = snapshots.current(spark, root)
    if path is None:
        raise ValueError(f"no finished splits in {root}")
    return _read(spark, path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    back = spark.read.parquet(path)
    expected = {"row_id", "instruction", "intent", "split"}
    if not expected <= set(back.columns):
        raise ValueError(f"split files at {path} lack columns {expected - set(back.columns)}")
    return back.select("row_id", "instruction", "intent", "split")


def split_prepared(prepared: DataFrame, output: str, seed: int = 42, strict_coverage: bool = False) -> DataFrame:
    """Stratified 70/10/20 split of a prepared corpus, written and gated.

    The row-count and leakage gates always fail the job.  Labels with too few
    rows to reach every split make the coverage gate fail on an otherwise
    correct split, so by default its violations are written inside the
    split folder (``_coverage``) and logged; ``strict_coverage`` turns them into a failure.
    """
    back = write_splits(sp.stratified_split(prepared, seed=seed), output)
    source_rows = prepared.count()
    counts = {r["split"]: r["rows"] for r in sp.split_summary(back).collect()}
    if sum(counts.values()) != source_rows:
        raise ValueError(f"split rows {counts} do not add up to the {source_rows} prepared rows")
    enforce(sp.split_leakage(back), "split_leakage")
    coverage = sp.label_coverage(back)
    if strict_coverage:
        enforce(coverage, "label_coverage")
    else:
        # Inside the split folder; the leading underscore hides it from readers of the splits.
        coverage.write.mode("errorifexists").parquet(f"{output}/_coverage")
        gaps = back.sparkSession.read.parquet(f"{output}/_coverage").count()
        if gaps:
            log.warning("label coverage: %d (split, label) gaps, listed in %s/_coverage", gaps, output)
    log.info("split sizes %s", counts)
    return back


def split_corpus(spark: SparkSession, source_dir: str, seed: int = 42, strict_coverage: bool = False,
                 output: str | None = None) -> DataFrame:
    """Prepare the corpus and cut reproducible stratified train/validation/test splits.

    They replace what readers of the folder ``output`` saw before, once all gates have passed; a
    failed run changes nothing for them.  By default it is a new folder under the session's shared
    root.  The reports below take it as ``splits``; without it they split the corpus anew.
    """
    root = output or fresh_path(spark, "splits")
    run = snapshots.new_folder(root)
    prepared = prepare_corpus(spark, source_dir, seed, output=f"{run}/prepared")
    out = split_prepared(prepared, f"{run}/splits", seed, strict_coverage)
    snapshots.make_current(spark, root, f"{run}/splits")
    return out


def existing_or_new(spark: SparkSession, source_dir: str, splits: str | None) -> DataFrame:
    return read_splits(spark, splits) if splits else split_corpus(spark, source_dir)


def split_summary(spark: SparkSession, source_dir: str, splits: str | None = None) -> DataFrame:
    """Rows and distinct intents per split."""
    return sp.split_summary(existing_or_new(spark, source_dir, splits))


def split_counts_by_intent(spark: SparkSession, source_dir: str, splits: str | None = None) -> DataFrame:
    """Examples of each intent in each split."""
    return sp.split_counts_by_intent(existing_or_new(spark, source_dir, splits))


def split_leakage(spark: SparkSession, source_dir: str, splits: str | None = None) -> DataFrame:
    """Texts present in more than one split (empty for a correct split)."""
    return sp.split_leakage(existing_or_new(spark, source_dir, splits))


def label_coverage(spark: SparkSession, source_dir: str, splits: str | None = None) -> DataFrame:
    """Training labels missing from a split, or split labels outside the training set."""
    return sp.label_coverage(existing_or_new(spark, source_dir, splits))


def label_vocabulary(spark: SparkSession, source_dir: str, expected: int | None = None,
                     splits: str | None = None) -> DataFrame:
    """Sorted training intents numbered from zero."""
    return sp.label_vocabulary(existing_or_new(spark, source_dir, splits), expected=expected)


def _stage_sql(source: str, stage: str, held: str) -> str:
    return f"""
{stage}_h AS (SELECT *, md5('42|{stage}|' || instruction) AS hh FROM {source}),
{stage}_n AS (SELECT intent, CAST(count(*) AS HUGEINT) AS n_c FROM {source} GROUP BY intent),
{stage}_t AS (SELECT sum(n_c) AS n FROM {stage}_n),
{stage}_b AS (SELECT intent, n_c, n, n - ({held}) AS keep, (n_c * (n - ({held}))) // n AS base,
                     (n_c * (n - ({held}))) % n AS rem FROM {stage}_n, {stage}_t),
{stage}_q AS (SELECT intent, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, intent)
                     <= keep - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM {stage}_b),
{stage}_r AS (SELECT h.*, row_number() OVER (PARTITION BY h.intent ORDER BY hh, row_id) AS rk, q.quota
              FROM {stage}_h h JOIN {stage}_q q USING (intent))"""


SPLIT_CORPUS_SQL = f"""
WITH prepared AS ({PREPARE_CORPUS_SQL}),
{_stage_sql('prepared', 'test', '(n + 4) // 5')},
rest AS (SELECT row_id, instruction, intent FROM test_r WHERE rk <= quota),
{_stage_sql('rest', 'validation', '(n + 7) // 8')}
SELECT row_id, instruction, intent, 'test' AS split FROM test_r WHERE rk > quota
UNION ALL
SELECT row_id, instruction, intent, CASE WHEN rk > quota THEN 'validation' ELSE 'train' END FROM validation_r
"""

SPLIT_SUMMARY_SQL = f"""
WITH s AS ({SPLIT_CORPUS_SQL})
SELECT split, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT intent) AS BIGINT) AS intents FROM s GROUP BY split
"""

SPLIT_COUNTS_BY_INTENT_SQL = f"""
WITH s AS ({SPLIT_CORPUS_SQL})
SELECT split, intent, CAST(count(*) AS BIGINT) AS rows FROM s GROUP BY split, intent
"""

LABEL_VOCABULARY_SQL = f"""
WITH s AS ({SPLIT_CORPUS_SQL}), l AS (SELECT DISTINCT intent FROM s WHERE split = 'train')
SELECT intent, CAST(row_number() OVER (ORDER BY intent) - 1 AS INTEGER) AS label_id FROM l
"""

SPLIT_LEAKAGE_SQL = f"""
WITH s AS ({SPLIT_CORPUS_SQL})
SELECT instruction, list_sort(list(DISTINCT split)) AS splits FROM s GROUP BY instruction
HAVING count(DISTINCT split) > 1
"""

LABEL_COVERAGE_SQL = f"""
WITH s AS ({SPLIT_CORPUS_SQL}), o AS (SELECT DISTINCT split, intent FROM s),
t AS (SELECT intent FROM o WHERE split = 'train'), names AS (SELECT DISTINCT split FROM o)
SELECT names.split, t.intent, 'missing' AS status FROM names CROSS JOIN t
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.split = names.split AND o.intent = t.intent)
UNION ALL
SELECT o.split, o.intent, 'extra' FROM o WHERE o.intent NOT IN (SELECT intent FROM t)
"""
