"""Session-level helpers: shared work folders, size-checked broadcasts and gates."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("lexiflow")

# Broadcast only lookup tables at or below this many rows; larger ones are
# joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 1_000_000


class GateError(RuntimeError):
    """A data-quality gate found violations; the job must not continue."""

    def __init__(self, gate: str, count: int, sample: list):
        super().__init__(f"gate {gate!r} failed: {count} violation(s), e.g. {sample}")
        self.gate = gate
        self.count = count
        self.sample = sample


def enforce(violations: DataFrame, gate: str, sample: int = 5) -> DataFrame:
    """Raise :class:`GateError` when ``violations`` has rows; return it otherwise."""
    rows = violations.limit(sample).collect()
    if rows:
        raise GateError(gate, violations.count(), [r.asDict() for r in rows])
    return violations


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    Taken from ``spark.checkpoint.dir``, which on a cluster names shared storage
    every executor can reach.  Jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name shared storage")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared root, e.g. ``work_path(spark, "lake", "commands")``."""
    return "/".join([shared_root(spark), "lexiflow", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it back.

    Later steps read the stored rows, so a lost executor never recomputes them.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_path(spark, "checkpoints"))
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a lookup table whose row count is checked first.

    Above ``limit`` rows the table is returned without a hint and the planner
    picks a shuffle join.
    """
    n = df.count()
    if n <= limit:
        return F.broadcast(df)
    log.warning("lookup of %d rows exceeds broadcast limit %d; using a shuffle join", n, limit)
    return df


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
