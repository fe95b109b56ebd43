"""The lakehouse command table: create, append, merge, deduplicate, preview.

The table has four columns and no key.  The provider is a parameter:
``iceberg`` (or ``delta``) in production, ``parquet`` where no table-format
library is installed.  Every change is one write job followed by at most one
metadata step, so a failed job leaves the previous contents in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import exists, fresh_path, work_path

LAKE_COLUMNS = ("command_key", "instruction", "intent", "kafka_timestamp")
LAKE_DDL = "command_key STRING, instruction STRING, intent STRING, kafka_timestamp TIMESTAMP"


def ensure_table(spark: SparkSession, name: str, location: str | None = None, provider: str = "parquet",
                 namespace_location: str | None = None) -> None:
    """Create the namespace and the four-column table if they do not exist.

    Without an explicit ``namespace_location`` the namespace lives under the
    session's shared root, never in a machine-local warehouse folder.
    """
    if "." in name:
        ns = name.rsplit(".", 1)[0]
        where_ns = namespace_location or work_path(spark, "catalog", ns)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{where_ns}'")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({LAKE_DDL}) USING {provider}{where}")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*LAKE_COLUMNS)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows as they are; nothing is deduplicated, so a rerun doubles them."""
    df.select(*LAKE_COLUMNS).write.insertInto(name)


def append_once(df: DataFrame, name: str, commits: str, epoch: int) -> None:
    """Append the stream batch ``epoch`` unless the table holds it already.

    Two entries in the batch's own folder under ``commits`` frame the append: the first notes how many rows the
    table had in the batch's time range, the second that the append is done.  If a crash leaves only
    the first, that number tells whether the rows arrived.  A number that fits neither
    case means that another job wrote to the same time range meanwhile, which raises an error.
    """
    spark = df.sparkSession
    entry, log = "rows_before BIGINT", f"{commits}/epoch={epoch}"
    notes = [r.rows_before for r in spark.read.schema(entry).parquet(log).collect()] if exists(spark, log) else []
    if None in notes:
        return

    def note(rows_before: int | None) -> None:
        spark.createDataFrame([(rows_before,)], entry).write.mode("append").parquet(log)

    at = F.unix_micros("kafka_timestamp")
    first, last, size = df.agg(F.min(at), F.max(at), F.count("*")).first()
    held = _in_range(read_table(spark, name), (first, last)).count()
    if not notes:
        note(held)
    elif held not in (notes[0], notes[0] + size):
        raise RuntimeError(f"{name} had {notes[0]} rows in the range of batch {epoch} ({size} rows) and now has {held}; "
                           "another job has written to it")
    if not notes or held == notes[0]:
        append_table(df, name)
    note(None)


def _in_range(existing: DataFrame, bounds: tuple) -> DataFrame:
    """Rows without a timestamp or with one between ``bounds`` (microseconds); all rows if these are null."""
    if bounds[0] is None:
        return existing
    ts = F.col("kafka_timestamp")
    return existing.where(ts.isNull() | ts.between(*(F.timestamp_micros(F.lit(b)) for b in bounds)))


def _null_safe_keys(left: DataFrame, right: DataFrame):
    cond = None
    for c in LAKE_COLUMNS:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def merge_new_rows(df: DataFrame, existing: DataFrame, bounds: tuple | None = None) -> DataFrame:
    """Distinct rows of ``df`` the table does not hold yet (all four columns, nulls equal).

    With ``bounds`` = (earliest, latest) timestamp of ``df`` in microseconds, only existing
    rows in that range are read: no other row can be equal, and the literal
    range reaches the scan, which skips files and row groups outside it.
    """
    new = df.select(*LAKE_COLUMNS).distinct()
    if bounds is not None:
        existing = _in_range(existing, bounds)
    return new.join(existing.select(*LAKE_COLUMNS), _null_safe_keys(new, existing), "left_anti")


def merge_into(spark: SparkSession, df: DataFrame, name: str) -> int:
    """Insert only the rows the table lacks, as one append; returns the number inserted.

    The new rows are materialised before the insert, because the anti-join
    reads the table the insert writes to.
    """
    at = F.unix_micros("kafka_timestamp")  # local times would be ambiguous when clocks are put back
    bounds = tuple(df.agg(F.min(at), F.max(at)).first())
    staged = _stage(spark, merge_new_rows(df, read_table(spark, name), bounds))
    n = staged.count()
    if n:
        append_table(staged, name)
    return n


def _stage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back."""
    path = fresh_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows held two or more times, with their number of copies (nulls compare equal)."""
    return df.groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def rewrite_distinct(spark: SparkSession, name: str) -> None:
    """Replace the table's contents by its distinct rows in one metadata commit.

    The distinct rows are written to a new folder next to the current one and
    the table is then pointed at it; readers see either the old or the new
    contents, never a mix.
    """
    location = table_location(spark, name)
    target = f"{location.rstrip('/')}-v{uuid.uuid4().hex[:8]}"
    read_table(spark, name).distinct().write.parquet(target)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    spark.catalog.refreshTable(name)


def preview(spark: SparkSession, name: str, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of the current table: any ``n`` rows, or the first ``n`` in ``order_by`` order."""
    table = read_table(spark, name)
    return (table.orderBy(*order_by) if order_by else table).limit(n)
