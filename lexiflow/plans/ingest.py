"""Moving messages between the corpus, the message topics and the lakehouse table.

The topic jobs read ``topic_log``, the records of both topics as read from the
broker (Kafka in production; ``sources.topic.read_topic`` takes either).  The
lake jobs take the name of a catalog table created by ``ensure_table``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import lake, topic
from ..sources.tables import MESSAGE_SCHEMA, load, read_declared, table_path
from ..session import fresh_path

log = logging.getLogger("lexiflow")


def topic_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, "topic_log", ["topic", "partition", "offset", "key", "value", "timestamp"])


def decode_topic_records(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every record of both topics decoded; malformed payloads flagged and quarantined with their raw value."""
    decoded = topic.decode_records(topic_records(spark, source_dir), keep_raw=True)
    target = quarantine or fresh_path(spark, "topic_quarantine")
    decoded.where("malformed").select("topic", "partition", "offset", "raw_value").write.mode("errorifexists").parquet(
        target)
    return decoded.drop("raw_value")


def _sql_field(name: str) -> str:
    return f"""CASE WHEN NOT ok THEN NULL
        WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}')
        WHEN json_type(j, '$.{name}') IS NULL OR json_type(j, '$.{name}') = 'NULL' THEN NULL
        ELSE CAST(json_extract(j, '$.{name}') AS VARCHAR) END"""


DECODED_TOPIC_CTE = f"""
raw AS (SELECT topic, "partition", "offset", key, value, "timestamp",
               coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' END, false) AS ok
        FROM topic_log),
parsed AS (SELECT *, CASE WHEN ok THEN decode(value) END AS j FROM raw),
decoded AS (SELECT topic, "partition", "offset", decode(key) AS command_key, {_sql_field('instruction')} AS instruction,
                   {_sql_field('intent')} AS intent, "timestamp" AS kafka_timestamp, NOT ok AS malformed, key, value
            FROM parsed)"""

DECODE_TOPIC_RECORDS_SQL = f"""
WITH {DECODED_TOPIC_CTE}
SELECT topic, "partition", "offset", command_key, instruction, intent, kafka_timestamp, malformed FROM decoded
"""


def profile_topic_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic: malformed payloads, missing fields, key/label mismatches and redeliveries."""
    return topic.profile_payloads(topic_records(spark, source_dir))


PROFILE_TOPIC_PAYLOADS_SQL = f"""
WITH {DECODED_TOPIC_CTE},
t AS (SELECT topic, CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE malformed) AS BIGINT) AS malformed,
             CAST(count(*) FILTER (WHERE instruction IS NULL) AS BIGINT) AS null_instruction,
             CAST(count(*) FILTER (WHERE intent IS NULL) AS BIGINT) AS null_intent,
             CAST(count(*) FILTER (WHERE command_key IS DISTINCT FROM
                  CASE WHEN topic = 'commands-stream' THEN 'unknown_intent' ELSE intent END) AS BIGINT) AS key_mismatch
      FROM decoded GROUP BY topic),
r AS (SELECT topic, CAST(sum(n - 1) AS BIGINT) AS redelivered FROM
        (SELECT topic, "partition", key, value, count(*) AS n FROM topic_log GROUP BY ALL) GROUP BY topic)
SELECT t.*, coalesce(r.redelivered, 0) AS redelivered FROM t LEFT JOIN r USING (topic)
"""


def read_topic_range(spark: SparkSession, source_dir: str, name: str = topic.BATCH_TOPIC,
                     start: dict[int, int] | None = None, end: dict[int, int] | None = None) -> DataFrame:
    """Records of one topic with start <= offset < end (earliest to latest by default)."""
    return topic.read_topic(spark, name, fmt="parquet", path=table_path(source_dir, "topic_log"), start=start,
                            end=end)


READ_TOPIC_RANGE_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp" FROM topic_log WHERE topic = 'commands-batch'
"""


def publish_batch_topic(spark: SparkSession, source_dir: str, topics: str | None = None) -> DataFrame:
    """Encode every message as a labelled record and publish it to the batch topic.

    Returns the published records as read back from the topic folder.
    """
    target = topics or fresh_path(spark, "topics")
    m = read_declared(spark, table_path(source_dir, "messages"), MESSAGE_SCHEMA)
    topic.publish(topic.encode_labeled(m), topic.BATCH_TOPIC, path=target)
    return topic.read_published(spark, target, topic.BATCH_TOPIC)


def _sql_json_member(name: str) -> str:
    return f"""CASE WHEN {name} IS NOT NULL THEN '"{name}":' || CAST(to_json({name}) AS VARCHAR) END"""


PUBLISH_BATCH_TOPIC_SQL = f"""
SELECT 'commands-batch' AS topic, encode(intent) AS key,
       encode('{{' || concat_ws(',', {_sql_json_member('instruction')}, {_sql_json_member('intent')}) || '}}') AS value
FROM messages
"""


def lake_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the lakehouse table holds more than once, with their copies."""
    return lake.duplicate_rows(load(spark, source_dir, "lake_commands", list(lake.LAKE_COLUMNS)))


LAKE_DUPLICATE_REPORT_SQL = """
SELECT command_key, instruction, intent, kafka_timestamp, CAST(count(*) AS BIGINT) AS copies
FROM lake_commands GROUP BY ALL HAVING count(*) > 1
"""


def preview_lake(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Ten rows of the lakehouse table as stored."""
    return load(spark, source_dir, "lake_commands", list(lake.LAKE_COLUMNS)).limit(n)


# --- jobs that change a lakehouse table ---------------------------------------

def ingest_topic(spark: SparkSession, records: DataFrame, table: str, location: str | None = None,
                 provider: str = "parquet") -> DataFrame:
    """Decode the batch topic's records and append them; a rerun appends them again."""
    lake.ensure_table(spark, table, location, provider)
    lake.append_table(topic.lake_rows(topic.decode_records(records)), table)
    return lake.read_table(spark, table)


def merge_topic(spark: SparkSession, records: DataFrame, table: str) -> DataFrame:
    """Insert only the decoded rows the table lacks; running it again adds nothing."""
    n = lake.merge_into(spark, topic.lake_rows(topic.decode_records(records)), table)
    log.info("merged %d new rows into %s", n, table)
    return lake.read_table(spark, table)


def dedup_table(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite the table to one copy of each distinct row."""
    lake.rewrite_distinct(spark, table)
    return lake.read_table(spark, table)


_BATCH_ROWS_CTE = f"""{DECODED_TOPIC_CTE},
batch AS (SELECT command_key, instruction, intent, kafka_timestamp FROM decoded WHERE topic = 'commands-batch')"""

INGEST_TOPIC_TO_LAKE_SQL = f"""
WITH {_BATCH_ROWS_CTE}
SELECT command_key, instruction, intent, kafka_timestamp FROM lake_commands UNION ALL SELECT * FROM batch
"""

MERGE_TOPIC_INTO_LAKE_SQL = f"""
WITH {_BATCH_ROWS_CTE}
SELECT command_key, instruction, intent, kafka_timestamp FROM lake_commands
UNION ALL
(SELECT DISTINCT * FROM batch EXCEPT SELECT command_key, instruction, intent, kafka_timestamp FROM lake_commands)
"""

DEDUP_LAKE_COMMANDS_SQL = "SELECT DISTINCT command_key, instruction, intent, kafka_timestamp FROM lake_commands"


def redelivered_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each redelivered topic record with the offset of its first delivery."""
    return topic.redeliveries(topic_records(spark, source_dir))


REDELIVERED_RECORDS_SQL = """
WITH g AS (SELECT topic, "partition", key, value, min("offset") AS first_offset FROM topic_log
           GROUP BY ALL HAVING count(*) > 1)
SELECT t.topic, t."partition", t."offset", g.first_offset FROM topic_log t
JOIN g ON t.topic = g.topic AND t."partition" = g."partition" AND t.key IS NOT DISTINCT FROM g.key
     AND t.value IS NOT DISTINCT FROM g.value
WHERE t."offset" > g.first_offset
"""


def late_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of both topics delivered with a broker time earlier than a lower offset's."""
    return topic.late_records(topic_records(spark, source_dir))


LATE_RECORDS_SQL = """
WITH r AS (SELECT topic, "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
           FROM topic_log)
SELECT topic, "partition", "offset", "timestamp", latest_before,
       (epoch_us(latest_before) - epoch_us("timestamp")) / 1000000.0 AS behind_seconds
FROM r WHERE "timestamp" < latest_before
"""


def topic_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest offset and time per topic partition, and how far the lakehouse table trails the labelled topic.

    Equal records are counted before they are looked up in the table, so a much repeated record is one row there.
    """
    records = topic_records(spark, source_dir)
    stored = load(spark, source_dir, "lake_commands", list(lake.LAKE_COLUMNS))
    newest = records.groupBy("topic", "partition").agg(F.max("offset").alias("newest_offset"), F.max("timestamp").alias("newest_timestamp"))
    decoded = (topic.decode_records(records.where(F.col("topic") == topic.BATCH_TOPIC))
               .groupBy("partition", *lake.LAKE_COLUMNS).agg(F.count("*").alias("n")))
    held = stored.distinct()
    same = [decoded[c].eqNullSafe(held[c]) for c in lake.LAKE_COLUMNS]
    missing = (decoded.join(held, same, "left_anti").groupBy("partition").agg(F.sum("n").alias("missing"))
               .withColumn("topic", F.lit(topic.BATCH_TOPIC)))
    latest = stored.agg(F.max(F.unix_micros("kafka_timestamp"))).scalar()
    taken = F.col("topic") == topic.BATCH_TOPIC
    behind = (F.unix_micros("newest_timestamp") - latest) / 1e6
    return newest.join(missing, ["topic", "partition"], "left").select(
        "topic", "partition", "newest_offset", "newest_timestamp",
        F.when(taken & behind.isNotNull(), F.greatest(behind, F.lit(0.0))).alias("lag_seconds"),
        F.when(taken, F.coalesce("missing", F.lit(0))).cast("long").alias("missing_records"))


TOPIC_LAG_SQL = f"""
WITH {DECODED_TOPIC_CTE},
n AS (SELECT topic, "partition", max("offset") AS newest_offset, max("timestamp") AS newest_timestamp FROM topic_log GROUP BY ALL),
m AS (SELECT topic, "partition", count(*) AS missing FROM decoded d WHERE topic = 'commands-batch' AND NOT EXISTS (
        SELECT 1 FROM lake_commands l WHERE l.command_key IS NOT DISTINCT FROM d.command_key
        AND l.instruction IS NOT DISTINCT FROM d.instruction AND l.intent IS NOT DISTINCT FROM d.intent
        AND l.kafka_timestamp IS NOT DISTINCT FROM d.kafka_timestamp) GROUP BY ALL)
SELECT n.*, CASE WHEN topic = 'commands-batch' THEN greatest(0.0, (epoch_us(newest_timestamp)
            - (SELECT max(epoch_us(kafka_timestamp)) FROM lake_commands)) / 1000000.0) END AS lag_seconds,
       CASE WHEN topic = 'commands-batch' THEN CAST(coalesce(missing, 0) AS BIGINT) END AS missing_records
FROM n LEFT JOIN m USING (topic, "partition")
"""
