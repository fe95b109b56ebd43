"""Conversion of legacy ARC archives to WARC, and reading WARC back."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm.tables import written
from lexiflow.session import bounded_broadcast

# Fields of a record's header line in the two versions of the format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
MOST_BROADCAST = 200_000  # repeated payloads whose digests are sent to every task, at about 150 bytes each
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARSED = ("archive string, position bigint, url string, ip string, date string, content_type string, "
          "http_head binary, payload binary, payload_bytes bigint, payload_digest string")


def inflated(content: bytes) -> bytes:
    """An archive's bytes; compressed ones consist of one or more gzip members."""
    if content[:2] != b"\x1f\x8b":
        return content
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP status line with headers, up to the blank line, and the payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(at, len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    at, size = min(ends, default=(len(block), 0))
    return block[:at + size], block[at + size:]


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of every record of an ARC file.

    The file starts with a record whose block names the version (``1 0 ...`` or ``2 0 ...``),
    which decides the fields of all header lines.  Blocks end where their declared length
    says, whatever they contain.
    """
    fields, at = None, 0
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].rstrip(b"\r")
        if not line:
            at = end + 1 if end >= 0 else len(content)
            continue
        length = line.rpartition(b" ")[2]
        if end < 0 or not length.isdigit() or end + 1 + int(length) > len(content):
            raise ValueError(f"no ARC record at byte {at}: {line[:80]!r}")
        block = content[end + 1:end + 1 + int(length)]
        if fields is None:
            version = block.split(b" ", 1)[0]
            if not line.startswith(b"filedesc://") or not version.isdigit() or int(version) not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version: {block[:40]!r}")
            fields = ARC_FIELDS[int(version)]
        else:
            # Only the URL may hold spaces, so the other fields count from the end.
            values = line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
            if len(values) != len(fields):
                raise ValueError(f"no ARC record at byte {at}: {line[:80]!r}")
            yield at, dict(zip(fields, values, strict=True)), block
        at = end + 1 + int(length)


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC archives given as ``path`` and ``content``, as Spark's ``binaryFile`` source reads them.

    Null and empty archives have no records; damaged ones raise an error that names the byte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                rows = []
                for at, head, block in arc_records(inflated(content.as_py() or b"")):
                    http, payload = http_parts(block)
                    rows.append((path.as_py(), at, head["url"], head["ip"], head["date"], head["content_type"], http, payload,
                                 len(payload), sha1_base32(payload)))
                if rows:
                    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.binary(), pa.int64(), pa.string()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PARSED.split(", ")])

    return archives.select("path", "content").mapInArrow(run, PARSED)


def http_header(head, name: str):
    """The value of an HTTP header in the bytes of a status line with headers; null if it has none."""
    found = F.regexp_extract(head.cast("string"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(found, F.lit(""))


def mark_revisits(records: DataFrame, order_column: str, least_bytes: int = 0) -> DataFrame:
    """``records`` with ``record_id`` and, for repeated payloads, ``refers_to``.

    Of the records with equal payloads of ``least_bytes`` or more, that with the smallest
    ``order_column`` is kept in full, and the others refer to its record id.  Rows without a value
    there are never referred to and stay in full.  The records are stored first, so archives are
    parsed once and the search for equal payloads reads only their digests.
    """
    identified = written(records, "archive-records").withColumn("record_id", F.concat(F.lit("urn:uuid:"), record_uuid("archive", "position", "payload_digest")))
    payload = ["payload_digest", "payload_bytes"]
    firsts = (identified.where((F.col("payload_bytes") >= least_bytes) & F.col(order_column).isNotNull())
              .groupBy(*payload).agg(F.min(F.struct(order_column, "record_id")).alias("first"), F.count("*").alias("copies"))
              .where("copies > 1").select(*payload, F.col("first.record_id").alias("original")))
    refers = F.when(F.col(order_column).isNotNull() & (F.col("original") != F.col("record_id")), F.col("original"))
    # One row for each repeated payload; with few of them the stored payloads are not shuffled.
    return identified.join(bounded_broadcast(firsts, MOST_BROADCAST), payload, "left").withColumn("refers_to", refers).drop("original")


def record_uuid(*columns: str):
    """A UUID (version 5 layout) from the SHA-1 of the given columns, so a repeated task gives the same one."""
    digest = F.sha1(F.concat_ws("\n", *columns))
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.concat(F.lit("5"), F.substring(digest, 14, 3)),
                       F.concat(F.lit("a"), F.substring(digest, 18, 3)), F.substring(digest, 21, 12))


def write_warc(records: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write marked ARC records as gzipped WARC 1.1 files in the new folder ``path``.

    A record is one row of Spark's text writer, whose separator is the two line ends that
    close a WARC record.  Repeated payloads become ``revisit`` records with only the HTTP headers.
    Dates that cannot be read become the first second of 1970.
    """
    http = F.octet_length("http_head") > 0
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    # ARC dates are in UTC; the offset keeps the session's time zone out of the check.
    readable = F.try_to_timestamp(F.concat("date", F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")).isNotNull()
    date = F.when(readable, F.regexp_replace("date", r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"))

    def line(name: str, value):
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.coalesce(date, F.lit("1970-01-01T00:00:00Z"))),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))))).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    (records.select(F.concat(head, block.cast("string")).alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of a WARC file."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}: {content[at:at + 80]!r}")
        head = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
        size = int(head["content-length"])
        yield head, content[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in ``path``: ``record_id``, ``record_type``, ``url``, ``http_head``,
    ``payload_bytes``, ``payload_digest`` (computed from the payload where the record holds it, else as declared)
    and ``refers_to``.  A revisit has a null ``payload_bytes``; its payload is that of the record it refers to.
    This index, without the payloads, is stored, so that later steps need not read the archives again.
    """
    names = ["record_id", "record_type", "url", "http_head", "payload_bytes", "payload_digest", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for head, block in warc_records(inflated(content.as_py())):
                    http, payload = http_parts(block)
                    revisit = head["warc-type"] == "revisit"
                    rows.append((head["warc-record-id"].strip("<>"), head["warc-type"], head.get("warc-target-uri"), http,
                                 None if revisit else len(payload),
                                 head["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1_base32(payload),
                                 head["warc-refers-to"].strip("<>") if revisit else None))
                if rows:
                    kinds = [pa.string()] * 3 + [pa.binary(), pa.int64(), pa.string(), pa.string()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    found = files.mapInArrow(run, "record_id string, record_type string, url string, http_head binary, payload_bytes bigint, "
                                  "payload_digest string, refers_to string")
    return written(found, "warc-index")


def resolve_revisits(records: DataFrame, id_column: str) -> DataFrame:
    """Every WARC record with its full payload's size, and the ``id_column`` of the record it refers to."""
    firsts = records.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct().join(
        records.select("record_id", F.col(id_column).alias("original"), F.col("payload_bytes").alias("original_bytes")), "record_id")
    return (records.join(firsts.withColumnRenamed("record_id", "refers_to"), "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("refers_to", "original_bytes")
            .withColumnRenamed("original", "refers_to"))
