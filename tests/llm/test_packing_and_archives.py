"""Packed sequences and archive conversion as exact round trips, on rows made up here."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexiflow.llm import archives, packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_is_packed_once(make_docs, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW", 3)
    rows = [(i, f"Text {i}: don't\n\n  split été 日本 " * (i * 7 % 90)) for i in range(50)] + [(60, None), (61, "<|endoftext|> x"), (62, "a" * 5000)]
    tokenizer = Tokenizer.from_file(vocabulary)
    got = packing.pack(make_docs(rows), packing.read_vocabulary(vocabulary), capacity=256).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in rows:
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = [x for r in own for x in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert (n := sum(r.length for r in own)) <= 256 and n & (n - 1) == 0
    assert packing.pack(make_docs([]), packing.read_vocabulary(vocabulary)).count() == 0


def test_costs_are_balanced():
    lengths = np.array([1000] * 8 + [100] * 80)
    load = np.zeros(8)
    for _, _, n, sequence in packing.assign(lengths, 2048):
        load[sequence] += n + n * n / 2048
    assert load.max() - load.min() < 200


def arc(version, payloads):
    more = b"" if version == 1 else b" 200 - - 0 x.arc"
    block = b"%d 0 test\nfields\n\n" % version
    out = b"filedesc://x.arc 0.0.0.0 20200101000000 text/plain%s %d\n%s\n" % (more, len(block), block)
    for i, payload in enumerate(payloads):
        http = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n%s" % (i, payload)
        out += b"http://a.org/a b/%d 192.0.2.1 20200102030405 text/html%s %d\n%s\n" % (i, more, len(http), http)
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_archives_survive_conversion(spark, tmp_path, version):
    payloads = [b"one", b"", b"with\r\n\r\nWARC/1.1\r\nlines\r\n\r\n", b"one", "été".encode(), b"", b"one", b"\xff\x00"]
    files = spark.createDataFrame([("x.arc", bytearray(arc(version, payloads))), ("none.arc", None)], "path STRING, content BINARY")
    number = archives.http_header(F.col("http_head"), "X-Number").cast("long")
    records = archives.mark_revisits(archives.read_arc(files).withColumn("n", number), "n")
    archives.write_warc(records, str(tmp_path / "warc"))
    stored = archives.read_warc(spark, str(tmp_path / "warc")).withColumn("n", number)
    got = {r.n: r for r in archives.resolve_revisits(stored, "n").collect()}
    for i, payload in enumerate(payloads):
        first = payloads.index(payload)
        want = (len(payload), archives.sha1_base32(payload), "revisit" if first < i else "response", first if first < i else None)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == want
        assert got[i].url == f"http://a.org/a b/{i}"


def test_long_urls_are_read_whole():
    url = "http://a.org/" + "x" * 100_000
    (_, head, block), = archives.arc_records(arc(1, [b"one"]).replace(b"http://a.org/a b/0", url.encode()))
    assert head["url"] == url and block.endswith(b"one")


def test_damaged_archives_are_reported():
    with pytest.raises(ValueError, match="no ARC record at byte"):
        list(archives.arc_records(arc(1, [b"one"])[:-3]))
    with pytest.raises(ValueError, match="unknown ARC version"):
        list(archives.arc_records(arc(1, []).replace(b"\n1 0", b"\n7 0")))


def test_dates_do_not_depend_on_the_time_zone(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    files = spark.createDataFrame([("x.arc", bytearray(arc(1, [b"one"]).replace(b"20200102030405", b"20200308023000")))], "path STRING, content BINARY")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # where that hour did not exist
        archives.write_warc(archives.mark_revisits(archives.read_arc(files), "position"), str(tmp_path / "warc"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = archives.inflated(b"".join(p.read_bytes() for p in (tmp_path / "warc").glob("*.gz")))
    assert b"WARC-Date: 2020-03-08T02:30:00Z" in text
