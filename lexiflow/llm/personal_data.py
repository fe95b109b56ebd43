"""Personal data in texts: patterns, and terms that reveal whom a text is about."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.tables import may_contain, membership_filter, written

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind starts a match only where a run of digits starts, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
MAP_BITS = 1 << 24


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: everything before an @ that may stand there, and a domain with a dot."""
    free = 0
    for found in DOMAIN.finditer(text):
        start = at = found.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            yield start, found.end()
            free = found.end()


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def patterns(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all e-mail and IP addresses, card and phone numbers, in this order."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def terms_of(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """``(term, start, end)`` of the lower-cased words outside the given spans."""
    inside = np.zeros(len(text) + 1, bool)
    for _, start, end in spans:
        inside[start:end] = True
    for m in WORD.finditer(text):
        if not inside[m.start():m.end()].any():
            yield m[0].lower(), m.start(), m.end()


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc``, ``text`` and ``key``, a digest by which equal texts are known."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("doc"), F.md5(text).alias("key"), text.alias("text"))


def find_patterns(rows: DataFrame) -> DataFrame:
    """``doc``, ``key``, ``spans``, the distinct ``entities`` (kind and value) of every text, and ``text`` where it has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() for x in batch.column(2)]
            spans = [patterns(text) for text in texts]
            entities = [sorted({f"{k}:{t[a:b]}" for k, a, b in s}) for t, s in zip(texts, spans, strict=True)]
            kept = pa.array([t if e else None for t, e in zip(texts, entities, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], as_spans(spans), pa.array(entities, pa.list_(pa.string())), kept],
                                             ["doc", "key", "spans", "entities", "text"])

    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, key string, spans {SPANS}, entities array<string>, text string")


def as_spans(spans: list[list[tuple[str, int, int]]]) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans], kind)


def among(terms: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``terms`` whose ``term`` may be one of ``wanted``, picked by a bit map before anything is shuffled."""
    known = membership_filter(wanted.select(F.xxhash64("term").alias("hash")), "hash", MAP_BITS).scalar()
    return terms.withColumn("known", known).where(may_contain(F.col("known"), F.xxhash64("term"), MAP_BITS)).drop("known")


def term_counts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The number of rows whose text holds each of the ``wanted`` terms, ``texts`` per ``term``; tasks add up what they read first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, int] = {}
            for text in batch.column(0):
                for term in set(WORD.findall(text.as_py().lower())):
                    counts[term] = counts.get(term, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    return among(rows.select("text").mapInArrow(run, "term string, n bigint"), wanted).groupBy("term").agg(F.sum("n").alias("texts"))


def distinct_terms(texts: DataFrame) -> DataFrame:
    """``key`` and each ``term`` outside the text's pattern spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*batch.columns, strict=True):
                found = sorted({t for t, _, _ in terms_of(text.as_py(), patterns(text.as_py()))})
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(found), pa.string()), pa.array(found, pa.string())], ["key", "term"])

    return texts.select("key", "text").mapInArrow(run, "key string, term string")


def locate_terms(texts: DataFrame) -> DataFrame:
    """``key`` and ``revealing``, the spans of the text's ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text, terms in zip(batch.column(1), batch.column(2), strict=True):
                wanted = dict((x["term"], x["kind"]) for x in terms.as_py())
                spans.append([(wanted[t], a, b) for t, a, b in terms_of(text.as_py(), patterns(text.as_py())) if t in wanted])
            yield pa.RecordBatch.from_arrays([batch.column(0), as_spans(spans)], ["key", "revealing"])

    return texts.select("key", "text", "terms").mapInArrow(run, f"key string, revealing {SPANS}")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", prior: float = 0.5,
                       generalise_at: float = 0.8, remove_at: float = 0.95) -> DataFrame:
    """Personal data in every text: the id, ``key`` (a digest of the text), ``spans`` and ``revealing``.

    ``spans`` are the e-mail and IP addresses, card and phone numbers that patterns find.  Each such
    value is a protected entity, however rare, and ``revealing`` are the other words that give it
    away.  How much a term reveals is measured over the whole corpus: its pointwise mutual
    information with the entity, as a share of the entity's own information, -log2 of its share of
    all documents.  The entity's share among the documents with the term is smoothed by ``prior``
    further documents that hold it as often as any other, so a term seen once reveals less than
    one that stands beside the entity again and again.  Terms are marked ``general`` from a share
    of ``generalise_at`` on and ``remove`` from ``remove_at`` on.  They are marked only in texts that hold
    the entity; other texts are left as they are.

    Spans have a kind, a start and an exclusive end in characters.  A null text counts as empty and
    has none.  Repeated rows get equal spans and weigh in the shares.
    """
    rows = keyed(docs, id_column, text_column)
    found = written(find_patterns(rows), "pattern-spans")
    mentions = (found.where(F.size("entities") > 0).groupBy("key", "entities").agg(F.count("*").alias("copies"))
                .select("key", "copies", F.explode("entities").alias("entity")))
    # Entities of the same texts share all their figures, so a list of addresses is measured once, not once for each.
    places = F.struct(F.count("*"), F.bit_xor(F.xxhash64("key")), F.bit_xor(F.xxhash64("key", F.lit(1))))
    entities = mentions.groupBy("entity").agg(F.sum("copies").alias("entity_docs"), F.unhex(F.md5(places.cast("string"))).alias("places"))
    mentioned = written(mentions.join(entities, "entity").select("key", "copies", "places", "entity_docs").distinct(), "entity-mentions")
    texts = written(found.where("text is not null").groupBy("key").agg(F.first("text").alias("text")), "entity-texts")
    together = distinct_terms(texts).join(mentioned, "key").groupBy("places", "entity_docs", "term").agg(F.sum("copies").alias("both"))
    usual = F.col("entity_docs") / found.agg(F.count("*")).scalar()
    beside = (F.col("both") + prior * usual) / (F.col("texts") + prior)
    share = F.when(usual < 1, 1 - F.log2(beside) / F.log2(usual)).otherwise(0)
    telling = (together.join(term_counts(rows, distinct_terms(texts)), "term").withColumn("share", share).where(F.col("share") >= generalise_at)
               .select("places", "term", F.when(F.col("share") >= remove_at, "remove").otherwise("general").alias("kind")))
    telling = written(telling, "telling-terms")
    terms = (among(distinct_terms(texts), telling).join(mentioned.select("key", "places"), "key").join(telling, ["places", "term"])
             .groupBy("key", "term").agg(F.max("kind").alias("kind"))
             .groupBy("key").agg(F.collect_list(F.struct("term", "kind")).alias("terms")))
    located = locate_terms(texts.join(terms, "key"))
    return found.join(located, "key", "left").select(
        F.col("doc").alias(id_column), "key", "spans", F.coalesce("revealing", F.array().cast(SPANS)).alias("revealing"))


def sanitised(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with personal data replaced in the text column; null texts stay null.

    Pattern spans become their kind in brackets, revealing terms ``[word]`` or ``[number]``, or
    nothing where they reveal too much.
    """
    found = find_personal_data(docs, id_column, text_column, **options).where(F.size("spans") > 0).groupBy("key").agg(
        F.first(F.concat("spans", "revealing")).alias("all_spans"))
    keyed_docs = docs.select(F.struct("*").alias("own"), F.md5(F.coalesce(F.col(text_column), F.lit(""))).alias("key"))

    @F.pandas_udf("string")
    def replaced(texts, spans):
        return texts.combine(spans, redact)

    joined = keyed_docs.join(found, "key", "left")
    text = F.when(F.col("all_spans").isNull(), F.col("own")[text_column]).otherwise(replaced(F.col("own")[text_column], F.col("all_spans")))
    return joined.select(*[text.alias(c) if c == text_column else F.col("own")[c].alias(c) for c in docs.columns])


def redact(text: str | None, spans) -> str | None:
    """``text`` with every span replaced; of overlapping spans the first counts."""
    if text is None or spans is None:
        return text
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] < at:
            continue
        value = text[s["start"]:s["end"]]
        general = "[number]" if value.isdigit() else "[word]"
        out += [text[at:s["start"]], {"remove": "", "general": general}.get(s["kind"], f"[{s['kind']}]")]
        at = s["end"]
    return "".join([*out, text[at:]])
