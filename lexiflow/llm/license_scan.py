"""Licence notices in texts: winnowed fingerprints find candidates, banded alignment confirms them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
Template = tuple[str, str, Sequence[str]]
UNKNOWN = np.uint64((1 << 64) - 1)


class TemplateIndex:
    """Templates as word numbers, and an inverted index from winnowed fingerprints to their places.

    Of the hashes of ``gram`` consecutive words the smallest in every ``window`` is a
    fingerprint, so a text that shares ``gram + window - 1`` consecutive words with a template
    shares a fingerprint with it.
    """

    def __init__(self, templates: Sequence[Template], gram: int = 3, window: int = 2):
        self.gram, self.window = gram, window
        self.numbers: dict[bytes, int] = {}
        self.names = [name for name, _, _ in templates]
        self.words = [self.numbered(text) for _, text, _ in templates]
        self.exact = [[self.numbered(phrase) for phrase in exact] for _, _, exact in templates]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for i, words in enumerate(self.words):
            for at, value in self.winnowed(words):
                self.places.setdefault(value, []).append((i, at))

    def numbered(self, text: str) -> np.ndarray:
        return np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(text.encode().lower())], np.int64)

    def winnowed(self, words: np.ndarray) -> list[tuple[int, int]]:
        """``(place, fingerprint)`` of the smallest gram hash in every window; grams with unknown words are none."""
        n = len(words) - self.gram + 1
        if n < 1:
            return []
        grams = np.lib.stride_tricks.sliding_window_view(words, self.gram)
        hashes = np.zeros(n, np.uint64)
        for k in range(self.gram):
            hashes = (hashes ^ grams[:, k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        hashes[(grams == 0).any(axis=1)] = UNKNOWN
        known = np.flatnonzero(hashes != UNKNOWN)
        if not len(known):
            return []
        size = min(self.window, n)
        starts = np.unique(np.clip(known[:, None] - np.arange(size), 0, n - size))  # windows with a known gram
        near = hashes[starts[:, None] + np.arange(size)]
        places = np.unique(starts + near.argmin(axis=1))
        return [(int(p), int(hashes[p])) for p in places if hashes[p] != UNKNOWN]


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> list[tuple[int, int]]:
    """The longest common subsequence near one diagonal, as pairs of template and text places.

    Place ``i`` of the template is compared with the text places ``i + shift - band`` to
    ``i + shift + band`` only.  Column ``j`` of row ``i + 1`` stands for text place
    ``i + shift - band + j``, so a match continues the same column of the row before.
    """
    width, first = 2 * band + 1, shift - band
    text = np.zeros(len(template) + width, np.int64)
    inside = words[max(first, 0):max(first + len(text), 0)]
    text[max(-first, 0):max(-first, 0) + len(inside)] = inside
    best = np.zeros((len(template) + 1, width), np.int32)
    for i, word in enumerate(template):
        skipped = np.append(best[i, 1:], best[i, -1])
        taken = np.where(text[i:i + width] == word, best[i] + 1, 0)
        best[i + 1] = np.maximum.accumulate(np.maximum(skipped, taken))
    pairs, i, j = [], len(template), width - 1
    while i and best[i, j]:
        if j and best[i, j] == best[i, j - 1]:
            j -= 1
        elif best[i, j] == best[i - 1, min(j + 1, width - 1)]:
            i, j = i - 1, min(j + 1, width - 1)
        else:
            i -= 1
            pairs.append((i, i + first + j))
    return pairs[::-1]


def holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of the phrase stand in a row."""
    return len(words) >= len(phrase) and bool((np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any())


def find_notices(raw: bytes, index: TemplateIndex, min_coverage: float, band: int) -> list[tuple[str, float, int, int]]:
    """``(licence, coverage, start, end)`` of the notices in a UTF-8 text, with character positions.

    Where notices overlap, the one with the most matching words counts, less the words that are missing or put in.
    """
    lowered = raw.lower()
    words = np.array([index.numbers.get(w, 0) for w in WORD.findall(lowered)], np.int64)
    shifts: dict[int, set[int]] = {}
    for at, value in index.winnowed(words):
        for template, place in index.places.get(value, ()):
            shifts.setdefault(template, set()).add(at - place)
    found = []
    for template, all_ in shifts.items():
        last = None
        for shift in sorted(all_):
            if last is not None and shift - last <= band:
                continue
            last = shift
            pairs = align(index.words[template], words, shift, band)
            coverage = len(pairs) / len(index.words[template])
            if coverage >= min_coverage and all(holds(words[pairs[0][1]:pairs[-1][1] + 1], x) for x in index.exact[template]):
                missed = len(index.words[template]) + pairs[-1][1] - pairs[0][1] + 1 - 2 * len(pairs)  # on either side
                found.append((missed - len(pairs), -coverage, pairs[0][1], pairs[-1][1], index.names[template]))
    if not found:
        return []
    spans = [m.span() for m in WORD.finditer(lowered)]
    characters = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    taken, out = np.zeros(len(words), bool), []
    for _, coverage, first, end, name in sorted(found):
        if not taken[first:end + 1].any():
            taken[first:end + 1] = True
            out.append((name, -coverage, int(characters[spans[first][0]]), int(characters[spans[end][1]])))
    return sorted(out, key=lambda x: x[2])


def scan(docs: DataFrame, templates: Sequence[Template] | DataFrame, min_coverage: float = 0.8, band: int = 8,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every licence notice in every text: the id, ``license``, ``coverage``, ``start`` and ``end``.

    A notice is reported if ``min_coverage`` of a template's words stand in the text in their
    order, with up to ``band`` words put in or left out, and the phrases that tell its licence from
    others stand there word for word.  ``start`` and ``end`` are character
    positions, the end exclusive.  Texts without a notice, null and empty ones included, give no
    row; repeated rows give their notices each.  ``templates`` holds ``(licence, text, phrases)``,
    or is a table with the columns ``license``, ``text`` and ``phrases``, an array or null.  It is sent to every task, so it should be a list of notices, not a corpus.
    """
    if isinstance(templates, DataFrame):
        templates = [(r.license, r.text, r.phrases or []) for r in templates.select("license", "text", "phrases").collect()]
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for batch in batches:
            at, found = [], []
            for i, text in enumerate(batch.column(1)):
                notices = find_notices((text.as_py() or "").encode(), index, min_coverage, band)
                at += [i] * len(notices)
                found += notices
            columns = list(zip(*found, strict=True)) or [()] * 4
            kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                ["doc", "license", "coverage", "start", "end"])

    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, license string, coverage double, start bigint, "
                                "end bigint").withColumnRenamed("doc", id_column)
