"""License notices inside documents.

Word triples of each template are winnowed: of every few neighbouring ones, the
least by hash is kept as a fingerprint. An inverted index from fingerprints to
places in templates picks candidates in a document, and a banded alignment of
template and document gives the words matched and where they stand. A template's
telling phrases must stand there word for word, as one word may make another license.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_udf
from tidemark.llm.contamination import words_of
from tidemark.llm.notices import TEMPLATES, Template

WINDOW, BAND = 4, 8
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

# The line by which source files name their license, with any SPDX license expression.
SPDX_ID = rb"\(*[0-9A-Za-z](?:[0-9A-Za-z.:+-]*[0-9A-Za-z+])?\)*"
SPDX_LINE = re.compile(rb"SPDX-License-Identifier:[ \t]*(" + SPDX_ID + rb"(?:[ \t]+(?:AND|OR|WITH)[ \t]+" + SPDX_ID + rb")*)")
# Spellings that count as the same word in a telling phrase.
SAME = {b"licence": b"license"}


def winnow(codes: np.ndarray) -> set[int]:
    """Places of the least hash in every ``WINDOW`` neighbours, the last of equals."""
    hashes = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(WINDOW, len(hashes)))
    return {at + len(w) - 1 - int(w[::-1].argmin()) for at, w in enumerate(windows)}


def align(template: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Most words of ``template`` found in order in ``text``, with the first and
    last place matched, moving between diagonals ``low`` and ``high``."""
    nothing = (0, 0, 0)
    row = [nothing] * (high - low + 2)
    for i, word in enumerate(template.tolist()):
        left, now = nothing, []
        for c in range(high - low + 1):
            at = i + low + c
            best = max(row[c + 1], left)
            if 0 <= at < len(text) and text[at] == word:
                count, start, _ = row[c]
                # Starts are negative, so that the closest match wins.
                best = max(best, (count + 1, start if count else at + 1, -at))
            now.append(best)
            left = best
        row = [*now, nothing]
    count, start, end = max(row)
    return count, start - 1, -end


class TemplateIndex:
    def __init__(self, templates: list[Template]):
        split = [words_of(template[1].encode()) for template in templates]
        self.names = [template[0] for template in templates]
        telling = [[words_of(phrase.encode()) for phrase in template[2:]] for template in templates]
        every = [*split, *(phrase for phrases in telling for phrase in phrases)]
        self.ids = {word: n for n, word in enumerate(dict.fromkeys(w for words in every for w in words), 1)}
        self.telling = [[self.spelled(phrase) for phrase in phrases] for phrases in telling]
        self.words = [np.array([self.ids[w] for w in words]) for words in split]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(self.words):
            codes = self.codes(words)
            # One changed word must not cost a short notice all its fingerprints.
            for at in range(len(codes)) if len(codes) <= 2 * WINDOW else winnow(codes):
                self.places.setdefault(int(codes[at]), []).append((number, at))
        self.prints = np.array(sorted(self.places))

    def spelled(self, words: list[bytes]) -> str:
        """One character a word, to search for phrases."""
        return "".join(chr(self.ids.get(SAME.get(word, word), 0)) for word in words)

    def tells(self, number: int, spelled: str) -> bool:
        """Whether all telling phrases of a template are in ``spelled``."""
        return all(phrase in spelled for phrase in self.telling[number])

    def codes(self, ids: np.ndarray) -> np.ndarray:
        ids, base = ids.astype(np.int64), len(self.ids) + 1
        return (ids[:-2] * base + ids[1:-1]) * base + ids[2:]

    def find(self, text: bytes, coverage: float) -> list[tuple[str, float, int, int]]:
        """License, share of its words matched, first and last matched word."""
        words = words_of(text)
        ids = np.fromiter((self.ids.get(word, 0) for word in words), np.int64, len(words))
        known = ids > 0
        here = np.flatnonzero(known[:-2] & known[1:-1] & known[2:]) if len(ids) > 2 else np.array([], int)
        codes = self.codes(ids)[here] if len(here) else here
        hits = np.isin(codes, self.prints)
        diagonals = sorted((number, at - place) for at, code in zip(here[hits].tolist(), codes[hits].tolist())
                           for number, place in self.places[code])
        spelled = self.spelled(words) if diagonals else ""
        found, group = [], []
        for number, diagonal in [*diagonals, (-1, 0)]:
            if group and (number != group[-1][0] or diagonal - group[0][1] > BAND):
                which = group[0][0]
                template = self.words[which]
                # The band may leave the diagonals of the hits by half its width.
                first, last = group[0][1] - BAND // 2, group[-1][1] + BAND // 2
                if self.tells(which, spelled[max(0, first): last + len(template)]):
                    count, start, end = align(template, ids, first, last)
                    if count >= coverage * len(template) and self.tells(which, spelled[start: end + 1]):
                        found.append((count, self.names[which], count / len(template), start, end))
                group = []
            group.append((number, diagonal))
        kept = []
        for _, name, share, start, end in sorted(found, key=lambda x: (-x[0], x[3], x[1])):
            if all(end < other[2] or start > other[3] for other in kept):
                kept.append((name, share, start, end))
        return sorted(kept, key=lambda x: x[2])


def _scanner(templates: list[Template], coverage: float):
    index = TemplateIndex(templates)

    def scan(text: bytes) -> tuple:
        found = []
        for line in SPDX_LINE.finditer(text):
            # A bracket opened before the line may close right after it.
            extra = max(0, line[1].count(b")") - line[1].count(b"("))
            found.append((line[1][:len(line[1]) - extra].decode(), 1.0, line.start(), line.end() - extra))
        lines, notices = list(found), index.find(text, coverage)
        spans = [match.span() for match in WORD.finditer(text)] if notices else []
        for license, share, first, last in notices:
            start, end = spans[first][0], spans[last][1]
            if all(end <= line[2] or start >= line[3] for line in lines):
                found.append((license, share, start, end))
        found.sort(key=lambda x: x[2])
        length = lambda upto: len(text[:upto].decode("utf-8", "replace"))
        return [f[0] for f in found], [f[1] for f in found], [length(f[2]) for f in found], [length(f[3]) for f in found]

    return scan


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None, coverage: float = 0.8) -> DataFrame:
    """Find license notices in whole texts.

    Returns ``row`` (the document, all its columns) and ``licenses``: for each
    notice of which at least ``coverage`` is there, with its telling phrases word
    for word, in the order of the text, (license, coverage, start, end), with
    places in characters. Where notices
    overlap, the one with most matched words stays. Lines with an SPDX license
    identifier count as notices of the license expression they give. NULL and empty texts have
    none. Templates need three words at least.
    """
    found = text_udf("license array<string>, coverage array<double>, start array<long>, end array<long>",
                     lambda: _scanner(templates or TEMPLATES, coverage))
    return (docs.select(F.struct("*").alias("row"), found(F.col("text")).alias("f"))
            .select("row", F.arrays_zip("f.license", "f.coverage", "f.start", "f.end").alias("licenses")))
