"""Benchmark passages inside documents.

Every ``window`` consecutive words of a benchmark item are a window (a shorter
item is one), and a document holds a window if all its words stand there in
order. As in a prefix-filtered set join, word pairs are ordered by rarity and
a window is looked up by its rarest pair alone, since any copy must contain it.
Length and position bounds then drop places where the window cannot fit, and
the rest are verified word by word.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored, text_udf

# Windows per index; a larger benchmark is searched in several passes.
INDEX_WINDOWS = 200_000
FILTER_BITS = 2**22
# Places of windows compared at once within a text.
BLOCK_PLACES = 2**18
NOT_WORDS = bytes(c for c in range(128) if not (48 <= c < 58 or 97 <= c < 123))
TO_WORDS = bytes.maketrans(NOT_WORDS, b" " * len(NOT_WORDS))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.lower().translate(TO_WORDS).split()


def _windows(size: int):
    def windows(text: bytes) -> tuple:
        words = words_of(text)
        return (list({b" ".join(words[i: i + size]).decode("utf-8", "replace")
                      for i in range(max(1, len(words) - size + 1))}) if words else [],)

    return windows


class WindowIndex:
    """Windows by the code of their rarest word pair (of a lone word: the word)."""

    def __init__(self, windows: list[bytes], items: list[list[str]]):
        split = [w.split(b" ") for w in windows]
        seen = Counter(word for words in split for word in words)
        self.ids = {word: n for n, word in enumerate(seen, 1)}
        self.items = items
        self.sizes = np.array([len(words) for words in split])
        self.words = np.zeros((len(split), int(self.sizes.max())), np.int32)
        for row, words in zip(self.words, split):
            row[: len(words)] = [self.ids[word] for word in words]
        codes = [self.codes(row[:size]) for row, size in zip(self.words, self.sizes)]
        rarity = Counter(code for found in codes for code in set(found.tolist()))
        count = np.array([0, *seen.values()])
        anchor, at = [], []
        for row, found in zip(self.words, codes):
            best = min(range(len(found)), key=lambda i: (rarity[int(found[i])], count[row[i]] + count[row[(i + 1) % len(row)]]))
            at.append(best)
            anchor.append(found[best])
        order = np.argsort(anchor, kind="stable")
        self.words, self.sizes, self.at = self.words[order], self.sizes[order], np.array(at)[order]
        self.items = [items[i] for i in order]
        self.anchors, self.first = np.unique(np.array(anchor)[order], return_index=True)
        self.last = np.append(self.first[1:], len(order))
        self.filter = np.zeros(FILTER_BITS, bool)
        self.filter[self.anchors % FILTER_BITS] = True
        self.lone = bool((self.sizes == 1).any())

    def codes(self, ids: np.ndarray) -> np.ndarray:
        """A code for each pair of neighbouring words; a lone word's is its id."""
        if len(ids) == 1:
            return ids.astype(np.int64)
        return ids[:-1].astype(np.int64) * (len(self.ids) + 1) + ids[1:] + len(self.ids)

    def find(self, text: bytes) -> tuple[int, list[int], list[str]]:
        """Number of words, places of those inside a window, items found."""
        words = words_of(text)
        ids = np.fromiter((self.ids.get(word, 0) for word in words), np.int32, len(words))
        edges, held = np.zeros(len(ids) + 1, np.int64), np.zeros(len(self.sizes), bool)
        for codes, known in [(self.codes(ids), (ids[:-1] > 0) & (ids[1:] > 0))] * (len(ids) > 1) + [(ids.astype(np.int64), ids > 0)] * self.lone:
            here = np.flatnonzero(known)
            here = here[self.filter[codes[here] % FILTER_BITS]]
            found = np.searchsorted(self.anchors, codes[here])
            exact = self.anchors[np.minimum(found, len(self.anchors) - 1)] == codes[here]
            here, found = here[exact], found[exact]
            # A long text may hold a window's pair very often: look at its places in blocks.
            block = np.cumsum(self.last[found] - self.first[found]) // BLOCK_PLACES
            for part in np.split(np.arange(len(here)), np.flatnonzero(np.diff(block)) + 1):
                self._verify(ids, here[part], found[part], edges, held)
        items = {item for w in np.flatnonzero(held).tolist() for item in self.items[w]}
        return len(words), np.flatnonzero(np.cumsum(edges)[:-1] > 0).tolist(), sorted(items)

    def _verify(self, ids: np.ndarray, here: np.ndarray, found: np.ndarray, edges: np.ndarray, held: np.ndarray) -> None:
        """Compare the windows of the anchors ``found`` with the words around
        ``here``; mark in ``edges`` where matches begin and end, in ``held`` which match."""
        counts = self.last[found] - self.first[found]
        window = np.repeat(self.first[found] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        start = np.repeat(here, counts) - self.at[window]
        fits = (start >= 0) & (start + self.sizes[window] <= len(ids))
        start, window = start[fits], window[fits]
        for i in range(self.words.shape[1]):
            wanted = self.words[window, i]
            same = (wanted == 0) | (ids[np.minimum(start + i, len(ids) - 1)] == wanted)
            start, window = start[same], window[same]
        np.add.at(edges, start, 1)
        np.add.at(edges, start + self.sizes[window], -1)
        held[window] = True


def _finder(arrays: dict):
    if not arrays:
        return lambda text: (len(words_of(text)), [], [])
    index = WindowIndex.__new__(WindowIndex)
    vars(index).update(arrays)
    return index.find


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       index_windows: int = INDEX_WINDOWS) -> DataFrame:
    """Find windows of ``benchmark`` (item_id, text) in whole documents.

    Returns ``row`` (the document, all its columns), ``n_words``, ``n_hit``
    (words inside any window), ``items`` (the ids, as sorted strings, of items
    with a window there) and ``contaminated``: whether hit words are at least
    a twentieth of all. NULL and empty texts have no words and are clean; so is
    everything when the benchmark is empty. Items without ``item_id`` count
    hits but are not listed.

    Tasks hold an index of at most ``index_windows`` windows and item ids; a
    larger benchmark takes a further pass over the documents for each such part.
    """
    windows = text_udf("windows array<string>", lambda: _windows(window))
    index = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), windows(F.col("text")).alias("w"))
                   .select("item", F.explode("w.windows").alias("window")).distinct())
    parts = max(1, -(-index.count() // index_windows))
    part = F.pmod(F.xxhash64("window", "item"), F.lit(parts).cast("long"))
    marked = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for number in range(parts):
        rows = index.where(part == number).groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items")).collect()
        if number:
            marked = stored(marked)
        arrays = vars(WindowIndex([r.window.encode() for r in rows], [r["items"] for r in rows])) if rows else {}
        held = docs.sparkSession.sparkContext.broadcast(arrays)
        found = text_udf("n_words long, hits array<int>, items array<string>", lambda held=held: _finder(held.value))
        marked = (marked.withColumn("found", found(F.col("row.text")))
                  .select("row", "found.n_words", F.array_union("hits", "found.hits").alias("hits"),
                          F.array_union("items", "found.items").alias("items")))
    hit = F.size("hits").cast("long")
    return marked.select("row", "n_words", hit.alias("n_hit"), F.array_sort("items").alias("items"),
                         ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))
