"""How far the sources of a language differ in their choice of words.

Words are counted under 64-bit digests, so the counting shuffles move no text.
The least and greatest word of each digest show whether two words share it;
those are split and counted again by word. Words return as text only where they
reach the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.session import ship_package

# A task gives out its counts when it holds so many words.
HELD_WORDS = 1_000_000
IN_DOCS = 2**40  # documents are counted in the upper bits of a word's count
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
COUNTS = "lang string, source string, digest long, word string, n long, docs long"


def _digests(words, digest_bits: int) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64) >> 64 - digest_bits


def _counter(digest_bits: int, with_words: bool):
    """Task function: how often each word occurs per language and source, and in how many documents."""
    def flush(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in held.items():
            packed = np.fromiter(counts.values(), np.int64, len(counts))
            word = pa.array(list(counts), pa.binary()).cast(pa.string()) if with_words else pa.array([""] * len(counts), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                 pa.array(_digests(counts, digest_bits)), word, pa.array(packed % IN_DOCS), pa.array(packed // IN_DOCS)],
                names=["lang", "source", "digest", "word", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(dict), 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
                counts = held[lang, source]
                size -= len(counts)
                for word, n in Counter(text.translate(LETTERS).split()).items():
                    counts[word] = counts.get(word, 0) + n + IN_DOCS
                size += len(counts)
                if size > HELD_WORDS:
                    yield from flush(held)
                    held.clear()
                    size = 0
        yield from flush(held)

    return run


def _speller(digest_bits: int):
    """Task function: the different words of the texts under their digests."""
    def flush(words: set) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(_digests(words, digest_bits)), pa.array(list(words), pa.binary()).cast(pa.string())],
                                          names=["digest", "word"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = set()
        for batch in batches:
            for text in batch.column("text"):
                words.update(text.as_py().translate(LETTERS).split())
                if len(words) > HELD_WORDS:
                    yield flush(words)
                    words.clear()
        yield flush(words)

    return run


def _gaps(sources: dict[str, list[int]]):
    """Task function: per language, the sum over its words of the gap between each two sources.

    ``sources`` has every source's share of a word that it lacks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            lists = batch.column("shares")
            owner = np.repeat(np.arange(len(langs)), np.diff(lists.offsets.to_numpy()))
            at, share = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            for lang in set(langs):
                absent = np.array(sources[lang])
                words = np.flatnonzero(langs == lang)
                mine = langs[owner] == lang
                total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
                shares = np.tile(absent, (len(words), 1))
                shares[np.searchsorted(words, owner[mine]), at[mine]] = share[mine]
                for i in range(len(absent)):
                    one = shares[:, i:i + 1]
                    total[i] += ((shares - one) ** 2 // (shares + one)).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.divmod(np.arange(total.size), len(total))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * total.size, pa.string()), pa.array(a), pa.array(b),
                                              pa.array(total.ravel())], names=["lang", "a", "b", "value"])

    return run


def _share(n: Column, of: Column, words: Column) -> Column:
    """Billionths of ``of`` occurrences, smoothed by two for each word; exact at any size."""
    exact = lambda x: x.cast("decimal(20,0)")
    billion = F.lit(10**9).cast("decimal(10,0)")
    return 1 + F.call_function("div", billion * exact(n + 2), exact(of + 2 * words))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _frequent(counts: DataFrame, min_docs: int) -> DataFrame:
    """Words in at least ``min_docs`` documents of a language, with their counts by source.

    One shuffle serves both sums; a word has one entry per source at most.
    """
    by_source = (counts.repartition("lang", "digest").groupBy("lang", "digest", "word", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (by_source.groupBy("lang", "digest", "word")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("docs") >= min_docs).drop("docs"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by the words they use.

    Words are runs of letters and non-ASCII characters, A-Z lower-cased; those
    in at least ``min_docs`` documents of the language count. A source's share
    of a word is ``p = 1 + floor(10**9 * (n + 2) / (all + 2 * words))``, and the
    gap of two shares ``floor((p - q)**2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``:

    - part ``pair``: each other source of the language, by the sum of all gaps;
    - part ``term``: the ``top`` words that the source uses more than its
      language does, by gap.

    Ranks go by value, then item. NULL languages, sources and texts are ''.
    Sources without words take part in pairs; repeated rows count as documents
    of their own. The result holds every pair of sources, so it suits up to
    some thousand sources a language, whose shares every task gets.
    """
    ship_package()
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(blank("lang"), blank("source"), blank("text").cast("binary").alias("text"))
    count = lambda with_words: docs.mapInArrow(_counter(digest_bits, with_words), COUNTS)
    kept = stored(_frequent(count(False), min_docs))
    names = stored(docs.select("text").mapInArrow(_speller(digest_bits), "digest long, word string").groupBy("digest")
                   .agg(F.min("word").alias("least"), F.max("word").alias("greatest")).join(kept, "digest", "left_semi"))
    shared = names.where("least <> greatest").select("digest")
    if not shared.isEmpty():
        split = _frequent(count(True).join(shared, "digest", "left_semi"), min_docs)
        kept = stored(kept.join(shared, "digest", "left_anti").unionByName(split))
    cells = kept.select("lang", "digest", "word", "lang_n", F.explode("sources").alias("of")).select("*", "of.source", "of.n").drop("of")
    langs = kept.groupBy("lang").agg(F.count("*").alias("words"), F.sum("lang_n").alias("lang_all"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    groups = stored(docs.select("lang", "source").distinct()
                    .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("all")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").select("lang", "source", zero("all"), zero("words"), zero("lang_all"))
                    .withColumn("at", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    shares = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "digest", "word", "at", _share(F.col("n"), F.col("all"), F.col("words")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_all"), F.col("words")).alias("q"))

    absent = defaultdict(list)
    for row in groups.where("words > 0").select("lang", _share(F.lit(0), F.col("all"), F.col("words"))).orderBy("lang", "at").collect():
        absent[row[0]].append(row[1])
    gaps = (shares.groupBy("lang", "digest", "word").agg(F.collect_list(F.struct("at", "p")).alias("shares"))
            .select("lang", "shares").mapInArrow(_gaps(dict(absent)), "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    other = groups.select("lang", F.col("source").alias("item"), F.col("at").alias("b"))
    pairs = (groups.select("lang", "source", F.col("at").alias("a")).join(other, "lang").where("a <> b")
             .join(gaps, ["lang", "a", "b"], "left").select("lang", "source", "item", zero("value")))

    group = Window.partitionBy("lang", "source")
    above = stored(shares.where("p > q").select("lang", "source", "digest", "word", _gap(F.col("p"), F.col("q")).alias("value")))
    least = (above.select("lang", "source", "value").withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"))))
             .where(F.col("rank") <= top).groupBy("lang", "source").agg(F.min("value").alias("lowest")))
    ranked = F.row_number().over(group.orderBy(F.desc("value"), "item")).alias("rank")
    terms = (above.join(least, ["lang", "source"]).where("value >= lowest").join(names, "digest")
             .select("lang", "source", F.when(F.col("word") == "", F.col("least")).otherwise(F.col("word")).alias("item"), "value"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.select("*", ranked, F.lit("pair").alias("part")).select(columns)
            .union(terms.select("*", ranked, F.lit("term").alias("part")).where(F.col("rank") <= top).select(columns)))
