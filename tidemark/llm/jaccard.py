"""Documents that share nearly all their word n-grams.

Two sets whose Jaccard similarity reaches a threshold share one of the first
n-grams of each, in any common order. In order of rarity these prefixes mostly
hold n-grams that no other document has, so few documents are listed at all:

1. The n-grams are counted in a fixed quarter of their hash range. Documents
   with a prefix of unique ones there can link to nothing.
2. The rest get exact counts, a prefix in order of rarity and a place in the
   list of each n-gram of it.
3. Every list's most typical document is compared with the others of the list.
   That links most near copies without building all their pairs.
4. Lists that still hold several components are searched for pairs between
   them, with length, positional and suffix filters.

Pairs left by the filters are verified on the whole sets, once each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored, text_udf
from tidemark.llm.components import components
from tidemark.session import ship_package

COUNTED = 4   # one in so many n-grams is counted first
BUCKETS = 64  # of the suffix filter
BLOCK = 2048  # longest list compared in one task; longer ones go block by block
KNOWN_WORDS = 1_000_000


class _Hashes(dict):
    """Hashes of words, each calculated once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _shingler(words: int):
    known = _Hashes()

    def shingles(text: bytes) -> np.ndarray:
        """Sorted hashes of the distinct ``words``-grams, or of the whole of a shorter text."""
        found = text.lower().split()
        if not found:
            return np.zeros(0, np.int64)
        hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
        size = min(words, len(found))
        count = len(found) - size + 1
        mixed = hashes[:count]
        for i in range(1, size):
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) + hashes[i: i + count]
        return np.unique(mixed.view(np.int64))

    return shingles


def _summarizer(words: int):
    shingles = _shingler(words)

    def summary(text: bytes) -> tuple:
        found = shingles(text)
        digest = xxhash.xxh3_128_intdigest(found.tobytes())
        return len(found), (digest >> 64) - 2**63, digest % 2**64 - 2**63, found[found % COUNTED == 0]

    return summary


def _prefix(n: Column, percent: int) -> Column:
    return n - F.ceil(n * percent / 100) + 1


def _fits(n: Column, at: Column, other_n: Column, other_at: Column, percent: int) -> Column:
    """Length and positional filter of two sets whose first common n-gram stands at these places."""
    shared = F.least(n - at, other_n - other_at)
    return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & (
        (100 + percent) * shared >= percent * (n + other_n))


def _search_list(percent: int):
    """Pairs of one list between different components that pass all filters."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("n", ignore_index=True)
        n, at, unique, root, node = (rows[c].to_numpy() for c in ("n", "at", "unique", "root", "node"))
        buckets = np.array(rows.buckets.tolist(), np.int64)
        ends = np.searchsorted(100 * n, 10_000 * n // percent, "right")  # length filter
        found = []
        for i, end in enumerate(ends):
            other = np.arange(i + 1, end)
            other = other[root[other] != root[i]]
            both = n[i] + n[other]
            other = other[(100 + percent) * np.minimum(n[i] - at[i], n[other] - at[other]) >= percent * both]
            apart = unique[i] + unique[other] + np.abs(buckets[other] - buckets[i]).sum(axis=1)
            other = other[(100 + percent) * apart <= (100 - percent) * (n[i] + n[other])]
            found += [(min(node[i], b), max(node[i], b)) for b in node[other]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return search


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    one, other = (sets.select(F.col("node").alias(c), F.col("grams").alias(f"{c}_grams")) for c in "ab")
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    enough = (100 + percent) * shared >= percent * (F.size("a_grams") + F.size("b_grams"))
    return pairs.join(one, "a").join(other, "b").where(enough).select("a", "b")


def _open_sets(docs: DataFrame, read: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``grams`` of the distinct sets that may have a partner."""
    counted = read.select("low", F.explode("counted").alias("gram"))
    unique = (counted.groupBy("gram").agg(F.min("low").alias("low"), F.max("low").alias("greatest"))
              .where("low = greatest").groupBy("low").agg(F.count("*").alias("unique")))
    may_link = F.coalesce("unique", F.lit(0)) < _prefix(F.col("n"), percent)
    left = classes.join(unique, "low", "left").where(may_link).select(F.col("node").alias("row"))
    texts = docs.select(*_text_key(), "text").join(read.join(left, "row").select("row", "key", "length"), ["key", "length"])
    shingles = _shingler(words)
    grams = text_udf("grams array<long>", lambda: lambda text: (shingles(text),))
    return stored(texts.dropDuplicates(["row"]).select(F.col("row").alias("node"), grams(F.col("text")).alias("s"))
                  .select("node", "s.grams"))


def _text_key() -> tuple[Column, Column]:
    return F.xxhash64("text").alias("key"), F.hash("text", F.length("text")).alias("length")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of similar sets that connect all similar sets."""
    grams = sets.select("node", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    repeated = grams.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1")
    length = (_prefix(F.col("n"), percent) - F.col("unique")).cast("int")
    in_bucket = lambda b: F.size(F.filter("common", lambda g: F.shiftright(g["gram"], 40).bitwiseAND(F.lit(BUCKETS - 1)) == b))
    listed = stored(grams.join(repeated, "gram").groupBy("node", "n")
                    .agg(F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("common"))
                    .withColumn("unique", F.col("n") - F.size("common")).where(length > 0)
                    .select("node", "n", "unique", F.slice("common", F.lit(1), length)["gram"].alias("prefix"),
                            F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)), in_bucket).alias("buckets")))
    places = (listed.select("node", "n", "unique", F.posexplode("prefix").alias("at", "gram"))
              .withColumn("at", F.col("at") + F.col("unique")))

    typical = F.min(F.struct((F.col("unique") / F.col("n")).alias("share"), "node", "n", "at")).alias("hub")
    hubs = places.groupBy("gram").agg(typical, F.count("*").alias("size")).where("size > 1").select("gram", "hub")
    to_hub = (F.col("node") != F.col("hub.node")) & _fits(F.col("n"), F.col("at"), F.col("hub.n"), F.col("hub.at"), percent)
    tried = stored(places.join(hubs, "gram").where(to_hub)
                   .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct())
    links = stored(_verified(tried, sets, percent))

    roots = components(links)
    members = places.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = (members.groupBy("gram").agg(F.min("root").alias("least"), F.max("root").alias("greatest"), F.count("*").alias("size"))
             .where("least < greatest").select("gram", F.ceil(F.col("size") * 2 / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (members.join(mixed, "gram").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("one", F.least("own", "other")).withColumn("other", F.greatest("own", "other"))
             .join(listed.select("node", "buckets"), "node"))
    more = (cells.groupBy("gram", "one", "other").applyInPandas(_search_list(percent), "a long, b long")
            .distinct().join(tried, ["a", "b"], "left_anti"))
    return links.union(_verified(more, sets, percent))


def similar_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose sets of ``words``-grams are ``percent`` % similar or more.

    Words end at ASCII white space, A-Z is lower-cased. A shorter text is one
    n-gram. Similarity is the size of the intersection over that of the union.

    Returns per document ``doc_id``, ``n_shingles`` (the size of its set) and
    ``component_id``, the least ``doc_id`` reachable over similar pairs. NULL
    and texts without words have an empty set and stay alone. Equal sets,
    repeated rows included, share a component; its id is NULL if all its
    documents lack ``doc_id``.
    """
    ship_package()
    summary = text_udf("n long, high long, low long, counted array<long>", lambda: _summarizer(words))
    read = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", *_text_key(), summary(F.col("text")).alias("s"))
                  .select("row", "doc_id", "key", "length", "s.*"))
    classes = stored(read.where("n > 0").groupBy("high", "low")
                     .agg(F.min("row").alias("node"), F.min("doc_id").alias("first"), F.min("n").alias("n")))
    roots = components(_links(_open_sets(docs, read, classes, words, percent), percent))
    grouped = stored(classes.join(roots, "node", "left").select("high", "low", "first", F.coalesce("root", "node").alias("root")))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = grouped.join(least, "root").select("high", "low", "component_id")
    return (read.select("doc_id", "n", "high", "low").join(ids, ["high", "low"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
