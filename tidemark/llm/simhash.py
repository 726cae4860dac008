"""Near-duplicate documents by the distance of their SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits agree in at least
``8 - d`` of their 8 bytes. An inverted index over byte positions lists the
fingerprints under a family of position sets, chosen so that every such pair
meets in some list. Within a list, pairs are tallied by shared positional
bytes, those below the guaranteed number are passed over, and the rest are
verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored, text_udf
from tidemark.llm.components import components
from tidemark.session import ship_package

# Lists of up to SHORT fingerprints compare all pairs at once; those of more
# than LONG are compared block by block, in tasks of their own.
SHORT, LONG = 16, 32_768


def _fingerprinter(words: int):
    def fingerprint(text: bytes) -> tuple:
        found = text.lower().split()
        if not found:
            return (0,)
        joined, digest = b" ".join(found), xxhash.xxh64_intdigest
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        size = min(words, len(found))
        starts = np.concatenate([[0], ends[:-1] + 1])[: len(found) - size + 1].tolist()
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends[size - 1:].tolist())], np.uint64)
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 65536):
            part = hashes[at: at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        bits = np.packbits(2 * ones > len(hashes), bitorder="little")
        return (int(bits.view("<i8")[0]),)

    return fingerprint


def position_sets(shared: int, size: int) -> list[tuple[int, ...]]:
    """Sets of ``size`` byte positions, some one inside every ``shared`` positions."""
    missing = set(combinations(range(8), shared))
    chosen = []
    while missing:
        best = max(combinations(range(8), size), key=lambda s: sum(set(s) <= set(m) for m in missing))
        missing = {m for m in missing if not set(best) <= set(m)}
        chosen.append(best)
    return chosen


def _near(one: np.ndarray, other: np.ndarray, bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and then differ in few enough bits."""
    apart = np.atleast_1d(one ^ other).view(np.uint64)  # bits of signed numbers count as those of their size
    tally = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = tally >= 8 - bits
    near[near] = np.bitwise_count(apart[near]) <= bits
    return near


def link_list(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect all near fingerprints of one list, one per fingerprint at most.

    Whatever a fingerprint reaches leaves the list, so dense groups cost
    little more than their size.
    """
    links, rest, reached = [], np.arange(len(prints)), []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop()
        near = _near(prints[rest], prints[at], bits)
        links += [(at, other) for other in rest[near]]
        reached += list(rest[near])
        rest = rest[~near]
    return links


def _compare(bits: int, long: int | None):
    """Task function: links of the lists in a partition sorted by ``key``.

    Gives ``(a, b)`` node pairs, and rows ``(a, NULL, key, print)`` of lists
    longer than ``long``.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("key", pa.int64()), ("print", pa.int64())])

    def batch(a, b=None, key=None, prints=None):
        columns = [pa.nulls(len(a), pa.int64()) if x is None else pa.array(x, pa.int64()) for x in (a, b, key, prints)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    def complete(keys, prints, nodes):
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        short = np.repeat(sizes, sizes) <= SHORT
        for step in range(1, min(SHORT, len(keys))):
            pairs = np.flatnonzero(short[step:] & (keys[step:] == keys[:-step]))
            if not len(pairs):
                break
            pairs = pairs[_near(prints[pairs], prints[pairs + step], bits)]
            yield batch(nodes[pairs], nodes[pairs + step])
        for start, size in zip(starts[sizes > SHORT], sizes[sizes > SHORT]):
            own = slice(start, start + size)
            if links := link_list(prints[own], bits):
                a, b = np.array(links).T
                yield batch(nodes[own][a], nodes[own][b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passing = None, None
        for rows in batches:
            now = np.stack([rows.column(name).to_numpy(zero_copy_only=False) for name in ("key", "print", "node")])
            if passing is not None:
                end = np.searchsorted(now[0], passing, "right")
                yield batch(now[2, :end], None, now[0, :end], now[1, :end])
                now = now[:, end:]
            if not now.shape[1]:
                continue
            passing = None
            now = now if held is None else np.concatenate([held, now], axis=1)
            last = np.searchsorted(now[0], now[0, -1])
            if last:
                yield from complete(*now[:, :last])
            held = now[:, last:]
            if long and held.shape[1] > long:
                passing = held[0, 0]
                yield batch(held[2], None, held[0], held[1])
                held = None
        if held is not None:
            yield from complete(*held)

    return run


def link_fingerprints(prints: DataFrame, max_bits: int, long: int = LONG) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``prints`` (print, node) within ``max_bits``."""
    ship_package()
    sets = position_sets(8 - max_bits, min(3, 8 - max_bits))
    one_byte = [F.shiftright("print", 8 * i).bitwiseAND(F.lit(255).cast("long")) for i in range(8)]
    keys = [sum((one_byte[p] * 256**i for i, p in enumerate(s)), F.lit(n * 256**3).cast("long")) for n, s in enumerate(sets)]
    schema = "a long, b long, key long, print long"
    met = stored(prints.select("print", "node", F.explode(F.array(*keys)).alias("key"))
                 .repartition("key").sortWithinPartitions("key").mapInArrow(_compare(max_bits, long), schema))
    # Lists too long for one task: each pair of blocks becomes a list of its own.
    listed = met.where("b is null").select("key", "print", F.col("a").alias("node"))
    sizes = listed.groupBy("key").agg(F.ceil(2 * F.count("*") / long).alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    cells = (listed.join(sizes, "key").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("print", "node", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key")))
    links = met.where("b is not null").select("a", "b")
    if listed.isEmpty():
        return links
    return links.unionByName(cells.repartition("key").sortWithinPartitions("key")
                             .mapInArrow(_compare(max_bits, None), schema).select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint every document and group those that near fingerprints connect.

    A bit is set if it is set in over half of the hashes of the text's
    ``words``-word shingles (A-Z lower-cased, repeats included). Shorter texts
    are one shingle; texts without words, and NULL, have fingerprint zero.

    Returns ``doc_id``, ``print`` (the fingerprint as a signed long) and
    ``component_id``, the least ``doc_id`` reachable over fingerprints that
    differ in at most ``max_bits`` bits. Equal texts, repeated rows included,
    share a component. A fingerprint that only documents without ``doc_id``
    have is linked to nothing, and its ``component_id`` is NULL.
    """
    fingerprint = text_udf("print long", lambda: _fingerprinter(words))
    printed = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("f")).select("doc_id", "f.print"))
    distinct = stored(printed.groupBy("print").agg(F.min("doc_id").alias("node")).where("node is not null"))
    roots = components(link_fingerprints(distinct, max_bits))
    classes = (distinct.join(roots, "node", "left")
               .select("print", F.coalesce("root", "node").alias("component_id")))
    return printed.join(classes, "print", "left").select("doc_id", "print", "component_id")
