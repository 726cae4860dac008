"""Removal of lines that many documents repeat.

Repeated lines are found by hash counts. Their hashes go into a sharded
minimal perfect hash: per shard, a displacement array sends every stored hash
to its own slot of three arrays (fingerprint, number of documents, document
that keeps the line). Documents probe these arrays with the hashes of their
lines, so line texts are never joined or shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import ASCII_SPACE, stored, text_udf
from tidemark.session import ship_package

PRIME = 2**31 - 1
SHARD_KEYS = 4096
# An index of at most this many lines (28 bytes each) is sent to every task.
BROADCAST_KEYS = 1_000_000

INDEX_SCHEMA = ("shard long, displacements array<int>, fingerprints array<long>, "
                "copies array<long>, keepers array<long>")


def _hasher(min_chars: int):
    """Hashes of a text's long lines: line number, two 64-bit hashes, and
    whether the line is its key's first in this text."""
    space = ASCII_SPACE.encode()

    def hashes(text: bytes) -> tuple:
        numbers, high, low, first, seen = [], [], [], [], set()
        lines = text.lower().split(b"\n")
        for number, line in enumerate(lines):
            line = line.strip(space)
            if len(line) >= min_chars and (line.isascii() or len(line.decode("utf-8", "replace")) >= min_chars):
                key = xxhash.xxh3_128_intdigest(line)
                numbers.append(number)
                high.append((key >> 64) - 2**63)
                low.append((key & (2**64 - 1)) - 2**63)
                first.append(key not in seen)
                seen.add(key)
        return len(lines), numbers, high, low, first

    return hashes


def slots(low: np.ndarray, displacement: np.ndarray, size: int) -> np.ndarray:
    """Slot of each hash under each displacement; :func:`_slot` is the same in Spark."""
    factor, offset = low & PRIME, (low >> 32) & PRIME
    return (factor * displacement + offset) % PRIME % size


def perfect_hash(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements of a minimal perfect hash, and the slot of each key.

    Buckets of several keys are placed first, largest first, by trying
    displacements until all their slots are free; the displacement of a lone
    key is minus one minus the number of a slot left over.
    """
    size = len(high)
    buckets = (high >> 20) % max(1, size // 2)
    displacements = np.zeros(max(1, size // 2), np.int64)
    taken, placed = np.zeros(size, bool), np.zeros(size, np.int64)
    order = np.argsort(buckets, kind="stable")
    numbers, starts = np.unique(buckets[order], return_index=True)
    groups = sorted(zip(numbers, np.split(order, starts[1:])), key=lambda x: -len(x[1]))
    lone = [group for group in groups if len(group[1]) == 1]
    for number, keys in groups[: len(groups) - len(lone)]:
        begin, step = 1, 64
        while True:
            tries = np.arange(begin, begin + step)
            at = np.sort(slots(low[keys][None, :], tries[:, None], size), axis=1)
            good = ~taken[at].any(axis=1) & (at[:, 1:] != at[:, :-1]).all(axis=1)
            if good.any():
                displacements[number] = tries[good.argmax()]
                placed[keys] = slots(low[keys], displacements[number], size)
                taken[placed[keys]] = True
                break
            begin, step = begin + step, min(2 * step, 65536)
            if begin > PRIME:
                raise ValueError("two line hashes agree in all their bits")
    for (number, keys), slot in zip(lone, np.flatnonzero(~taken)):
        displacements[number], placed[keys] = -slot - 1, slot
    return displacements, placed


def _build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    displacements, placed = perfect_hash(rows.high.to_numpy(), rows.low.to_numpy())
    by_slot = rows.iloc[np.argsort(placed)]
    return pd.DataFrame([[key[0], displacements.astype(np.int32), by_slot.low.to_numpy(),
                          by_slot.copies.to_numpy(), by_slot.keeper.to_numpy()]],
                        columns=["shard", "displacements", "fingerprints", "copies", "keepers"])


def _slot(high: Column, low: Column, displacements: Column, size: Column) -> Column:
    number = F.get(displacements, F.pmod(F.shiftright(high, 20), F.size(displacements)).cast("int")).cast("long")
    prime = F.lit(PRIME).cast("long")
    spread = F.pmod(low.bitwiseAND(prime) * number + F.shiftright(low, 32).bitwiseAND(prime), prime)
    return F.when(number < 0, -number - 1).otherwise(F.pmod(spread, size)).cast("int")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents share, but for one copy.

    Lines are compared without surrounding ASCII white space and with A-Z
    lower-cased; only lines of at least ``min_chars`` characters count. All
    lines of a repeated key go, except in the largest ``doc_id`` that has it.

    Returns ``row`` (the document, all its columns), ``kept`` (its remaining
    text), ``n_lines`` and ``n_dropped``. NULL and empty texts have one empty
    line and keep it. Repeated rows of a document count as documents of their
    own. Documents without ``doc_id`` keep a line only if all its documents
    lack one.
    """
    ship_package()
    hashed = text_udf("n_lines int, line array<int>, high array<long>, low array<long>, first array<boolean>",
                      lambda: _hasher(min_chars))
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    lines = stored(docs.select("doc_id", text_key.alias("text_key"), hashed(F.col("text")).alias("h"))
                   .select("doc_id", "text_key", F.explode(F.arrays_zip("h.line", "h.high", "h.low", "h.first")).alias("h"))
                   .select("doc_id", "text_key", "h.*"))
    repeated = stored(lines.groupBy("high", "low")
                      .agg(F.count_if("first").alias("copies"), F.max("doc_id").alias("keeper"))
                      .where(F.col("copies") >= min_docs))
    count = repeated.count()
    shard = F.pmod("high", F.lit(max(1, -(-count // SHARD_KEYS))).cast("long"))
    index = repeated.withColumn("shard", shard).groupBy("shard").applyInPandas(_build_shard, INDEX_SCHEMA)
    slot = _slot(F.col("high"), F.col("low"), F.col("displacements"), F.size("fingerprints").cast("long"))
    drops = (lines.withColumn("shard", shard)
             .join(F.broadcast(index) if count <= BROADCAST_KEYS else index, "shard")
             .withColumn("slot", slot)
             .where((F.get("fingerprints", "slot") == F.col("low")) & (F.get("copies", "slot") >= min_docs)
                    & ~F.get("keepers", "slot").eqNullSafe(F.col("doc_id")))
             .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("dropped")))
    left = docs.select(F.struct("*").alias("row"), text_key.alias("text_key"))
    all_lines = F.split(F.coalesce("row.text", F.lit("")), "\n", -1)
    kept = F.filter(all_lines, lambda _, i: ~F.array_contains("dropped", i))
    return (left.join(drops, left["row.doc_id"].eqNullSafe(drops["doc_id"]) & (left["text_key"] == drops["text_key"]), "left")
            .select("row",
                    F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit("")))
                    .otherwise(F.array_join(kept, "\n")).alias("kept"),
                    F.size(all_lines).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))
