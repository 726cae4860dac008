"""How quality filters overlap, for every order in which they can be applied.

The ids that fail each filter are stored as a table of their own, all bucketed
by id. An anti join of these tables tells what each set of filters leaves to
the next one, a semi join what it took from it; neither needs a shuffle. A set
counts the same in whatever order its filters ran, so five filters take 32
sets, not 120 orders.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from itertools import permutations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored, text_udf
from tidemark.session import work_path

# A bucket's ids are hashed in memory: up to so many for each filter.
BUCKET_IDS = 500_000
UPPER = bytes(range(65, 91))
SIGNS = b"#$%&*|"
FOLLOWING = bytes(range(0x80, 0xC0))  # UTF-8 bytes after the first of a character


def _failures(text: bytes) -> tuple:
    words = text.split()
    upper = len(text) - len(text.translate(None, UPPER))
    return (len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * upper > 3 * len(text.translate(None, FOLLOWING)),
            len(text.translate(None, SIGNS)) < len(text),
            xxhash.xxh3_128_digest(text))


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and whether the text fails each of five filters:

    - ``A``: it has under 200 words;
    - ``B``: under half of its words are distinct;
    - ``C``: over 3% of its characters are among A-Z;
    - ``D``: it holds any of ``# $ % & * |``;
    - ``E``: a document with a smaller ``doc_id`` has the same text.

    NULL is the empty text. Documents without ``doc_id`` fail ``E`` if one with
    ``doc_id`` has their text. Repeated rows of a document do not fail for
    each other.
    """
    tests = text_udf("A boolean, B boolean, C boolean, D boolean, digest binary", lambda: _failures)
    rows = stored(docs.select("doc_id", "lang", tests(F.col("text")).alias("f")).select("doc_id", "lang", "f.*"))
    copied = (rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1 and first is not null").select("digest", "first"))
    return rows.join(copied, "digest", "left").select(
        "doc_id", "lang", "A", "B", "C", "D",
        F.expr("first is not null and (doc_id is null or doc_id > first)").alias("E"))


def _store_failing(rows: DataFrame, name: str) -> None:
    """Table ``name``: the ids that fail each filter, and all ids as filter 0."""
    buckets = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // BUCKET_IDS))
    (rows.select("id", "part", "losses", F.explode("fails").alias("filter"))
     .repartition(buckets, "id")
     .write.partitionBy("filter").bucketBy(buckets, "id")
     .option("path", work_path(rows.sparkSession, "corpus", name)).saveAsTable(name))


def _count_sets(ids: DataFrame, n_filters: int, losses: Sequence[str]) -> DataFrame:
    """Per part, set of filters ``before`` and other ``filter``: the ids failing it
    that the set took (``redundant``) and left (``removed``, with their losses).
    Those left of filter 0 are the survivors of the set."""
    sets = F.explode(F.sequence(F.lit(0), F.lit(2**n_filters - 1)))
    others = ids.withColumn("before", sets).where(F.col("before").bitwiseAND(F.col("filter")) == 0)
    gone = ids.where("filter > 0").select(F.col("id").alias("gone"), F.col("filter").alias("by")).hint("shuffle_hash")
    taken = (F.col("id") == F.col("gone")) & (F.col("before").bitwiseAND(F.col("by")) != 0)
    left, redundant = others.join(gone, taken, "left_anti"), others.where("filter > 0").join(gone, taken, "left_semi")
    return (left.withColumn("left", F.lit(True)).union(redundant.withColumn("left", F.lit(False)))
            .groupBy("part", "before", "filter")
            .agg(F.count_if("left").alias("removed"), F.count_if(~F.col("left")).alias("redundant"),
                 *[F.count_if(F.col("left") & F.get("losses", F.lit(i))).alias(loss) for i, loss in enumerate(losses)]))


def audit_filters(rows: DataFrame, filters: Sequence[str], losses: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each step of every order of ``filters``.

    ``rows`` has one row per document: ``part`` (counted apart; NULL is ''), a
    boolean column per filter that is true where the document fails it (NULL:
    passes), and boolean columns named by ``losses``, whose removed documents
    are counted too. The number of orders is the factorial of that of filters,
    so this is meant for up to six.

    Returns for every part, ``order`` (array of filters) and ``step`` (from 1):
    ``filter``, ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing it, but removed before), ``unique_fails`` (failing it alone),
    each loss, and ``shapley``, the filter's ``removed`` summed over all
    orders. No rows give no parts.
    """
    spark, name, n = rows.sparkSession, f"failing_{uuid.uuid4().hex}", len(filters)
    # Filters are numbered 1, 2, 4, ..., so that a sum stands for a set of them.
    fails = F.array_compact(F.array(F.lit(0), *[F.when(F.col(f), F.lit(1 << i)) for i, f in enumerate(filters)]))
    lost = F.array(*[F.coalesce(F.col(loss), F.lit(False)) for loss in losses]).cast("array<boolean>")
    _store_failing(stored(rows.select(F.monotonically_increasing_id().alias("id"), F.coalesce("part", F.lit("")).alias("part"),
                                      fails.alias("fails"), lost.alias("losses"))), name)
    try:
        sets = stored(_count_sets(spark.table(name), n, losses))
    finally:
        spark.sql(f"DROP TABLE {name}")  # its files stay
    orders = F.from_json(F.lit(json.dumps(list(permutations(range(n))))), "array<array<int>>")
    ran = lambda count: F.aggregate(F.slice("order", F.lit(1), count), F.lit(0), lambda sum_, i: sum_ + F.call_function("shiftleft", F.lit(1), i))
    steps = (sets.where("filter = 0 and before = 0").select("part", F.explode(orders).alias("order"))
             .select("part", "order", F.posexplode("order").alias("at", "number")))
    steps = steps.select("part", "order", "at", ran(F.col("at")).alias("before"), ran(F.col("at") + 1).alias("after"),
                         F.expr("shiftleft(1, number)").alias("filter"))
    size = F.bit_count("before")
    ways = F.get(F.lit([math.factorial(k) * math.factorial(n - 1 - k) for k in range(n)]), size)
    totals = sets.where("filter > 0").groupBy("part", "filter").agg(
        F.sum(F.col("removed") * ways).alias("shapley"), F.sum(F.when(size == n - 1, F.col("removed"))).alias("unique_fails"))
    survivors = sets.where("filter = 0").select("part", F.col("before").alias("after"), F.col("removed").alias("kept"))
    names = F.lit(list(filters))
    numbers = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    return (steps.join(sets, ["part", "before", "filter"], "left")
            .join(survivors, ["part", "after"], "left").join(totals, ["part", "filter"], "left")
            .select("part", F.transform("order", lambda i: F.get(names, i)).alias("order"), (F.col("at") + 1).alias("step"),
                    F.get(names, F.get("order", F.col("at"))).alias("filter"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers]))
