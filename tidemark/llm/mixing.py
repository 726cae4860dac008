"""Mixing of text sources to target weights, in Spark expressions throughout.

Each source's documents are laid end to end in a fixed random order, and the
resulting line of words is cut into blocks. A source's target is a quota of
blocks. A tree splits the quotas of all sources among the output shards: each
node divides its blocks between its halves by a multivariate hypergeometric
draw, as if all blocks had been shuffled and dealt. The shards then take
disjoint runs of each source's blocks and shuffle their own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 2048


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, one row each).

    Sources in code-point order, NULL last, take the weights in turn and share
    the sum of all sizes by them. Targets stop at ``most`` times the source's
    size; what they leave is shared again by weight, until none is above.
    """
    ranked = sources.withColumn("n", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("n", F.lit(len(weights))))
    # Sources reach their limit in the order of limit to weight: the level is
    # what the others get per weight once all before them stand at theirs.
    limits = ranked.withColumn("weight", weight).withColumn("most", most * F.col("source_size"))
    up_to = W.orderBy(F.col("most") / F.col("weight"), "n").rowsBetween(W.unboundedPreceding, -1)
    every = W.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(up_to), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(up_to), F.lit(0.0))))
    levels = limits.withColumn("level", level)
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "n", "level")))
    shared = free.over(every)["level"]
    return levels.select("source", "source_size", F.least("most", F.col("weight") * shared).alias("target"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed and written out only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _log_factorial(n: Column) -> Column:
    """Stirling's series at ``n + 8``, brought down to ``n``."""
    def series(x: Column) -> Column:
        passed = x * (x - 1) * (x - 2) * (x - 3) * (x - 4) * (x - 5) * (x - 6) * (x - 7)
        return (x + 0.5) * F.log(x) - x + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x) - F.log(passed)

    return _let(n.cast("double") + 8, series)


def hypergeometric(uniform: Column, good: Column, bad: Column, draws: Column) -> Column:
    """Number of good among ``draws`` from ``good + bad``, by inverting its distribution.

    Probabilities are summed over 9 standard deviations around the mean,
    relative to that at the mean.
    """
    def ways(k: Column) -> Column:
        """Logarithm of the number of ways to draw ``k`` good ones, up to a constant."""
        return -(_log_factorial(k) + _log_factorial(good - k) + _log_factorial(draws - k) + _log_factorial(bad - draws + k))

    def within(reach: Column) -> Column:
        least = F.greatest(F.lit(0).cast("long"), draws - bad, F.floor(reach["mean"] - reach["spread"]))
        most = F.least(good, draws, F.ceil(reach["mean"] + reach["spread"]))
        return F.struct(least.alias("least"), most.alias("most"), F.least(good, draws, F.greatest(
            F.lit(0).cast("long"), draws - bad, F.floor(reach["mean"]))).alias("middle"))

    def invert(span: Column) -> Column:
        weights = _let(ways(span["middle"]), lambda top: F.transform(
            F.sequence(span["least"], span["most"]), lambda k: F.exp(ways(k) - top)))
        return span["least"] + _let(weights, lambda w: _let(
            uniform * F.aggregate(w, F.lit(0.0), lambda sum_, x: sum_ + x),
            lambda bound: F.aggregate(w, F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("n")),
                                      lambda a, x: _let(a["sum"] + x, lambda sum_: F.struct(
                                          sum_.alias("sum"), (a["n"] + (sum_ < bound).cast("long")).alias("n"))))["n"]))

    share = good / F.greatest(good + bad, F.lit(1).cast("long"))
    reach = _let(share, lambda p: F.struct((draws * p).alias("mean"), (9 * F.sqrt(draws * p * (1 - p)) + 9).alias("spread")))
    return F.least(good, draws, _let(_let(reach, within), invert))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's ``blocks`` among ``shards``: rows (shard, source, n).

    Every shard gets an equal share of all blocks, but for rounding. A node of
    the tree is one row, with the blocks of its sources as an array.
    """
    tree = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct("source", "blocks"))).alias("counts"))
    tree = tree.where(F.size("counts") > 0).select(F.lit(0).alias("first"), F.lit(shards).alias("size"), "counts")
    for _ in range((shards - 1).bit_length()):
        total = F.aggregate("counts", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["blocks"])
        half = F.floor(F.col("size") / 2).cast("int")
        state = F.struct(total.alias("rest"), F.floor(total * half / F.col("size")).alias("draws"),
                         F.array().cast("array<bigint>").alias("taken"))

        def draw(a: Column, x: Column) -> Column:
            uniform = F.pmod(F.xxhash64(F.lit(seed), "first", "size", F.size(a["taken"])), F.lit(2**52)) / float(2**52)
            taken = hypergeometric(uniform, x["blocks"], a["rest"] - x["blocks"], a["draws"])
            return _let(taken, lambda k: F.struct(
                (a["rest"] - x["blocks"]).alias("rest"), (a["draws"] - k).alias("draws"),
                F.concat(a["taken"], F.array(k)).alias("taken")))

        drawn = tree.withColumn("taken", F.aggregate("counts", state, draw)["taken"])
        left = F.zip_with("counts", "taken", lambda x, k: F.struct(x["source"].alias("source"), k.alias("blocks")))
        right = F.zip_with("counts", "taken", lambda x, k: F.struct(x["source"].alias("source"), (x["blocks"] - k).alias("blocks")))
        halves = F.array(F.struct(F.col("first"), half.alias("size"), left.alias("counts")),
                         F.struct((F.col("first") + half).alias("first"), (F.col("size") - half).alias("size"), right.alias("counts")))
        tree = stored(drawn.select(F.explode(halves).alias("half")).select("half.*").where("size > 0"))
    return tree.select(F.col("first").alias("shard"), F.explode("counts").alias("c")).select("shard", "c.source", F.col("c.blocks").alias("n"))


def _join(left: DataFrame, right: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """Join on ``names``, where NULL equals NULL; the columns of both, keys once."""
    keyed = right.withColumnsRenamed({name: f"other {name}" for name in names})
    return (left.join(keyed, [left[name].eqNullSafe(keyed[f"other {name}"]) for name in names], how)
            .drop(*[f"other {name}" for name in names]))


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
             block_words: int = 2048, shard_words: int = 1_000_000, seed: int = 17) -> DataFrame:
    """Choose what a training mix takes so that sources get the words they weigh.

    See :func:`source_targets` for the targets. A source that must give more
    than it has repeats its documents, at most ``most`` times (rounded up);
    one that gives less has the document cut at which its quota ends.

    Returns for each document ``doc_id``, ``text_key`` (a hash of its text),
    ``size`` (its words), ``source_size``, ``target`` and ``pieces``: the
    stretches of words that shards take, as (shard, copy, first_word, n_words).
    ``pieces`` is NULL where the mix takes nothing, such as texts without words
    or NULL. NULL is a source of its own. Repeated rows are documents of their
    own. The result depends on the rows and ``seed`` alone.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", _text_key().alias("text_key"), size.alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id").alias("order"))
                   .withColumn("bucket", F.pmod("order", F.lit(BUCKETS).cast("long"))))
    buckets = stored(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")))
    targets = stored(source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
                     .withColumn("quota", F.round("target").cast("long"))
                     .withColumn("blocks", F.ceil(F.col("quota") / block_words)))
    shards = max(1, -(-(targets.agg(F.sum("quota")).first()[0] or 0) // shard_words))

    # Where each document's words begin on its source's line of words.
    ahead = W.partitionBy("source").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    begins = _join(buckets.withColumn("begin", F.coalesce(F.sum("words").over(ahead), F.lit(0))), targets, ["source"])
    within = (W.partitionBy("source", "bucket").orderBy("order", "doc_id", "text_key")
              .rowsBetween(W.unboundedPreceding, -1))
    placed = (_join(sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))), begins, ["source", "bucket"])
              .withColumn("start", F.col("begin") + F.col("before")))

    # A shard's blocks of a source follow those of the shards before it.
    runs = split_quotas(targets.select("source", "blocks"), shards, seed)
    last = F.sum("n").over(W.partitionBy("source").orderBy("shard"))
    dealt = (runs.withColumn("last", last).where("n > 0")
             .select("source", "shard", F.explode(F.sequence(F.col("last") - F.col("n"), F.col("last") - 1)).alias("block")))

    copies = F.sequence(F.lit(0).cast("long"), F.floor((F.col("quota") - F.col("start") - 1) / F.col("source_size")))
    spans = (placed.where("size > 0 and start < quota").withColumn("copy", F.explode(copies))
             .withColumn("at", F.col("start") + F.col("copy") * F.col("source_size"))
             .withColumn("end", F.least(F.col("at") + F.col("size"), F.col("quota")))
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block_words),
                                                       F.floor((F.col("end") - 1) / block_words)))))
    # The blocks grow with the documents, which Spark cannot tell from the runs.
    pieces = (_join(spans, dealt.hint("merge"), ["source", "block"])
              .withColumn("begin", F.greatest("at", F.col("block") * block_words))
              .withColumn("end", F.least("end", (F.col("block") + 1) * block_words))
              .groupBy("doc_id", "text_key", "source", "start", "copy", "shard")
              .agg((F.min("begin") - F.min("at")).alias("first_word"), (F.max("end") - F.min("begin")).alias("n_words"))
              .groupBy("doc_id", "text_key", "source", "start")
              .agg(F.collect_list(F.struct("shard", "copy", "first_word", "n_words")).alias("pieces")))
    # Texts without words begin where the next document does.
    return (_join(placed.withColumn("start", F.when(F.col("size") > 0, F.col("start")).otherwise(-1)),
                  pieces, ["doc_id", "text_key", "source", "start"], "left")
            .select("doc_id", "text_key", "size", "source_size", "target", "pieces"))


def mix_sources(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The training mix that :func:`plan_mix` chooses, shard by shard.

    One row for each stretch of a document that a shard takes: the document's
    columns in ``row``, with ``text`` cut to the stretch, then ``shard``,
    ``copy`` and ``n_words``. Each shard's rows are together, in random order.
    Rows equal in ``doc_id`` and text appear once each, with the other columns
    of any one of them.
    """
    pieces = (plan_mix(docs, seed=seed, **settings)
              .select("doc_id", "text_key", "size", F.explode("pieces").alias("piece"))
              .select("doc_id", "text_key", "size", "piece.*"))
    texts = (docs.select("doc_id", _text_key().alias("text_key"), F.struct("*").alias("row"))
             .dropDuplicates(["doc_id", "text_key"]))
    # Each element is a word with the white space after it.
    words = F.split(F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")), "")
    text = F.when(F.col("n_words") == F.col("size"), F.col("row.text")).otherwise(cut)
    return (_join(pieces, texts, ["doc_id", "text_key"])
            .select(F.col("row").withField("text", text).alias("row"), "shard", "copy", "n_words",
                    F.xxhash64(F.lit(seed), "text_key", "copy", "first_word").alias("place"))
            .repartition("shard").sortWithinPartitions("shard", "place").drop("place"))
