"""Targets, draws and shards of the source mix."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm.mixing import hypergeometric, mix_sources, plan_mix, source_targets


def targets(sizes: dict, weights=(5, 2, 1), most=3.0) -> dict:
    """Share by weight, stop at the limit, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return found | {s: level * weight[s] for s in free}
        found |= {s: most * sizes[s] for s in full}
        left -= sum(found[s] for s in full)
        free -= full
    return found


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, None: 50}, {"a": 1, "b": 1, "c": 900, "d": 3, "é": 40}, {"a": 0, "b": 0}, {None: 7}])
def test_targets_share_the_excess_again(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3.0).collect()
    assert {r.source: r.target for r in found} == pytest.approx(targets(sizes))


def test_hypergeometric_draws(spark):
    uniform = F.pmod(F.xxhash64("id"), F.lit(2**52)) / float(2**52)
    good, bad, draws = (F.lit(n).cast("long") for n in (300, 700, 200))
    mean, variance = spark.range(20_000).select(hypergeometric(uniform, good, bad, draws).alias("k")).agg(F.avg("k"), F.var_pop("k")).first()
    assert mean == pytest.approx(60, abs=0.2) and variance == pytest.approx(33.6, rel=0.05)


def test_the_mix_meets_its_targets(docs, rows):
    size = {row[0]: len((row[1] or "").encode().split()) for row in rows}
    total = Counter()
    for row in rows:
        total[row[3]] += size[row[0]]
    settings = {"block_words": 16, "shard_words": 3000}
    plan = plan_mix(docs, **settings).collect()
    assert {r.doc_id: r["size"] for r in plan} == size
    taken = {r.doc_id: sum(p.n_words for p in r.pieces or []) for r in plan}
    by_source = Counter()
    for row in rows:
        by_source[row[3]] += taken[row[0]]
        assert taken[row[0]] <= 3 * size[row[0]]
    assert all(abs(by_source[s] - target) <= 0.5 for s, target in targets(total).items())
    assert {r.doc_id: sum(p.n_words for p in r.pieces or []) for r in plan_mix(docs.coalesce(1), **settings).collect()} == taken
    mixed = mix_sources(docs, **settings).collect()
    assert all(len(r.row.text.encode().split()) == r.n_words for r in mixed)
    shards = Counter()
    for r in mixed:
        shards[r.shard] += r.n_words
    assert len(shards) > 3 and max(shards.values()) - min(shards.values()) <= 2 * 16 * len(total)


def test_nothing_to_mix(no_docs):
    assert plan_mix(no_docs).count() == mix_sources(no_docs).count() == 0
