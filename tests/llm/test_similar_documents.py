"""Similar sets of word n-grams against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tidemark.llm import jaccard, jobs
from tidemark.llm.jaccard import similar_documents

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_groups(docs, words=3, percent=90):
    sets = {}
    for doc_id, text in docs:
        found = (text or "").translate(LOWER).encode().split()
        sets[doc_id] = frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()
    distinct = sorted({s for s in sets.values() if s}, key=len)
    group = {s: s for s in distinct}

    def root(s):
        while group[s] is not s:
            group[s] = group[group[s]]
            s = group[s]
        return s

    for one, other in combinations(distinct, 2):
        if 100 * len(one) >= percent * len(other) and 100 * len(one & other) >= percent * len(one | other):
            group[root(one)] = root(other)
    least = {}
    for doc_id, s in sets.items():
        if s:
            least[root(s)] = min(doc_id, least.get(root(s), doc_id))
    return {i: (len(s), least[root(s)] if s else i) for i, s in sets.items()}


def groups(found):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}


def test_documents_of_the_tables(spark, log_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{log_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert groups(jobs.similar_texts(spark, log_dir)) == plain_groups(docs)


@pytest.mark.parametrize("block, percent", [(2048, 90), (16, 90), (2048, 75)])
def test_chains_and_crowds_of_near_copies(spark, monkeypatch, block, percent):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rng = random.Random(percent + block)
    texts = [None, "", " \t", "one", "ONE", "one two", "one two three", "two one"]
    for length in (12, 40, 150):
        base = [f"w{rng.randrange(400)}" for _ in range(length)]
        for _ in range(40):  # each is changed a little, from the base or from the copy before
            copy = list(base)
            for _ in range(rng.randint(0, 1 + length // 50)):
                copy[rng.randrange(length)] = f"w{rng.randrange(400)}"
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.5 else base
    rows = list(enumerate(texts))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), percent=percent)
    expected = plain_groups(rows, percent=percent)
    assert groups(found) == expected
    assert 20 < len({c for _, c in expected.values()}) < 100


def test_odd_rows(spark, docs, rows, no_docs):
    assert groups(similar_documents(docs)) == plain_groups([r[:2] for r in rows])
    assert similar_documents(no_docs).count() == 0
    odd = [(None, "a b c d"), (None, "A b c d"), (5, "x y z"), (5, "x y z"), (4, "X y z"), (None, None)]
    found = similar_documents(spark.createDataFrame(odd, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == [
        ("4", 1, "4"), ("5", 1, "4"), ("5", 1, "4"), ("None", 0, "None"), ("None", 2, "None"), ("None", 2, "None")]
