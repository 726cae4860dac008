"""The audits of filters and sources against plain versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tidemark.llm import jobs
from tidemark.llm.divergence import source_divergence
from tidemark.llm.interactions import audit_filters, text_failures

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def read(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def failures(docs):
    """Per document: its language and the letters of the filters that it fails."""
    first = {}
    for doc_id, _, text in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = {}
    for doc_id, lang, text in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search("[#$%&*|]", text), first[text] < doc_id)
        out[doc_id] = lang or "", "".join(f for f, failed in zip("ABCDE", fails) if failed)
    return out


def plain_audit(failed, good, toxic):
    out = {}
    for part in {lang for lang, _ in failed.values()}:
        fails = {i: f for i, (lang, f) in failed.items() if lang == part}
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = set(fails)
            for step, name in enumerate(order, 1):
                failing = {i for i in fails if name in fails[i]}
                removed = failing & left
                left -= removed
                shapley[name] += len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), len(failing - removed),
                                                   sum(f == name for f in fails.values()), len(removed & good), len(removed & toxic)]
        for (lang, order, step), numbers in out.items():
            if lang == part:
                numbers.append(shapley[order[step - 1]])
    return out


def test_filters_in_every_order(spark, log_dir):
    labels = read(spark, log_dir, "labels", "doc_id", "quality", "toxic")
    expected = plain_audit(failures(read(spark, log_dir, "documents", "doc_id", "lang", "text")),
                           {i for i, quality, _ in labels if quality == 1}, {i for i, _, toxic in labels if toxic == 1})
    found = jobs.filter_interactions(spark, log_dir).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_failures_of_odd_rows(spark, no_docs):
    rows = [(3, "a"), (1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (7, None), (8, "")]
    found = text_failures(spark.createDataFrame([(i, None, t) for i, t in rows], "doc_id long, lang string, text string"))
    assert Counter((r.doc_id, r.E) for r in found.collect()) == Counter(
        [(3, True), (1, False), (1, False), (None, True), (None, False), (None, False), (7, False), (8, True)])
    assert text_failures(no_docs).count() == 0


def test_audit_of_two_filters(spark):
    rows = spark.createDataFrame([("x", True, True), ("x", None, True), (None, False, False)], "part string, id boolean, left boolean")
    found = {(r.part, *r.order, r.step): tuple(r[3:]) for r in audit_filters(rows, ["id", "left"]).collect()}
    assert found["x", "id", "left", 1] == ("id", 1, 1, 0, 0, 1) and found["x", "id", "left", 2] == ("left", 0, 1, 1, 1, 3)
    assert found["", "left", "id", 2] == ("id", 1, 0, 0, 0, 0) and len(found) == 8
    assert audit_filters(rows.limit(0), ["id", "left"]).count() == 0


def plain_divergence(docs, min_docs, top=10):
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        sources[lang].add(source)
        counts[lang, source].update(words)
        holders[lang].update(set(words))
    out = set()
    for lang, names in sources.items():
        kept = [word for word, n in holders[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[word] for word in kept)
            return {word: 1 + 10**9 * (count[word] + 2) // (total + 2 * len(kept)) for word in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        everywhere = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for source in names:
            pairs = [(-sum(gap(own[source][w], own[other][w]) for w in kept), other) for other in names - {source}]
            terms = [(-gap(p, everywhere[w]), w) for w, p in own[source].items() if counts[lang, source][w] and p > everywhere[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_sources_by_their_words(spark, log_dir):
    found = jobs.source_differences(spark, log_dir).collect()
    expected = plain_divergence(read(spark, log_dir, "documents", "lang", "source", "text"), 10)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("digest_bits", [3, 64])
def test_words_that_share_a_digest_are_told_apart(spark, docs, rows, no_docs, digest_bits):
    found = source_divergence(docs, min_docs=3, digest_bits=digest_bits).collect()
    assert {tuple(r) for r in found} == plain_divergence([(r[2], r[3], r[1]) for r in rows], 3)
    assert source_divergence(no_docs).count() == 0
