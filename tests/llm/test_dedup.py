"""Repeated lines, near copies and benchmark passages against plain versions."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tidemark.llm.components import components
from tidemark.llm.contamination import mark_contamination
from tidemark.llm.lines import drop_repeated_lines, perfect_hash, slots
from tidemark.llm.simhash import link_fingerprints, link_list, near_duplicates, position_sets

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.mark.parametrize("size", [1, 2, 7, 3000])
def test_perfect_hash_gives_every_key_its_own_slot(size):
    rng = np.random.default_rng(size)
    high, low = rng.integers(-2**63, 2**63, (2, size))
    displacements, placed = perfect_hash(high, low)
    assert sorted(placed) == list(range(size))
    number = displacements[(high >> 20) % len(displacements)]
    assert (np.where(number < 0, -number - 1, slots(low, number, size)) == placed).all()


def test_repeated_lines_go_but_for_the_last_document(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(row[0])
    expected = {row[0]: "\n".join(
        line for line in (row[1] or "").split("\n")
        if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == row[0]) for row in rows}
    found = drop_repeated_lines(docs).select("row.doc_id", "kept", "n_lines", "n_dropped", "row.hits").collect()
    assert {r.doc_id: r.kept for r in found} == expected
    assert sum(r.n_dropped for r in found) == 13 and {r.hits for r in found} == {4}


def test_groups_of_near_copies(docs, rows):
    def fingerprint(text):
        words = (text or "").translate(LOWER).encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.print % 2**64 for i, r in found.items()} == {row[0]: fingerprint(row[1]) for row in rows}
    assert [found[i].component_id for i in (12, 13, 14, 15, 17, 18)] == [12, 12, 12, 12, 0, 0]


@pytest.mark.parametrize("long", [32_768, 64])
def test_links_connect_what_near_bits_connect(spark, long):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**64, 3, np.uint64)
    flipped = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), False)) for c in centres for _ in range(120)]
    prints = np.unique(np.array(flipped, np.uint64).view(np.int64))
    group = {i: i for i in range(len(prints))}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in combinations(range(len(prints)), 2):
        if bin(int(prints[i]) % 2**64 ^ int(prints[j]) % 2**64).count("1") <= 4:
            a, b = sorted((root(i), root(j)))
            group[b] = a
    table = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints)], "print long, node long")
    found = {r.node: r.root for r in components(link_fingerprints(table, 4, long=long)).collect()}
    assert {i: found.get(i, i) for i in group} == {i: root(i) for i in group}


@pytest.mark.parametrize("bit", range(64))
def test_every_single_bit_links(bit):
    prints = np.array([0x799105063924CC8B, 0x799105063924CC8B ^ 1 << bit], np.uint64).view(np.int64)
    assert link_list(prints, 1) == [(0, 1)]


def test_position_sets_meet_every_match():
    assert all(any(set(s) <= set(m) for s in position_sets(4, 3)) for m in combinations(range(8), 4))


def test_components_of_a_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in components(path).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


@pytest.mark.parametrize("index_windows", [200_000, 7])
def test_benchmark_windows_inside_documents(spark, docs, rows, index_windows):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long_text = rows[19][1].split(" ")
    items = [(1, " ".join(long_text[50:80])), (2, rows[3][1]), (3, "one"), (4, "absent words"), (5, None), (6, ""), (2, rows[3][1]),
             (10, " ".join(long_text[60:75]).upper().replace("É", "é"))]
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(str(item))
    expected = {}
    for row in rows:
        words, hit, found = word.findall((row[1] or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        expected[row[0]] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = mark_contamination(docs, benchmark, index_windows=index_windows)
    assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in marked.collect()} == expected
    assert sum(e[3] for e in expected.values()) >= 2


def test_empty_tables(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_repeated_lines(no_docs).count() == near_duplicates(no_docs).count() == 0
    assert mark_contamination(no_docs, none).count() == 0
    assert mark_contamination(docs, none).where("contaminated or n_hit > 0").count() == 0
