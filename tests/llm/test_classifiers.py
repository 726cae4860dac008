"""Classifiers on made-up texts: held-out accuracy and odd input."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.quality import score_quality
from tidemark.llm.training import split_texts


def texts(kind: str) -> list[tuple[int, str, int]]:
    rng = random.Random(kind)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    bad = ["zork", "quux", "vrag"]
    out = []
    for i in range(900):
        text, label = rng.choices(words, k=rng.randint(20, 80)), i % 3 == 0
        if label and kind == "toxic":
            text.insert(rng.randrange(len(text)), rng.choice(bad))
        if label and kind == "quality":
            text = [word.upper() + "!!" for word in text]
        out.append((i, " ".join(text), int(label)))
    return out


@pytest.mark.parametrize("kind, score", [("quality", score_quality)])
def test_held_out_accuracy_and_odd_texts(spark, docs, no_docs, kind, score):
    rows = texts(kind)
    labelled = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(1, None), (7, rows[7][2]), (None, 1)], f"doc_id long, {kind} int")
    found = {r.row.doc_id: r.score for r in score(labelled, labelled, labels).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert sum((found[r[0]] >= 0.5) == r[2] for r in held) >= 0.97 * len(held)
    odd = score(docs, labelled, labels).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert score(no_docs, labelled, labels).count() == 0
    assert {r.score for r in score(docs, no_docs, labels).collect()} == {0.5 if kind == "quality" else 0.0}


def test_equal_words_of_a_sample_are_one_object():
    # A sample has millions of words, most of them repeated.
    first, second = split_texts([b"made up words, made twice", b"words made up"])
    assert first == [b"made", b"up", b"words", b",", b"made", b"twice"] and second == [b"words", b"made", b"up"]
    assert first[0] is first[4] is second[1] and first[2] is second[0]
