"""Labelled training texts and the vocabulary shared by the text classifiers."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per class at most SAMPLE_ROWS texts of at most SAMPLE_CHARS characters are
# used for training, so the sample that the Spark driver gathers is bounded.
SAMPLE_ROWS, SAMPLE_CHARS = 2500, 40_000
TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Texts of both classes of ``label`` (0 or 1), their classes, and weights
    that restore the classes' shares among all labelled documents.

    Takes the rows whose ``doc_id`` hashes lowest. NULL and other labels take
    no part; of repeated rows one does.
    """
    classes = labels.select("doc_id", F.col(label).cast("int").alias("y")).where("y in (0, 1) and doc_id is not null")
    sizes = {r.y: r["count"] for r in classes.groupBy("y").count().collect()}
    chosen = [classes.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS) for y in (0, 1)]
    rows = (docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(chosen[0].union(chosen[1]).dropDuplicates(["doc_id"])), "doc_id")
            .select("doc_id", "y", "text").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id"))
    y = rows.y.to_numpy(float)
    share = np.array([sizes.get(0, 0) / max(1, (y == 0).sum()), sizes.get(1, 0) / max(1, (y == 1).sum())])
    weights = share[y.astype(int)] if len(y) else y
    return [text.encode() for text in rows.text], y, weights / max(1e-9, weights.mean()) if len(y) else weights


def tokens(text: bytes) -> list[bytes]:
    """Words, numbers and runs of other characters."""
    return TOKEN.findall(text)


def split_texts(texts: list[bytes]) -> list[list[bytes]]:
    """Tokens of each text. Equal tokens are one object, so that the words of a
    whole sample take little more memory than its distinct ones."""
    known: dict[bytes, bytes] = {}
    return [[known.setdefault(token, token) for token in tokens(text)] for text in texts]


def normal(token: bytes) -> bytes:
    """Lower case; words written in capitals, and numbers, each share one form."""
    if len(token) > 1 and token.isupper():
        return b"<capitals>"
    return b"<number>" if token.isdigit() else token.lower()


def stem(form: bytes) -> bytes:
    """What a rare word shares with others that begin like it."""
    return form[:4] + b"*"


def vocabulary(texts: list[list[bytes]], least: int, known: int) -> dict[bytes, int]:
    """Numbers from 1 on for the commonest normal forms that at least ``least``
    texts have, then for the stems of the others, at most ``known`` of each."""
    forms = {token: normal(token) for text in texts for token in set(text)}
    counts = Counter(form for text in texts for form in {forms[token] for token in text})
    chosen = [form for form, count in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:known] if count >= least]
    stems = Counter()
    for form in counts.keys() - set(chosen):
        stems[stem(form)] += counts[form]
    chosen += [form for form, count in sorted(stems.items(), key=lambda x: (-x[1], x[0]))[:known] if count >= least]
    return {form: number for number, form in enumerate(chosen, 1)}


class Lookup(dict):
    """Numbers of written forms, through their normal form or else its stem; 0 if unknown.

    Bounded: forgets what it has added when that grows past ``most``.
    """

    most = 500_000

    def __init__(self, ids: dict[bytes, int]):
        super().__init__()
        self.ids = ids

    def __missing__(self, token: bytes) -> int:
        if len(self) > self.most:
            self.clear()
        form = normal(token)
        number = self[token] = self.ids.get(form) or self.ids.get(stem(form), 0)
        return number

    def of(self, text: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, text), np.int32, len(text))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Steps of a gradient descent that scales each parameter's by its own history."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.time = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.time += 1
        for p, g, m, v in zip(self.parameters, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= self.rate * m / (1 - 0.9**self.time) / (np.sqrt(v / (1 - 0.999**self.time)) + 1e-8)
