"""Text quality from random-indexing word vectors and a small neural network.

Each word has a sparse random index vector. A word's vector is the sum of the
index vectors of the words seen near it, plus its own; a document is the mean
over its words. A two-layer network scores it, and a temperature found on
texts kept out of training turns scores into calibrated probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_udf
from tidemark.llm.training import Adam, Lookup, labelled_sample, sigmoid, split_texts, tokens, vocabulary

SIZE, HIDDEN, NEAR, WORDS = 64, 32, 2, 40_000


def index_vectors(count: int, rng: np.random.Generator) -> np.ndarray:
    """For each word, six of ``SIZE`` places set to one or minus one; word 0 has none."""
    vectors = np.zeros((count, SIZE), np.float32)
    for at in range(0, count, 4096):
        part = vectors[at: at + 4096]
        places = rng.random(part.shape, np.float32).argsort(axis=1)[:, :6]
        np.put_along_axis(part, places, rng.choice([-1, 1], places.shape).astype(np.float32), axis=1)
    vectors[0] = 0
    return vectors


def word_vectors(texts: list[np.ndarray], count: int, rng: np.random.Generator) -> np.ndarray:
    index = index_vectors(count, rng)
    context = np.zeros_like(index)
    for ids in texts:
        own = index[ids]
        near = np.zeros_like(own)
        for step in range(1, NEAR + 1):
            near[step:] += own[:-step]
            near[:-step] += own[step:]
        order = np.argsort(ids, kind="stable")
        starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
        if len(starts):
            context[ids[order][starts]] += np.add.reduceat(near[order], starts)
    length = np.linalg.norm(context, axis=1, keepdims=True)
    vectors = index / np.sqrt(6) + context / np.maximum(length, 1e-6)
    vectors[0] = 0
    return vectors


def pooled(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Mean word vector, then its length, which repetition raises, and the text's, as logarithms."""
    total = np.zeros(SIZE)
    for at in range(0, len(ids), 65536):
        total += vectors[ids[at: at + 65536]].sum(axis=0)
    mean = total / max(1, len(ids))
    return np.append(mean, [np.log(np.linalg.norm(mean) + 0.01), np.log1p(len(ids))])


def train(texts: list[bytes], y: np.ndarray, weights: np.ndarray, seed: int = 5) -> dict:
    """Vocabulary, word vectors, network and temperature; a constant score without both classes."""
    if len(set(y.tolist())) < 2:
        return {"constant": float(y.mean()) if len(y) else 0.5}
    rng = np.random.default_rng(seed)
    split = split_texts(texts)
    ids = vocabulary(split, 2, WORDS)
    lookup = Lookup(ids)
    numbers = [lookup.of(words) for words in split]
    vectors = word_vectors(numbers, len(ids) + 1, rng)
    x = np.stack([pooled(vectors, n) for n in numbers])
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    held = rng.random(len(y)) < 0.2
    held &= (np.bincount(y[~held].astype(int), minlength=2) > 0).all()
    net = [rng.normal(0, SIZE**-0.5, (SIZE + 2, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    steps = Adam(net, 0.003)
    own = np.flatnonzero(~held)
    for _ in range(30):
        rng.shuffle(own)
        for at in range(0, len(own), 64):
            part = own[at: at + 64]
            hidden = np.tanh(x[part] @ net[0] + net[1])
            slope = weights[part] * (sigmoid(hidden @ net[2] + net[3]) - y[part]) / len(part)
            back = slope[:, None] * net[2] * (1 - hidden**2)
            steps.step([x[part].T @ back + 1e-4 * net[0], back.sum(axis=0), hidden.T @ slope + 1e-4 * net[2], slope.sum(keepdims=True)])
    check = held if held.any() else ~held
    score = np.tanh(x[check] @ net[0] + net[1]) @ net[2] + net[3]
    temperatures = np.geomspace(0.25, 8, 41)
    losses = [(weights[check] * np.logaddexp(0, np.where(y[check] > 0, -score, score) / t)).mean() for t in temperatures]
    return {"ids": ids, "vectors": vectors, "mean": mean, "scale": scale, "net": net,
            "temperature": float(temperatures[int(np.argmin(losses))])}


def _scorer(model: dict):
    if "constant" in model:
        return lambda text: (model["constant"],)
    lookup, (first, bias, second, last) = Lookup(model["ids"]), model["net"]

    def score(text: bytes) -> tuple:
        x = (pooled(model["vectors"], lookup.of(tokens(text))) - model["mean"]) / model["scale"]
        return (float(sigmoid((np.tanh(x @ first + bias) @ second + last) / model["temperature"])[0]),)

    return score


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text of ``docs`` is of good quality.

    Learns ``labels.quality`` (doc_id, quality 0 or 1) from a bounded sample of
    the ``labelled`` documents. Scores depend on the text alone; NULL scores as
    an empty text. If the sample lacks a class, the score is the share of ones
    in it, or a half if it is empty.

    Returns ``row`` (the document, all its columns) and ``score``.
    """
    held = docs.sparkSession.sparkContext.broadcast(train(*labelled_sample(labelled, labels, "quality")))
    scored = text_udf("score double", lambda: _scorer(held.value))
    return (docs.select(F.struct("*").alias("row"), scored(F.col("text")).alias("scored"))
            .select("row", "scored.score"))
