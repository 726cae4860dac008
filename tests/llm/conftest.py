"""Small tables with odd rows. All their texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

LONG_LINE = "This line is made up and long enough to be found again in others."
# Names that the operators use themselves must not disturb them.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, size int, shard int, hits int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [f"{sentence(rng, 30)}\n  {LONG_LINE.upper() if i % 2 else LONG_LINE}\t\n{sentence(rng, 9)}" for i in range(12)]
    texts += [None, "", " \n\t ", "\n", "one", texts[0], texts[0], sentence(rng, 20_000), "É" * 45, "é" * 45]
    return [(i, text, None if i % 5 == 0 else "xx", None if i % 7 == 3 else f"s{i % 3}", None, "r", 1.0, 2, 3, 4)
            for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
