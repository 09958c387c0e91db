"""Small documents that the tests build, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string, n int, key string"


def sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """``make_docs(texts)``: a row per text, with columns whose names operators might use themselves."""

    def make(texts, ids=None, langs=None, sources=None):
        n = len(texts)
        rows = [
            (i, t, lang, source, len(t or ""), "x", 1, "k")
            for i, t, lang, source in zip(ids or range(n), texts, langs or ["en"] * n, sources or ["a"] * n)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("To", "ri", "ma", "é") for b in ("n", "la", "st")]
    long = sentence(rng, words, 20_000)
    return [None, "", " \t\n", ".", "one", "one two", long, long, "#$%", "É È x", *[sentence(rng, words, 60) for _ in range(20)]]
