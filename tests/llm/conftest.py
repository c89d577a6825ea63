"""Helpers for corpus tests. All texts in this folder are made up for the tests."""

import random

import pytest

LONG = "word " * 60_000


@pytest.fixture(scope="session")
def documents(spark):
    """A function that builds a table of documents from ``(doc_id, text)`` and optional metadata."""

    def build(rows, **more):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        full = [(i, t, more.get("lang", {}).get(i, "en"), more.get("source", {}).get(i, "s1"), None) for i, t in rows]
        return spark.createDataFrame(full, schema)

    return build


@pytest.fixture
def prose():
    """A function that makes ``n`` random words, the same for the same seed."""

    def make(seed, n=120, letters="abcdefghij"):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))

    return make
