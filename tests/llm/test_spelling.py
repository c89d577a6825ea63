"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from stockroom.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def expected(counts, ratio=5):
    out, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        out[word] = (n, len(near))
    rows = set()
    for word, (n, near) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near, counts[forms[word]] if forms[word] else None))
    return rows


@pytest.fixture(scope="module")
def counts():
    """Made-up words with few different letters, so that many lie one error apart."""
    rng = random.Random(3)
    found = {"".join(rng.choices("abé", k=rng.randint(6, 9))): rng.choice([5, 6, 30, 31, 200, 1100]) for _ in range(600)}
    return found | {"aaaaaa": 5, "aaaaaaa": 30, "aaaaaaaa": 200, "ÿaaaaaaa": 1000, "x" * 3000: 7, "x" * 3001: 70}


@pytest.mark.parametrize("block", [50_000, 40])
def test_equals_comparing_all_pairs(spark, counts, block):
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r["word"]: (r["n_near"], r["best"]["near"]) for r in spelling.near_words(table, 6, block).collect()}
    want = {}
    for word in counts:
        near = [w for w in counts if one_apart(word, w)]
        if near:
            want[word] = (len(near), min(near, key=lambda w: (-counts[w], w)))
    assert found == want


def test_forms_and_roots(spark, counts):
    rows = [(w, i) for w, n in counts.items() for i in range(n)]
    occurrences = spark.createDataFrame(rows + [("short", 1)] * 9 + [("seldom", 1)] * 4 + [(None, 1)], "word string, n int")
    assert {tuple(r) for r in spelling.group_variants(occurrences).collect()} == expected(counts)


def test_words_of_odd_texts(spark, documents):
    rows = [(1, "Straße STRASSE, l'Été's x2y"), (2, None), (3, ""), (4, "a" * 50_000), (4, "123 _ Ā")]
    found = Counter((r["doc_id"], r["word"]) for r in spelling.words(documents(rows)).collect())
    assert found == Counter([(1, w) for w in ("straße", "strasse", "l", "Été", "s", "x", "y")] + [(4, "a" * 50_000)])


def test_no_words(spark, documents):
    assert spelling.group_variants(spelling.words(documents([(1, None)]))).collect() == []
