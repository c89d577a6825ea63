import random
from itertools import combinations

from stockroom.llm import near_duplicates as nd


def word_sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    sets = {i: word_sets(t) for i, t in rows}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def check(documents, rows):
    found = {r["doc_id"]: tuple(r)[1:] for r in nd.near_duplicates(documents(rows)).collect()}
    assert found == brute_force(rows)


def test_matches_comparing_all_pairs(documents, prose):
    rng, rows = random.Random(1), []
    for family in range(6):
        base = prose(family).split()
        for copy in range(25):
            text = list(base)
            for _ in range(rng.randint(0, 5)):
                text[rng.randrange(len(text))] = "changed"
            rows.append((len(rows) * 3, " ".join(text)))
    check(documents, rows)


def test_large_group_of_copies_and_a_shared_passage(documents, prose, monkeypatch):
    monkeypatch.setattr(nd, "LEAF", 8)
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 10)
    base, shared = prose(1), prose(2, 60)
    near = [(i, f"{base} {prose(100 + i, 3)}") for i in range(60)]
    passage = [(100 + i, f"{shared} {prose(200 + i, 80)}") for i in range(60)]
    check(documents, near + passage)


def test_a_family_with_several_large_groups_and_loose_texts(documents, prose, monkeypatch):
    monkeypatch.setattr(nd, "LEAF", 2)
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 5)
    shared, rng = prose(3, 150), random.Random(2)
    texts = [f"{shared} {prose(group, 50)} {prose(500 + 40 * group + i, 2)}" for group in range(3) for i in range(40)]
    texts += [f"{shared} {prose(900 + i, 60)}" for i in range(40)]
    rng.shuffle(texts)
    check(documents, list(enumerate(texts)))


def test_rows_without_an_id_are_left_out(documents):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    assert [tuple(r) for r in nd.near_duplicates(documents(rows)).collect()] == [(2, 2, 2, True)]


def test_odd_rows(documents):
    long_text = " ".join(map(str, range(30_000)))
    check(documents, [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one\vTWO"), (6, "é two"), (7, "É two"),
                      (8, long_text), (9, long_text + " end"), (10, "one two three four five"), (-2, "one two")])


def test_repeated_rows_and_empty_table(documents):
    repeated = nd.near_duplicates(documents([(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")])).collect()
    assert sorted(tuple(r) for r in repeated) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert nd.near_duplicates(documents([])).count() == 0
