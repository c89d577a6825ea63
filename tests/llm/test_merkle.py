"""The manifest against a plain recomputation of the whole tree."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import merkle

SCHEMA = "doc_id long, lang string, text string, received string"


def digest(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def join(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def climb(nodes):
    """The top node over ``nodes`` and each node's siblings, level by level."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % 8
            proofs[i].append((nodes[first:at], nodes[at + 1:first + 8]))
        nodes, place = [join(nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [at // 8 for at in place]
    return nodes[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for doc_id, lang, text, received in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, digest(doc_id, text), doc_id, digest(doc_id, received)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    tops = {}
    for name in names:
        groups[name].sort()
        tops[name] = climb([row[2] for row in groups[name]])
    root, above = climb([tops[name][0] for name in names])
    out = []
    for name, upper in zip(names, above):
        for (_, _, leaf, doc_id, node), own in zip(groups[name], tops[name][1]):
            for left, right in own + upper:
                node = join([*left, node, *right])
            siblings = join([n for left, right in own + upper for n in left + right])
            out.append((doc_id, leaf, tops[name][0], root, siblings, node, node == root))
    return sorted(out, key=repr)


def verified(spark, rows, **options):
    table = spark.createDataFrame(rows, SCHEMA).withColumns({
        "leaf": merkle.leaf_digest(F.col("doc_id"), F.col("text")), "received": merkle.leaf_digest(F.col("doc_id"), F.col("received"))})
    found = merkle.verify(table, **options)
    return sorted((tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()), key=repr)


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_a_place_of_its_own(levels):
    places = np.concatenate([merkle.address(d, np.arange(8 ** d), levels) for d in range(levels)])
    assert sorted(places) == list(range(merkle.nodes_in(levels)))


def test_small_groups_nulls_and_repeated_rows(spark):
    rows = [(i, lang, f"text {i}", f"text {i}" if i % 3 else f"Text {i}") for lang, n in
            (("en", 75), ("de", 1), ("fr", 8), ("é", 9), (None, 3), ("", 2)) for i in range(n)]
    rows += [(5, "en", "text 5", "text 5"), (None, "en", None, ""), (None, None, "", ""), (7, "fr", None, None)]
    random.Random(1).shuffle(rows)
    assert verified(spark, rows) == expected(rows)


def test_groups_of_several_blocks(spark):
    """With blocks of 64 leaves, 4,200 rows need three tiers; 4,097 leave a last run of one on every level."""
    rows = [(i, "en" if i < 4097 else "de", f"t{i}", f"t{i}" if i % 5 else "?") for i in range(4200)]
    assert verified(spark, rows, block_levels=2) == expected(rows)


def test_one_row_and_no_rows(spark):
    assert verified(spark, [(1, "en", "a", "a")]) == expected([(1, "en", "a", "a")])
    assert verified(spark, []) == []


def test_other_columns_are_kept_whatever_their_names(spark):
    table = spark.createDataFrame([(1, "en", "a" * 64, "b", 2.5)], "doc_id long, lang string, leaf string, `at` string, `size` double")
    row = merkle.prove(table).first()
    assert (row["at"], row["size"], row["root"]) == ("b", 2.5, row["subroot"])
