import numpy as np
from pyspark.sql import functions as F

from stockroom.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def exact(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for q in queries:
        score = (x * x[ids == q][0]).sum(1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), score[j]) for j in order]
    return out


def search(spark, rows, every, k=5):
    table = spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 0) for i, v in rows], SCHEMA)
    found = {}
    for r in sorted(neighbours.search(table, F.col("vec_id") % every == 0, k).collect()):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return found


def test_recall_on_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 500)
    monkeypatch.setattr(neighbours, "LEAF_SAMPLE", 100)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16)) * 2
    rows = [(i, centres[i % 12] + rng.normal(size=16)) for i in range(4000)]
    sample = np.array([v for _, v in rows])
    tree = neighbours.KMeansTree(sample)
    leaves = len(list(tree.leaves(sample[0])))
    assert leaves > 20 and tree.visits_for(sample, 5, neighbours.RECALL, neighbours.TRIALS) < leaves
    found, true = search(spark, rows, 100), exact(rows, range(0, 4000, 100), 5)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
    assert hits >= 0.9 * 5 * len(true)


def test_ties_copies_and_unusable_vectors(spark):
    good = [(i, [1, 2, 3]) for i in range(1, 30)] + [(i, [i % 7, 1, -1]) for i in range(30, 60)]
    bad = [(100, None), (110, [0, 0, 0]), (120, [1, None, 2]), (130, [float("nan"), 1, 1]), (140, [float("inf"), 0, 0]), (150, [1, 1])]
    found, true = search(spark, good + bad, 10), exact(good, (10, 20, 30, 40, 50), 5)
    assert found == true


def test_few_or_no_rows(spark):
    assert search(spark, [(0, [1, 0]), (1, [0, 1])], 10) == {0: [(1, 0.0)]}
    assert search(spark, [(0, [1, 0])], 10) == {} and search(spark, [], 10) == {}


def test_repeated_rows_take_no_places(spark):
    rows = [(1, [1.0, 0.0])] * 5 + [(i, [0.5, i]) for i in range(2, 9)] + [(0, [1.0, 0.1])] * 2
    found, true = search(spark, rows, 10), exact(sorted({i: v for i, v in rows}.items()), [0], 5)
    assert [i for i, _ in found[0]] == [i for i, _ in true[0]] and len(found[0]) == 5
