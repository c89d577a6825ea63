"""Nearest neighbours by inner product through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then sent to its leaf. A query walks the tree
best-bin-first: a priority queue holds the open branches by the query's inner product with their centres,
and leaves come out in that order. How many leaves a query visits is calibrated on the sample: the number
is widened until the wanted share of true neighbours lies in the visited leaves.

Defined results: vectors that are null, zero, hold null or non-finite components, or differ in length from
most, take no part as query or candidate. Ties go to the smaller id; a query's own id is never found. Exactly repeated
rows count once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from stockroom.llm.workspace import Workspace

SAMPLE, BRANCHES, LEAF_SAMPLE = 20_000, 8, 4000
RECALL, TRIALS = 0.97, 300
#: Vectors and queries that one task compares at a time.
BLOCK = 8192


class KMeansTree:
    """``children[i]`` are the nodes below node i; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 0) -> None:
        self.centres: list[np.ndarray] = [sample.mean(0)]
        self.children: list[list[int]] = [[]]
        rng, todo = np.random.default_rng(seed), [(0, np.arange(len(sample)))]
        while todo:
            node, rows = todo.pop()
            if len(rows) <= LEAF_SAMPLE:
                continue
            x = sample[rows]
            centres = x[rng.choice(len(x), BRANCHES, replace=False)]
            for _ in range(8):
                owner = _nearest(x, centres)
                centres = np.array([x[owner == k].mean(0) if (owner == k).any() else centres[k] for k in range(BRANCHES)])
            owner = _nearest(x, centres)
            parts = [rows[owner == k] for k in range(BRANCHES)]
            if max(map(len, parts)) == len(rows):  # equal vectors can't be split
                continue
            for k, part in enumerate(parts):
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), part))
                self.centres.append(centres[k])
                self.children.append([])

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child's, down the tree."""
        out, todo = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            below = self.children[node]
            if not below or not len(rows):
                out[rows] = node
                continue
            owner = _nearest(x[rows], np.array([self.centres[c] for c in below]))
            todo += [(c, rows[owner == k]) for k, c in enumerate(below)]
        return out

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-float(query @ self.centres[child]), child))

    def visits_for(self, sample: np.ndarray, k: int, recall: float, trials: int) -> int:
        """Leaves to visit so that ``recall`` of the true neighbours within the sample are found."""
        home, needed = self.leaf(sample), []
        for i in range(0, len(sample), max(1, len(sample) // trials)):
            scores = sample @ sample[i]
            scores[i] = -np.inf
            order = {leaf: at for at, leaf in enumerate(self.leaves(sample[i]), 1)}
            needed += [order[home[j]] for j in np.argsort(-scores, kind="stable")[:min(k, len(sample) - 1)]]
        return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(1) - 2 * (x @ centres.T), axis=1)


def _once(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows without exact repeats, which always lie in the same block."""
    return rows[~pd.DataFrame({"id": rows["id"], "v": [v.tobytes() for v in rows["v"]]}).duplicated().to_numpy()]


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """Each query's k best of a block. Scores are summed alike for every pair, so equal vectors tie exactly."""
    rough, out = queries @ vectors.T, []
    for i, own in enumerate(query_ids):
        row = np.where(ids == own, -np.inf, rough[i])
        if k < len(row):
            last = np.partition(row, -k)[-k]
            near = np.flatnonzero(row >= last - 1e-9 * (1 + abs(last)))
        else:
            near = np.arange(len(row))
        near = near[row[near] > -np.inf]
        exact = (vectors[near] * queries[i]).sum(1)
        for j in np.lexsort((ids[near], -exact))[:k]:
            out.append((own, ids[near[j]], exact[j]))
    return out


def usable(vector: Column) -> Column:
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
           vector_column: str = "embedding", recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows to each row that ``is_query`` selects."""
    work = Workspace(vectors.sparkSession, "neighbours")
    rows = vectors.filter(usable(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    widths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    total, width = (widths[0]["count"], widths[0]["n"]) if widths else (0, 0)
    rows = rows.filter(F.size("v") == width)
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample = sorted(rows.filter(share < SAMPLE / max(total, 1)).select("id", "v").collect())
    sample = np.array([row["v"] for row in sample]) if sample else np.zeros((1, width))
    tree = KMeansTree(sample)
    visits = tree.visits_for(sample, k, recall, TRIALS)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf(np.stack(batch["v"])))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = [[leaf for leaf, _ in zip(tree.leaves(q), range(visits))] for q in batch["v"]]
            yield batch.assign(leaf=chosen).explode("leaf").astype({"leaf": "int64"})

    indexed = work.write(rows.mapInPandas(send, "id long, v array<double>, asks boolean, leaf long"), "indexed")
    asked = work.write(indexed.filter("asks").select("id", "v").mapInPandas(route, "id long, v array<double>, leaf long"), "asked")

    def blocks(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias(name))

    # A leaf's vectors and queries are cut into blocks; every query block meets every vector block.
    sizes = F.broadcast(blocks(indexed, "v_blocks").join(blocks(asked, "q_blocks"), "leaf"))  # a row per leaf of the tree
    left = asked.join(sizes, "leaf").select("id", "v", "leaf", F.pmod(F.xxhash64("id"), "q_blocks").alias("q"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("v_blocks") - 1)).alias("b"))
    right = indexed.join(sizes, "leaf").select("id", "v", "leaf", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("q_blocks") - 1)).alias("q"), F.pmod(F.xxhash64("id"), "v_blocks").alias("b"))

    def compare(queries: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(near):
            queries, near = _once(queries), _once(near)
            ids, x = near["id"].to_numpy(), np.stack(near["v"])
            for at in range(0, len(queries), 256):
                part = queries.iloc[at:at + 256]
                found += _best(part["id"].to_numpy(), np.stack(part["v"]), ids, x, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    key = ["leaf", "q", "b"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
