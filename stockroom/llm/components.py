"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stockroom.llm.workspace import Workspace


def connect(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``) that isn't the smallest of its component.

    Alternates large-star and small-star steps: each node hangs its larger, then its smaller neighbours on
    the smallest node it knows, until all hang on one root. Every step shuffles links, never neighbour
    lists, so a hub with very many links needs no large task.
    """
    edges = (links.filter(F.col("a") != F.col("b"))
             .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct())
    before, step = None, 0
    while True:
        edges = work.write(edges, f"{name}-{step}")
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first())
        if step > 0:
            work.remove(f"{name}-{step - 1}")
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before, step = state, step + 1
        smallest = (edges.select(F.col("low").alias("node"), F.col("low").alias("near"))
                    .union(edges.select("high", "low")).groupBy("node").agg(F.min("near").alias("near")))
        large = (edges.join(smallest, edges["low"] == smallest["node"])
                 .select(F.col("near").alias("low"), "high").distinct())
        root = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("near"))
        edges = (large.join(root, large["high"] == root["node"])
                 .select(F.explode(F.array(F.struct(F.col("near").alias("low"), F.col("high")),
                                           F.struct(F.col("near").alias("low"), F.col("low").alias("high")))).alias("e"))
                 .select("e.low", "e.high").filter(F.col("low") < F.col("high")).distinct())
