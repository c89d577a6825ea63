"""A Merkle manifest of a dataset: one root digest for all rows, and a short proof for each row.

Rows are leaves, ordered within groups (such as languages). Every ``FAN`` consecutive nodes become one, until a
group has a single node; the groups' nodes are joined likewise to the root. The tree is cut into aligned blocks
of up to ``LEVELS`` levels above its leaves. A block is one task's work and one row of the manifest: its digests in
van Emde Boas order, where a tree is split at half its height, the upper part stored first and then each lower
part, all by the same rule. Siblings then lie close together whatever the size of a memory page. Blocks' top nodes are the leaves of
the next tier of blocks.

Digests are SHA-256 in lower-case hexadecimal, of the children's digests as text, concatenated.

Defined results: null values have a mark of their own, so a null and an empty text differ. Null groups come
first, then groups in binary order. Rows with equal keys are ordered by their digests; equal rows are leaves of
their own. An empty table has no rows and no root.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from stockroom.llm.workspace import Workspace

FAN, LEVELS = 8, 4
DIGEST = 32
PATH = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def nodes_in(levels: int) -> int:
    return (FAN ** levels - 1) // (FAN - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places in van Emde Boas order of the nodes ``index`` at ``depth`` in a full tree of ``levels`` levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    lower, width = levels - upper, FAN ** (depth - upper)
    return nodes_in(upper) + index // width * nodes_in(lower) + address(depth - upper, index % width, lower)


def build_block(digests: list[str], levels: int) -> np.ndarray:
    """The digests of a block's tree of ``levels`` levels over the given leaves, in van Emde Boas order."""
    tree = np.zeros((nodes_in(levels), DIGEST), np.uint8)
    for depth in reversed(range(levels)):
        tree[address(depth, np.arange(len(digests)), levels)] = np.frombuffer(
            bytes.fromhex("".join(digests)), np.uint8).reshape(-1, DIGEST)
        digests = [sha256("".join(digests[i:i + FAN]).encode()).hexdigest() for i in range(0, len(digests), FAN)]
    return tree


def sibling_paths(tree: np.ndarray, count: int, levels: int) -> list[list[dict[str, str]]]:
    """For each of a block's ``count`` leaves the siblings to its left and right, from the leaves up."""
    out: list[list[dict[str, str]]] = [[] for _ in range(count)]
    width, below = 1, count  # leaves under a node, nodes at this depth
    for depth in range(levels - 1, 0, -1):
        for first in range(0, below, FAN):
            run = np.arange(first, min(first + FAN, below))
            text = tree[address(depth, run, levels)].tobytes().hex()
            for place in range(len(run)):
                at = 2 * DIGEST * place
                step = {"left": text[:at], "right": text[at + 2 * DIGEST:]}
                for leaf in range((first + place) * width, min((first + place + 1) * width, count)):
                    out[leaf].append(step)
        width, below = width * FAN, -(-below // FAN)
    return out


def levels_for(size: int, most: int) -> int:
    """Levels of a block's tree in a group of ``size`` nodes: the leaves and at most ``most`` above them."""
    levels = 1
    while size > 1 and levels <= most:
        size, levels = -(-size // FAN), levels + 1
    return levels


def _ranked(rows: DataFrame, order: list[str], work: Workspace, name: str) -> DataFrame:
    """``rows`` plus ``at``, their place within ``grp`` by ``order``, and the group's ``size``; stored.

    Rows are range-partitioned, so a group may span any number of tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    parts = work.write(rows.repartitionByRange(F.col("grp"), *keys).withColumn("part", F.spark_partition_id()), f"{name}-parts")
    counts = parts.groupBy("grp", "part").count()
    group = Window.partitionBy("grp")
    offsets = counts.select("grp", "part", F.sum("count").over(group).alias("size"), (
        F.sum("count").over(group.orderBy("part")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("grp", "part").orderBy(*keys)) - 1
    return work.write(parts.withColumn("within", within).join(offsets, ["grp", "part"]).withColumn(
        "at", F.col("before") + F.col("within")).drop("part", "within", "before"), name)


def _blocks(nodes: DataFrame, most: int, work: Workspace, name: str) -> DataFrame:
    """``grp, block, levels, tree, path, top`` for each aligned block of ``nodes`` (``grp, at, size, digest``).

    ``path`` leads from the block's top node to the group's, whose digest is ``top``.
    """
    width = FAN ** most

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        first = rows.iloc[0]
        levels = levels_for(int(first["size"]), most)
        tree = build_block(list(rows["digest"]), levels)
        return pd.DataFrame({"grp": [first["grp"]], "block": first["at"] // width, "size": -(-first["size"] // width),
                             "levels": levels, "tree": [tree.tobytes()], "digest": tree[0].tobytes().hex()})

    built = work.write(nodes.select("grp", "at", "size", "digest").groupBy("grp", F.floor(F.col("at") / width)).applyInPandas(
        build, "grp string, block long, size long, levels int, tree binary, digest string"), name)
    alone = built.filter("size = 1").select(
        "grp", "block", "levels", "tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))
    split = built.filter("size > 1")
    if split.isEmpty():
        return alone
    above = split.select("grp", F.col("block").alias("at"), "size", "digest")
    paths = _paths(above, _blocks(above, most, work, f"{name}-above"), most).select("grp", F.col("at").alias("block"), "path", "top")
    return alone.unionByName(split.join(paths, ["grp", "block"]).select(alone.columns))


def _paths(nodes: DataFrame, blocks: DataFrame, most: int) -> DataFrame:
    """``nodes`` plus ``path`` and ``top``: siblings up to their group's top node, and its digest."""
    def look_up(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows, stored = rows.sort_values("at"), block.iloc[0]
        tree = np.frombuffer(stored["tree"], np.uint8).reshape(-1, DIGEST)
        above = [{"left": s["left"], "right": s["right"]} for s in stored["path"]]
        return rows.drop(columns="block").assign(
            path=[own + above for own in sibling_paths(tree, len(rows), int(stored["levels"]))], top=stored["top"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes) + f", path {PATH}, top string"
    placed = nodes.withColumn("block", F.floor(F.col("at") / FAN ** most))
    return placed.groupBy("grp", "block").cogroup(blocks.groupBy("grp", "block")).applyInPandas(look_up, schema)


def prove(leaves: DataFrame, key: str = "doc_id", group: str = "lang", digest: str = "leaf",
          block_levels: int = LEVELS) -> DataFrame:
    """``leaves`` plus ``subroot`` (its group's digest), ``root`` and ``path`` (the row's siblings up to the root).

    ``leaves`` holds a row's key, its group and its digest; further columns are kept. ``fold(leaf, path)`` gives
    ``root`` for an unchanged row and something else for any other.
    """
    work = Workspace(leaves.sparkSession, "merkle")
    kept = F.struct(*[F.col(c) for c in leaves.columns]).alias("row")
    rows = leaves.select(kept, F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("grp"),
                         F.col(key).alias("key"), F.col(digest).alias("digest"))
    nodes = _ranked(rows, ["key", "digest"], work, "leaves")
    blocks = _blocks(nodes, block_levels, work, "blocks")
    # The groups' top nodes are the leaves of one last tree.
    tops = blocks.filter("block = 0").select(F.lit("").alias("grp"), F.col("grp").alias("name"), F.col("top").alias("digest"))
    tops = _ranked(tops, ["name"], work, "groups")
    joined = _paths(tops, _blocks(tops, block_levels, work, "group-blocks"), block_levels).select(
        F.col("name").alias("grp"), F.col("path").alias("rest"), F.col("top").alias("root"))
    blocks = blocks.join(joined, "grp").withColumns({
        "path": F.concat("path", "rest"), "top": F.concat("top", "root")}).drop("rest", "root")
    found = _paths(nodes.drop("key", "digest", "size"), blocks, block_levels)
    return found.select("row.*", F.substring("top", 1, 2 * DIGEST).alias("subroot"),
                        F.substring("top", 2 * DIGEST + 1, 2 * DIGEST).alias("root"), "path")


def verify(leaves: DataFrame, received: str = "received", **options) -> DataFrame:
    """Check rows as ``received`` (their digests now) against the manifest of ``leaves`` (see :func:`prove`).

    Adds ``proof_sha256`` (a digest of all siblings in order), ``folded_root`` (where the received digest leads)
    and ``verified`` (whether that is the root).
    """
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["left"], level["right"])), "")
    return (prove(leaves, **options)
            .withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": fold(F.col(received), F.col("path"))})
            .withColumn("verified", F.col("folded_root") == F.col("root")).drop("path"))
