"""Near-duplicate documents by a chosen-path similarity join on word shingles.

A document is its set of distinct five-word shingles. Equal sets form one class, which then counts as one
document. Independent trees branch the classes: a node's members go to the child named by their smallest
token under that level's hash. Nodes of at most ``LEAF`` members are compared exhaustively by sketches;
what still shares a large node after the last level has the same smallest token ``LEVELS`` times over and
is kept together without comparing. This yields families of texts that may be alike. Within each family
the full sets are compared exactly, in blocks of bounded size, so no pairs are written out and no family
has to fit in one task. What is already known to belong together isn't compared again, so that a family of
very many near copies costs work in proportion to its size.

A pair at the least similarity shares all levels of a tree with probability 0.85 ** 4, so twelve trees miss
it with probability below 0.0002, and far more rarely where nodes are small.

Defined results: null texts and texts without words have no shingles and are linked with nothing; a text of
fewer than five words is one shingle. Rows repeated with one doc_id get equal results. Rows without a doc_id
can't be named in a result and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from stockroom.llm.components import connect
from stockroom.llm.workspace import Workspace

WORDS, SIMILARITY = 5, 85
TREES, LEVELS, LEAF = 12, 4, 64
#: Sketches of a pair at the least similarity agree in fewer places than this once in ten thousand pairs.
AGREE = 31
#: Shingles and documents in a block of exact comparisons, and rows up to which a list of ids is broadcast.
BLOCK_SHINGLES, BLOCK_DOCUMENTS, BROADCAST_ROWS = 100_000, 200, 2_000_000
#: Times that the documents of a large family are dealt into random blocks.
ROUNDS = 3
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HASHES = np.random.default_rng(5).integers(1, 2 ** 63, TREES * LEVELS, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a whole text's five-word shingles, ASCII letters in lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = h[:len(h) - WORDS + 1].copy()
    for k in range(1, WORDS):
        out *= _MIX
        out ^= out >> np.uint64(29)
        out += h[k:len(h) - WORDS + 1 + k]
    out ^= out >> np.uint64(32)
    return np.unique(out * _MIX)


def sketch(items: np.ndarray) -> np.ndarray:
    """The smallest token under each of the trees' hashes, as 32-bit numbers."""
    low = np.full(len(_HASHES), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(items), 8192):
        z = items[None, start:start + 8192] * _HASHES[:, None]
        z ^= z >> np.uint64(31)
        np.minimum(low, (z * _MIX).min(1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
            "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "sketch": [sketch(s) for s in sets]})


def _alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare all members of each small node by sketch and set size; link each group of likely matches."""
    for batch in batches:
        found = []
        for ids, sizes, sketches in zip(batch["ids"], batch["sizes"], batch["sketches"]):
            s, n = np.stack(sketches), np.asarray(sizes)
            close = (s[:, None] == s[None]).sum(2) >= AGREE
            close &= 100 * np.minimum.outer(n, n) >= SIMILARITY * np.maximum.outer(n, n)
            found += _spanning(np.asarray(ids), close)
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _spanning(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """A link from each member to the first of its group, for every group that ``linked`` connects."""
    out, left = [], linked.sum(1) > 1
    while left.any():
        first = int(np.argmax(left))
        group, new = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        new[first] = True
        while new.any():
            group |= new
            new = linked[new].any(0) & ~group
        left &= ~group
        out += [(int(ids[first]), int(x)) for x in ids[group] if x != ids[first]]
    return out


def _confirm(batch: pd.DataFrame) -> pd.DataFrame:
    """Exact similarities of all documents of a block from their full sets."""
    sets = [np.frombuffer(b, np.uint64) for b in batch["items"]]
    n = np.array([len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[code]
    row = np.repeat(np.arange(len(sets)), n)
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column, shared = row[order], column[order], np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[part], column[part] - start] = 1
        shared += held @ held.T
    linked = 100 * shared >= SIMILARITY * (np.add.outer(n, n) - shared)
    return pd.DataFrame(_spanning(batch["doc_id"].to_numpy(), linked), columns=["a", "b"], dtype="int64")


def _families(classes: DataFrame, work: Workspace) -> DataFrame:
    """``node, root`` of the families that the trees find among ``classes``."""
    rows = classes.select("rep", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "sketch").select(
        "rep", F.slice("sketch", F.col("tree") * LEVELS + 1, LEVELS).alias("tokens"),
        F.xxhash64("tree", F.get("sketch", F.col("tree") * LEVELS)).alias("path"))
    small, deep = None, None
    for level in range(LEVELS):
        nodes = rows.groupBy("path").agg(F.count("*").alias("members"), F.min("rep").alias("hub")).filter("members > 1")
        rows = work.write(rows.join(nodes, "path"), f"level-{level}")
        ready = rows.filter(F.col("members") <= LEAF).select("path", "rep")
        small = ready if small is None else small.union(ready)
        deep = rows.filter(F.col("members") > LEAF)
        if level + 1 < LEVELS:
            rows = deep.select("rep", "tokens", F.xxhash64("path", F.get("tokens", F.lit(level + 1))).alias("path"))
    compared = (small.join(classes, "rep").groupBy("path")
                .agg(F.collect_list(F.struct("rep", "n_shingles", "sketch")).alias("m"))
                .select(F.col("m.rep").alias("ids"), F.col("m.n_shingles").alias("sizes"), F.col("m.sketch").alias("sketches"))
                .mapInPandas(_alike, "a long, b long"))
    return connect(compared.union(deep.select("hub", "rep")), work, "family")


def _blocks() -> Column:
    """Blocks of exact comparisons that a group of documents fills."""
    return F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS))


def _large_family_links(members: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """Links within families that fill several blocks, enough to connect all that belong together.

    Comparing the documents of random blocks a few times connects most near copies, with work in proportion
    to their number. After that only documents of different groups are compared: a group that fills blocks of
    its own meets the other blocks, never itself.
    """
    random = None
    for i in range(ROUNDS):
        found = (sets.groupBy("root", F.pmod(F.xxhash64("doc_id", F.lit(i)), "blocks").alias("block"))
                 .applyInPandas(_confirm, "a long, b long"))
        random = found if random is None else random.union(found)
    random = work.write(random, "random-links")
    groups = connect(random, work, "groups").select(F.col("node").alias("doc_id"), F.col("root").alias("found"))
    members = members.join(groups, "doc_id", "left").withColumn("group", F.coalesce("found", "doc_id"))
    own = members.groupBy("root", "group").agg(_blocks().alias("own")).filter("own > 1").select(
        "root", "group", F.col("group").alias("alone"))  # null for the rest, which share blocks
    members = work.write(members.join(own, ["root", "group"], "left").select("doc_id", "root", "alone", "n_shingles"), "grouped")
    ranges = members.groupBy("root", "alone").agg(_blocks().alias("own"))
    family = Window.partitionBy("root")
    ranges = ranges.select(
        F.col("root").alias("family"), F.col("alone").alias("range"), "own",
        F.sum("own").over(family.orderBy("alone")).alias("end"), F.sum("own").over(family).alias("total"))

    def numbers(low: Column, high: Column) -> Column:
        return F.when(low < high, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))

    zero, start = F.lit(0).cast("long"), F.col("end") - F.col("own")
    others = F.when(F.col("alone").isNull(), numbers(zero, F.col("total"))).otherwise(
        F.concat(numbers(zero, start), numbers(F.col("end"), F.col("total"))))
    placed = members.join(ranges, (F.col("root") == F.col("family")) & F.col("alone").eqNullSafe(F.col("range"))).select(
        "doc_id", (start + F.pmod(F.xxhash64("doc_id"), "own")).alias("block"), F.explode(others).alias("other"))
    between = (sets.join(placed, "doc_id").select("doc_id", "root", "items", "block", "other")
               .groupBy("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
               .applyInPandas(_confirm, "a long, b long"))
    return random.union(between)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each document; links need 85 % of shared shingles.

    ``component_id`` is the smallest doc_id that links lead to; that document is the one kept.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).filter(
        "doc_id is not null")
    described = work.write(texts.mapInPandas(
        _describe, "doc_id long, n_shingles long, set_key binary, sketch array<int>"), "described")
    classes = work.write(described.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")

    families = _families(classes.drop("set_key"), work)
    members = families.union(families.select(F.col("root").alias("node"), "root").distinct()).join(
        classes.select(F.col("rep").alias("node"), "n_shingles"), "node")
    members = work.write(members.join(members.groupBy("root").agg(_blocks().alias("blocks")), "root").select(
        F.col("node").alias("doc_id"), "root", "blocks", "n_shingles"), "members")

    def with_items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["items"] = [shingles(t).tobytes() for t in batch.pop("text")]
            yield batch

    def sets(chosen: DataFrame) -> DataFrame:
        chosen = chosen.drop("n_shingles")
        chosen = F.broadcast(chosen) if rows <= BROADCAST_ROWS else chosen
        return texts.join(chosen, "doc_id").select("doc_id", "root", "blocks", "text").mapInPandas(
            with_items, "doc_id long, root long, blocks long, items binary")

    rows, most = members.agg(F.count("*"), F.coalesce(F.max("blocks"), F.lit(0))).first()
    links = sets(members.filter("blocks = 1")).groupBy("root").applyInPandas(_confirm, "a long, b long")
    if most > 1:
        large = members.filter("blocks > 1")
        links = links.union(_large_family_links(large, work.write(sets(large), "large-families"), work))
    roots = connect(links, work, "links")
    return (described.join(classes.select("set_key", "rep"), "set_key", "left")
            .join(roots.select(F.col("node").alias("rep"), "root"), "rep", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "rep", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
