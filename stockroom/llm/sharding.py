"""Cut a corpus into shards of near-equal size along a Hilbert curve over its metadata.

Each metadata column is quantised at its own quantiles, the cells of the resulting grid are visited in the
order of a Hilbert curve, and the ordered rows are cut into runs of equal bytes. A shard then spans a small
range in every column, so a reader that filters on any of them skips most files.

Copies of a text lie next to each other under the smallest metadata among them and share a shard, unless
they hold over ``LARGEST_GROUP`` of a shard's bytes: such a group is spread evenly over its stretch of the
order. Defined results: a null text has 0 bytes, null metadata sorts first, repeated rows get slots of
their own. Only sums per cell and bucket are ordered as a whole; their number is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stockroom.llm.workspace import Workspace

BITS, BUCKETS = 4, 64
LARGEST_GROUP = 0.01


def hilbert_ranks(dimensions: int, bits: int = BITS) -> list[int]:
    """For each grid cell (coordinates joined as bits, first dimension highest) its place on the curve."""
    ranks = []
    for cell in range(1 << (dimensions * bits)):
        x = [cell >> (bits * (dimensions - 1 - i)) & ((1 << bits) - 1) for i in range(dimensions)]
        for level in reversed(range(1, bits)):  # undo the curve's rotations, from the coarsest square down
            low = (1 << level) - 1
            for i in range(dimensions):
                if x[i] >> level & 1:
                    x[0] ^= low
                else:
                    swap = (x[0] ^ x[i]) & low
                    x[0] ^= swap
                    x[i] ^= swap
        for i in range(1, dimensions):  # Gray code to binary
            x[i] ^= x[i - 1]
        turn = 0
        for level in reversed(range(1, bits)):
            if x[-1] >> level & 1:
                turn ^= (1 << level) - 1
        x = [v ^ turn for v in x]
        ranks.append(sum((x[i] >> level & 1) << (level * dimensions + dimensions - 1 - i)
                         for level in range(bits) for i in range(dimensions)))
    return ranks


def order_key(value: Column, kind: str) -> Column:
    """A key without nulls that sorts like the value, nulls first: a text for whole texts, else a number."""
    if kind in ("string", "binary"):
        return F.coalesce(F.concat(F.lit("="), F.hex(value) if kind == "binary" else value), F.lit(""))
    return F.coalesce(value.cast("double"), F.lit(-1.0))


def _before(table: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """``table`` plus the sum of ``value`` over the rows before each, within equal ``keys``."""
    window = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order) if keys else Window.partitionBy(F.lit(0)).orderBy(*order)
    return table.withColumn(name, F.sum(value).over(window) - F.col(value))


def _text_cuts(work: Workspace, rows: DataFrame, key: str) -> list[str]:
    """The quantiles of a text column, from the number of rows up to each distinct value."""
    values = work.write(rows.groupBy(key).count().repartitionByRange(BUCKETS, key).withColumn("part", F.spark_partition_id()), f"values_{key}")
    parts = _before(values.groupBy("part").agg(F.sum("count").alias("rows")), [], ["part"], "rows", "start")
    total = values.agg(F.sum("count")).first()[0] or 1
    level = lambda n: F.floor(n * (1 << BITS) / total)
    before = F.col("start") + F.col("within")
    placed = _before(values, ["part"], [key], "count", "within").join(F.broadcast(parts), "part")
    return [row[0] for row in placed.filter(level(before + F.col("count")) > level(before)).select(key).collect()]


def assign_shards(documents: DataFrame, shards: int = 16, metadata: tuple[str, ...] = ("source", "lang"),
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row; ``size`` is the text's UTF-8 bytes plus 1.

    The curve runs over ``metadata`` and the size. ``slot`` numbers the rows of a shard from 0.
    """
    work = Workspace(documents.sparkSession, "sharding")
    kinds = dict(documents.dtypes)
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    dims = [f"dim_{i}" for i in range(len(metadata) + 1)]
    rows = work.write(documents.select(
        F.col(id_column).alias("doc_id"), size.alias("size"),
        F.crc32(F.coalesce(F.col(text_column), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text_column).alias("text_key"),
        *[order_key(F.col(c), kinds[c]).alias(d) for c, d in zip(metadata, dims)], size.cast("double").alias(dims[-1])), "rows")

    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    texts = [d for d, kind in rows.dtypes if d in dims and kind == "string"]
    facts = rows.agg(F.sum("size").alias("total"), *[
        F.percentile_approx(d, shares, 10_000).alias(d) for d in dims if d not in texts]).first().asDict()
    facts |= {d: _text_cuts(work, rows, d) for d in texts}
    total = facts["total"] or 1
    cell = F.lit(0)
    for d in dims:
        level = F.lit(0)
        for cut in sorted(set(facts[d] or [])):
            level = level + (F.col(d) > cut).cast("int")
        cell = cell * (1 << BITS) + level
    curve = F.split(F.lit(",".join(map(str, hilbert_ranks(len(dims))))), ",").cast("array<int>")

    group = ["text_key", "text_crc32", "size"]
    groups = (rows.groupBy(*group).agg(F.sum("size").alias("bytes"), F.min(F.struct(*dims)).alias("least"))
              .select(*group, "bytes", "least.*").withColumn("cell", F.get(curve, cell))
              .withColumn("bucket", F.pmod("text_key", F.lit(BUCKETS))).drop(*dims))
    buckets = groups.groupBy("cell", "bucket").agg(F.sum("bytes").alias("bucket_bytes"))
    cells = _before(buckets.groupBy("cell").agg(F.sum("bucket_bytes").alias("cell_bytes")), [], ["cell"], "cell_bytes", "cell_start")
    starts = _before(buckets, ["cell"], ["bucket"], "bucket_bytes", "bucket_start").join(cells, "cell").select(
        "cell", "bucket", (F.col("cell_start") + F.col("bucket_start")).alias("start"))
    placed = _before(groups, ["cell", "bucket"], group, "bytes", "within").join(starts, ["cell", "bucket"]).select(
        *group, "cell", "bucket", "bytes", (F.col("start") + F.col("within")).alias("start"))

    spread = F.pmod(F.xxhash64("doc_id", F.lit("spread")), F.lit(1 << 20)) / float(1 << 20)
    at = F.col("start") + F.col("bytes") * F.when(F.col("bytes") > LARGEST_GROUP * total / shards, spread).otherwise(0.5)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    rows = work.write(rows.drop(*dims).join(placed, group).select(
        "doc_id", *group, "cell", "bucket", part.alias("part"),
        F.least(F.floor(at * shards / total), F.lit(shards - 1)).cast("int").alias("shard")), "placed")
    runs = ["shard", "cell", "bucket", "part"]
    before = _before(rows.groupBy(*runs).count(), ["shard"], runs[1:], "count", "before").drop("count")
    slot = F.row_number().over(Window.partitionBy(*runs).orderBy(*group, "doc_id")) - 1
    return rows.withColumn("slot", slot).join(before, runs).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("before")).cast("long").alias("slot"))


def write_shards(documents: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write ``documents`` (with unique ``doc_id``) as one folder per shard, rows in slot order."""
    (documents.join(assigned.select("doc_id", "shard", "slot"), "doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
