import random
import zlib
from collections import Counter

from stockroom.llm import sharding


def test_curve_visits_every_cell_by_single_steps():
    for dimensions, bits in ((2, 3), (3, 2)):
        ranks = sharding.hilbert_ranks(dimensions, bits)
        cells = sorted(range(len(ranks)), key=ranks.__getitem__)
        assert sorted(ranks) == list(range(len(ranks)))
        split = [[c >> (bits * i) & ((1 << bits) - 1) for i in range(dimensions)] for c in cells]
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(split, split[1:]))


def check(rows, found, shards):
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    for shard in {r["shard"] for r in found}:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 0 <= shard < shards


def test_near_equal_bytes_with_copies_together(documents, prose):
    rng = random.Random(0)
    rows = [(i, prose(i, rng.randint(5, 40))) for i in range(1500)]
    rows += [(2000 + i, prose(i % 300, 6)) for i in range(600)] + [(3000 + i, prose(-1, 20)) for i in range(1000)]
    source = {i: f"site{rng.randint(0, 30)}" for i, _ in rows}
    found = sharding.assign_shards(documents(rows, source=source), 4).collect()
    check(rows, found, 4)
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    texts = dict(rows)
    homes = Counter(t for t, _ in {(texts[r["doc_id"]], r["shard"]) for r in found if r["doc_id"] < 3000})
    assert sum(n > 1 for n in homes.values()) <= 1


def test_shards_span_few_sources(documents, prose):
    rows = [(i, prose(i, 20)) for i in range(1600)]
    found = sharding.assign_shards(documents(rows, source={i: f"{i % 16:02d}" for i, _ in rows}), 16).collect()
    per_shard = [len({r["doc_id"] % 16 for r in found if r["shard"] == s}) for s in range(16)]
    assert sum(per_shard) / 16 < 10


def test_sources_with_a_common_beginning(documents, prose):
    rows = [(i, prose(i, 20)) for i in range(1600)]
    found = sharding.assign_shards(documents(rows, source={i: f"https://site{i % 16:02d}" for i, _ in rows}), 16).collect()
    per_shard = [len({r["doc_id"] % 16 for r in found if r["shard"] == s}) for s in range(16)]
    assert sum(per_shard) / 16 < 10


def test_odd_rows(documents, spark):
    rows = [(1, None), (1, None), (2, ""), (3, "é"), (4, "x" * 300_000)]
    check(rows, sharding.assign_shards(documents(rows, lang={1: None}, source={2: None})).collect(), 16)
    assert sharding.assign_shards(documents([])).count() == 0


def test_files_follow_the_assignment(spark, documents, prose, scratch_dir):
    table = documents([(i, prose(i, 5)) for i in range(50)])
    sharding.write_shards(table, sharding.assign_shards(table, 4), scratch_dir)
    back = spark.read.parquet(scratch_dir)
    assert back.count() == 50 and back.select("shard").distinct().count() == 4
