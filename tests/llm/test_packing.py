import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockroom.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [None, "", "a", "It's  we'll don't.'s", "İstanbul İ, Σας ΑΣ. x", "a.b.c 12,5km <|endoftext|> x<|endoftext|>, <|ENDOFTEXT|>!!a",
         "é ́a nä.", "\t\x0b a\x0cb c d \x1c\x85z", "日本語 テキスト, ok...|", "ﬁn ǅ ß ẞ.", "x" * 300 + " .", "The end. the, END.\nend ,"]


def test_ids_equal_the_tokenizers(documents):
    tokenizer = Tokenizer.from_file(PATH)
    pieces = packing.tokenize(documents(list(enumerate(TEXTS))), PATH, capacity=16).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
        assert [r["start"] for r in own] == list(range(0, len(ids), 16)) and all(r["length"] == 16 for r in own[:-1])


def check_packed(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_sequences_are_gapless_and_few(spark):
    lengths = np.minimum(np.random.default_rng(0).lognormal(5.5, 1, 3000).astype(int) + 1, 1024).tolist() + [1024] * 700 + [3] * 900
    table = spark.createDataFrame([(i, 0, n, "kept") for i, n in enumerate(lengths)], "doc_id long, piece int, length long, more string")
    rows = packing.pack(table, 1024).collect()
    assert sorted((r["doc_id"], r["length"], r["more"]) for r in rows) == [(i, n, "kept") for i, n in enumerate(lengths)]
    assert check_packed(rows, 1024) <= 1.002 * sum(lengths) / 1024 + 1


@pytest.mark.parametrize("lengths", [[], [1], [7, 7, 7], [10] * 5, [6] * 9 + [4], [1] * 57])
def test_small_histograms(spark, lengths):
    table = spark.createDataFrame([(1, 0, n) for n in lengths], "doc_id long, piece int, length long")
    rows = packing.pack(table, 10).collect()
    assert sorted(r["length"] for r in rows) == sorted(lengths)
    check_packed(rows, 10)


def test_long_texts_are_encoded_alone():
    import pyarrow as pa

    texts = ["a" * 900_000, None, "b" * 900_000, "c" * 6_000_000, "d", "", None]
    parts = list(packing.slices(pa.record_batch({"text": pa.array(texts)})))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert len(parts) == 2 and parts[0].num_rows == 3
