"""Tokenise documents and pack them into training sequences by length patterns.

Packing looks at lengths only. From the histogram of piece lengths it enumerates patterns of up to four
lengths that fill a sequence, finds how often to repeat each pattern by non-negative least squares, rounds
down, and packs what is left by best fit. Histogram and patterns are bounded by the sequence length, so they
fit on Spark's driver at any corpus size; pieces are matched to pattern places in parallel, by their rank
among the pieces of the same length.

Defined results: a null text is an empty text, which still has its closing token. Equal rows are packed
once each. Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from stockroom.llm.workspace import Workspace

CAPACITY, END = 2048, 0
BUCKETS = 64
#: Characters of words whose ids a worker remembers, counting each word as 16 longer.
MEMORY = 6_000_000
#: Bytes of text that a worker encodes at a time; a longer document is encoded alone.
BYTES = 2_500_000
#: Marks that the tokenizer always splits from the letters before them.
MARKS = ".,;:!?|*#$%&"
_LOADED: dict[str, "WordIds"] = {}


class WordIds:
    """Ids of words, as little-endian unsigned 32-bit numbers; the tokenizer sees each new word once.

    Tokens never reach across a space or line feed, nor from letters to ``MARKS``. New words of letters only
    are encoded together and told apart by the tokens that end a word.
    """

    def __init__(self, tokenizer_path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.plain = Tokenizer.from_file(tokenizer_path)  # for lower-case letters, which need no other splitting
        self.plain.normalizer = NFC()
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``END`` after each, and where each text's ids end."""
        texts = pc.replace_substring(texts.fill_null(""), "\n", " ")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens only match in lower case
            texts = pc.ascii_lower(texts)
        texts = pc.replace_substring_regex(texts, r"([a-z])([.,]) ", r"\1 \2 ")  # fewer distinct words
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.held > MEMORY:  # words in use stay known
            self.known = {word: self.known[word] for word in distinct if word in self.known}
            self.held = sum(map(len, self.known)) + 16 * len(self.known)
        self.learn({word for word in distinct if word not in self.known})
        ids = [*map(self.known.__getitem__, distinct), np.array([END], "<u4").tobytes()]
        flat, lengths = np.frombuffer(b"".join(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        last = split.offsets.to_numpy()[1:]
        words = np.insert(coded.indices.to_numpy(), last, len(distinct))
        n = lengths[words]
        stops = np.cumsum(n)
        places = np.repeat((np.cumsum(lengths) - lengths)[words] - stops + n, n)
        places += np.arange(len(places))
        return flat[places], stops[last + np.arange(len(last))]

    def learn(self, new: set[str]) -> None:
        known, letters, marked, other = self.known, set(), [], []
        for word in new:
            stem = word.rstrip(MARKS)
            low = stem.lower()
            if not low.isalpha() or "Σ" in stem:  # whose lower case depends on its place in Python alone
                other.append(word)
                continue
            if low not in known:
                letters.add(low)
            if low != word:
                marked.append((word, low, word[len(stem):]))
        ordered = list(letters)
        ids = np.array(self.plain.encode_batch_fast([" ".join(ordered)], add_special_tokens=False)[0].ids, "<u4")
        stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        data = ids.tobytes()
        known.update(zip(ordered, [data[i:j] for i, j in zip([0, *stops], stops)], strict=True))
        other += {marks for _, _, marks in marked}.difference(known)
        encoded = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(other, encoded))
        known.update([(word, known[low] + known[marks]) for word, low, marks in marked])
        self.held += sum(map(len, new)) + 16 * len(new)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have about ``BYTES`` bytes together."""
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        yield batch.slice(start, end - start)


def tokenize(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
             capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids and a closing token, cut at ``capacity``.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _LOADED:
            _LOADED[tokenizer_path] = WordIds(tokenizer_path)
        for batch in batches:
            for part in slices(batch) if len(batch) else ():
                ids, ends = _LOADED[tokenizer_path].encode(part.column("text"))
                total = np.diff(ends, prepend=0)
                pieces = -(-total // capacity)
                document = np.repeat(np.arange(len(part)), pieces)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(total[document] - piece * capacity, capacity)
                bounds = pa.py_buffer((4 * np.append(0, np.cumsum(length))).astype("<i4"))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(document)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(piece * capacity), "length": pa.array(length),
                    "ids": pa.Array.from_buffers(pa.binary(), len(length), [None, bounds, pa.py_buffer(ids)])})

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def fill_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of up to four lengths (0: none), longest first, that fill a sequence as well as the lengths allow."""
    lengths = np.flatnonzero(counts)
    below = np.zeros(capacity + 1, np.int64)  # the largest length in use up to a given one
    below[lengths] = lengths
    below = np.maximum.accumulate(below)
    grid = np.unique(np.quantile(np.repeat(lengths, np.minimum(counts[lengths], 50)), np.linspace(0, 1, 12)).astype(int))
    grid = np.unique(below[grid])
    none = np.zeros(1, np.int64)
    found = []
    for second, third in ((none, none), (grid, none), (grid, grid)):
        a, b, c = (x.ravel() for x in np.meshgrid(lengths, second, third, indexing="ij"))
        rest = capacity - a - b - c
        fits = rest >= 0
        found.append(np.stack([a, b, c, below[np.maximum(rest, 0)]], 1)[fits])
    out = np.vstack(found)
    return np.unique(np.sort(out[out.sum(1) >= 0.995 * capacity], axis=1), axis=0)[:, ::-1]


def least_squares(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeats >= 0 of the patterns that come closest to the histogram (accelerated projected gradient)."""
    target = counts.astype(float)
    target[0] = 0
    use = (patterns > 0).astype(float)

    def placed(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (use * x[:, None]).ravel(), len(counts))

    v = np.ones(len(patterns))  # the largest eigenvalue gives the step
    for _ in range(20):
        v = (placed(v)[patterns] * use).sum(1)
        top = np.linalg.norm(v)
        v /= top
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(y - ((placed(y) - target)[patterns] * use).sum(1) / (1.05 * top), 0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        x, y, t = new, new + (t - 1) / t_new * (new - x), t_new
    return x


def plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences), which together use every piece of the histogram."""
    left, out = counts.astype(np.int64).copy(), []
    left[0] = 0
    for _ in range(3):  # what rounding leaves over is solved again
        if not left.any():
            break
        patterns = fill_patterns(left, capacity)
        if not len(patterns):
            break
        repeats = least_squares(patterns, left)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 1:
                break
            lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            n = min(int(repeats[i]), int((left[lengths] // times).min()))
            if n > 0:
                left[lengths] -= n * times
                out.append((tuple(int(x) for x in patterns[i] if x), n))
    return out + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on a histogram: equal sequences are handled together."""
    open_at: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    free = np.zeros(capacity + 1, bool)

    def put(content: tuple[int, ...], n: int) -> None:
        gap = capacity - sum(content)
        open_at[gap][content] = open_at[gap].get(content, 0) + n
        free[gap] = True

    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            gaps = np.flatnonzero(free[length:])
            if not len(gaps):
                each = capacity // length
                if n >= each:
                    put((length,) * each, n // each)
                if n % each:
                    put((length,) * (n % each), 1)
                break
            gap = int(gaps[0]) + length
            content, held = open_at[gap].popitem()
            free[gap] = bool(open_at[gap])
            fit = gap // length
            if n >= fit:
                used = min(held, n // fit)
                put(content + (length,) * fit, used)
                n -= used * fit
            else:
                used = 1
                put(content + (length,) * n, 1)
                n = 0
            if held > used:
                put(content, held - used)
    return [(content, n) for held in open_at.values() for content, n in held.items()]


def places(planned: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For runs of equal places, sorted: (length and first rank as one key, first sequence, offset)."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for content, n in planned:
        offset = 0
        for length in content:
            rows.append(((length << 44) + taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (written once, with their other columns) plus ``sequence_id`` and ``offset``."""
    work = Workspace(pieces.sparkSession, "packing")
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS)).alias("bucket")
    pieces = work.write(pieces.select("*", bucket), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    key, sequence, offset = places(plan(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy() << 44) + rank.to_numpy()
        at = np.searchsorted(key, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + wanted - key[at], "offset": offset[at]})

    # Ranks among equal lengths: within a bucket, plus all rows of the buckets before it.
    before = pieces.groupBy("length", "bucket").count().select("length", "bucket", (F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    return (pieces.withColumn("within", within).join(before, ["length", "bucket"])
            .withColumn("place", place("length", F.col("within") + F.col("before")))
            .select(*[c for c in pieces.columns if c != "bucket"], "place.sequence_id", "place.offset"))
