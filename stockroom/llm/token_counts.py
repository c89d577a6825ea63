"""Count a unigram tokenizer's tokens without building them.

An Aho-Corasick automaton lists every vocabulary entry that ends at each character; dynamic programming
carries the best score and its number of pieces. Ties keep the longest last piece. Characters outside the
vocabulary score ``UNKNOWN_PENALTY`` below the worst entry and count as their UTF-8 bytes where the
vocabulary has all byte entries, otherwise a run of them counts once.

A space starts a new word, and pieces never reach across words, so each word is segmented once per worker.
The vocabulary can be learned from the corpus itself: from a passage of up to ``PASSAGE`` characters in each of
about ``PASSAGES`` documents. Counting reads all texts whole. Defined results: null and empty texts have 0 tokens.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

from stockroom.llm.workspace import bounded_sample

SPACE, UNKNOWN_PENALTY = "▁", 10.0
#: Most entries of a learned vocabulary, and the sample it is learned from on Spark's driver.
ENTRIES, PASSAGES, PASSAGE = 32_000, 5000, 2000
#: Words whose counts a worker remembers, and the longest such word.
MEMORY, LONGEST = 1_000_000, 40


def learn_vocabulary(documents: DataFrame, text: str = "text", key: str = "doc_id") -> bytes:
    """A sentencepiece unigram model of a corpus; the same corpus gives the same model."""
    rows = documents.filter(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(key).cast("string").alias("key"), F.lit(1).alias("all"))
    start = F.pmod(F.xxhash64("key", F.lit("start")), F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1) + 1
    sample = bounded_sample(rows, "all", F.col("key"), PASSAGES).select(F.col("text").substr(start.cast("int"), F.lit(PASSAGE))).collect()
    model = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(sorted(row[0] for row in sample) + ["a"]),  # training fails without any word
        model_writer=model, model_type="unigram", vocab_size=ENTRIES, hard_vocab_limit=False, byte_fallback=True,
        normalization_rule_name="identity", remove_extra_whitespaces=False, max_sentence_length=8 * PASSAGE,
        num_threads=4, minloglevel=2)
    return model.getvalue()


def read_vocabulary(model: bytes) -> list[tuple[str, float]]:
    """Pieces and log-probabilities of a sentencepiece unigram model; other kinds hold no probabilities."""
    parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
    if parsed.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.UNIGRAM:
        raise ValueError("not a unigram model: its scores are no log-probabilities")
    return [(piece.piece, piece.score) for piece in parsed.pieces]


class UnigramCounter:
    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece and score < 0:  # special entries score 0 and match no text
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        pieces = {piece for piece, _ in vocabulary}
        self.bytes = all(f"<0x{b:02X}>" in pieces for b in range(256))
        self.singles = {piece for piece in pieces if len(piece) == 1}
        self.known: dict[str, int] = {}

    def segment(self, word: str) -> int:
        """Number of pieces in the best segmentation of one word."""
        n = len(word)
        scores, counts, unknown = [0.0] + [None] * n, [0] * (n + 1), [False] * (n + 1)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for end, match in self.automaton.iter(word):
            ends[end + 1].append(match)
        for end in range(1, n + 1):
            best = None
            for length, score in sorted(ends[end], reverse=True):
                total = scores[end - length] + score
                if best is None or total > best:
                    best, counts[end], unknown[end] = total, counts[end - length] + 1, False
            if word[end - 1] not in self.singles:
                total = scores[end - 1] + self.unknown
                if best is None or total > best:
                    more = len(word[end - 1].encode("utf-8", "replace")) if self.bytes else int(not unknown[end - 1])
                    best, counts[end], unknown[end] = total, counts[end - 1] + more, True
            scores[end] = best
        return counts[n]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        total = 0
        for word in text.replace(" ", SPACE).split(SPACE):  # the text's first word has a space mark in front, too
            n = self.known.get(word)
            if n is None:
                n = self.segment(SPACE + word)
                if len(word) <= LONGEST:
                    if len(self.known) >= MEMORY:
                        self.known.clear()
                    self.known[word] = n
            total += n
        return total


@lru_cache(maxsize=1)
def _counter(model: bytes) -> UnigramCounter:
    return UnigramCounter(read_vocabulary(model))


def count_tokens(text: Column, model: bytes) -> Column:
    """Column of token counts for a column of texts; each worker loads the unigram model once."""
    read_vocabulary(model)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model)
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return count(text)
