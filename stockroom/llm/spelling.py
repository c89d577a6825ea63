"""Group spelling variants: link each word to a much more frequent word that differs by one character.

Words are compared through FM-indexes over the delimited vocabulary. If two words differ by one inserted, deleted
or replaced character, one half of a word stands unchanged in the other. So each word is searched twice: its first
half exactly and then onwards to the right with one error, and its second half exactly and then onwards to the
left. One index reads words forwards, the other backwards; a match is an interval of suffix ranks that every further
character narrows.

The vocabulary is cut into blocks by the first and last characters, which words that share a half have in common,
so a word meets only blocks that can hold a match. Characters that very many words begin or end with are spread
over several blocks, and each word with these characters is searched in all of them.

Defined results: null texts hold no words. Documents, rows and texts may repeat: every occurrence counts. A word
without a much more frequent neighbour is its own root. No words give no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from stockroom.llm.workspace import Workspace

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a block's index, and words searched at a time.
BLOCK, BATCH = 50_000, 10_000
END, BORDER = 0, 1


class WordIndex:
    """FM-index over distinct words; a match grows from a word's last character to its first."""

    def __init__(self, words: list[str]) -> None:
        text = np.frombuffer("".join(["\1", "\1".join(words), "\1\0"]).encode("utf-32-le"), "<u4")
        self.codes, text = np.unique(text, return_inverse=True)
        self.size, ranks, width = len(text), text.astype(np.int64), 1
        while True:  # sort suffixes by their first 1, 2, 4, ... characters
            after = np.zeros(self.size, np.int64)
            after[:-width] = ranks[width:] + 1
            keys = ranks * (self.size + 1) + after
            order = np.argsort(keys, kind="stable")
            ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) > 0)
            width *= 2
            if ranks[order[-1]] == self.size - 1 or width >= self.size:
                break
        self.before = text[order - 1].astype(np.int64)  # the character to the left of each suffix
        by_character = np.argsort(self.before, kind="stable")
        self.steps = self.before[by_character] * self.size + by_character
        self.word_at = np.searchsorted(np.flatnonzero(text == BORDER), order)

    def extend(self, characters: np.ndarray | int, ranks: np.ndarray) -> np.ndarray:
        """Where an interval's bound moves when a character is put in front."""
        return np.searchsorted(self.steps, characters * self.size + ranks)

    def characters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval the distinct letters that stand in front of its suffixes: (interval, letter) pairs."""
        count, size = len(self.codes), high - low
        wide = np.flatnonzero(size > count)
        narrow = np.flatnonzero(size <= count)
        every = np.repeat(wide, count) * count + np.tile(np.arange(count), len(wide))
        each = np.repeat(narrow, size[narrow])
        within = np.arange(len(each)) - np.repeat(np.cumsum(size[narrow]) - size[narrow], size[narrow])
        pairs = np.concatenate([every, np.unique(each * count + self.before[low[each] + within])])
        pairs = pairs[pairs % count > BORDER]
        return pairs // count, pairs % count

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the index) of words one error apart, of which ``words`` keep their
        last ``exact`` characters."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        known = np.searchsorted(self.codes, letters)
        letters = np.where(self.codes[np.minimum(known, len(self.codes) - 1)] == letters, known, -1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        word, left, wrong = np.arange(len(words)), lengths, np.zeros(len(words), bool)
        low, high = (np.full(len(words), self.extend(BORDER, np.int64(i))) for i in (0, self.size))
        found = []
        while len(word):
            done = wrong & (left == 0)
            at = self.extend(BORDER, low[done])
            hit = at < self.extend(BORDER, high[done])
            found.append(np.stack([word[done][hit], self.word_at[at[hit]]]))
            more = np.flatnonzero(left > 0)
            letter = letters[starts[word[more]] + left[more] - 1]
            states = [(word[more], left[more] - 1, self.extend(letter, low[more]), self.extend(letter, high[more]), wrong[more])]
            free = np.flatnonzero(~wrong & (left <= lengths[word] - exact[word]))
            skipped = free[left[free] > 0]
            states.append((word[skipped], left[skipped] - 1, low[skipped], high[skipped], np.ones(len(skipped), bool)))
            which, other = self.characters_before(low[free], high[free])
            which = free[which]
            bounds = self.extend(other, low[which]), self.extend(other, high[which])
            states.append((word[which], left[which], *bounds, np.ones(len(which), bool)))
            changed = left[which] > 0
            changed[changed] = letters[starts[word[which[changed]]] + left[which[changed]] - 1] != other[changed]
            states.append((word[which[changed]], left[which[changed]] - 1, bounds[0][changed], bounds[1][changed], np.ones(changed.sum(), bool)))
            word, left, low, high, wrong = (np.concatenate(part) for part in zip(*states))
            alive = low < high
            word, left, low, high, wrong = (part[alive] for part in (word, left, low, high, wrong))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pairs[0], pairs[1]


def words(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, word`` for every run of letters of every text, in lower case as far as A to Z go."""
    runs = F.regexp_extract_all(F.translate(text_column, CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))
    return documents.select(F.col(id_column).alias("doc_id"), F.explode(runs).alias("word"))


def near_words(vocabulary: DataFrame, least_length: int, block: int = BLOCK) -> DataFrame:
    """``word, n_near, best`` for every word with near ones: their number and the most frequent (``lead, near``).

    ``vocabulary`` holds distinct words of at least ``least_length`` characters and their counts ``n``.
    """
    ends = [F.struct(F.lit(side).alias("side"), part("word", F.lit(least_length // 2)).alias("key"))
            for side, part in enumerate((F.left, F.right))]
    entries = vocabulary.select("word", "n", F.explode(F.array(*ends)).alias("end")).select("word", "n", "end.*")
    keys = entries.groupBy("side", "key").agg(F.ceil(F.count("*") / block).alias("parts"))
    # A word is searched in every part of its key's words and held by one of them.
    entries = entries.join(keys, ["side", "key"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = max(1, -(-vocabulary.count() // block))
    asked = entries.select("side", F.pmod(F.xxhash64("key", "part"), F.lit(blocks)).alias("block"), "word", "n", (
        F.col("part") == F.pmod(F.xxhash64("word"), "parts")).alias("held"))

    def search(asked: pd.DataFrame) -> pd.DataFrame:
        backwards = asked["side"].iloc[0] == 0  # the first half is exact, errors lie to its right
        held, out = asked[asked["held"]].sort_values("word"), []
        if len(held):
            stored, counts = list(held["word"]), held["n"].to_numpy()
            index = WordIndex([w[::-1] for w in stored] if backwards else stored)
            for at in range(0, len(asked), BATCH):
                batch = list(asked["word"].iloc[at:at + BATCH])
                halves = np.array([len(w) // 2 for w in batch])
                if backwards:
                    mine, near = index.one_error([w[::-1] for w in batch], halves)
                else:
                    mine, near = index.one_error(batch, np.array([len(w) for w in batch]) - halves)
                    # Words that also share the first half are found by the other search.
                    new = [not stored[j].startswith(batch[i][:halves[i]]) for i, j in zip(mine, near)]
                    mine, near = mine[new], near[new]
                best = np.lexsort((near, -counts[near], mine))
                mine, near = mine[best], near[best]
                first = np.flatnonzero(np.diff(mine, prepend=-1))
                out += zip([batch[i] for i in mine[first]], np.diff(np.append(first, len(mine))), counts[near[first]],
                           [stored[j] for j in near[first]])
        return pd.DataFrame(out, columns=["word", "n_near", "n", "near"])

    found = asked.groupBy("side", "block").applyInPandas(
        search, "word string, n_near long, n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("n")).alias("lead"), "near")).alias("best"))


def group_variants(occurrences: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``occurrences`` (one row per occurrence) that is
    long and frequent enough.

    ``form`` is the most frequent word one error away (ties: the smallest), if it occurs at least ``ratio`` times as
    often; ``root`` is where the forms lead to in the end.
    """
    work = Workspace(occurrences.sparkSession, "spelling")
    vocabulary = work.write(occurrences.filter(F.length("word") >= least_length).groupBy("word").agg(
        F.count("*").alias("n")).filter(F.col("n") >= least_count), "vocabulary")
    lead = -F.col("best.lead")
    found = work.write(vocabulary.join(near_words(vocabulary, least_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(lead >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), lead.alias("form_n"))).alias("to")), "forms")

    # Each step doubles how far a word looks ahead; counts grow along the forms, so the steps end soon.
    links, step = work.write(found.filter("to is not null").select("word", F.col("to.form").alias("root")), "links-0"), 0
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            break
        step += 1
        links = work.write(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"links-{step}")
    return found.join(links, "word", "left").select(
        "word", "to.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "to.form_n")
