"""Toxicity by a weighted lexicon that is matched through disguised spellings.

Texts are folded first: letters of other alphabets that look like Latin ones, accents, and digits or signs in
place of letters all become plain letters, everything between words one space. An Aho-Corasick automaton then finds
all terms at once. A term inside an exception phrase, such as one that names an animal, doesn't count. The weights
found are summed, also per word of the text, and turned into a score.

Terms, weights and exceptions are learned from labelled documents: a term is a word that toxic documents hold far
more often than others, an exception a pair of words around a term that occurs in harmless documents only.

Defined results: a null or empty text holds no term and gets the score of any such text. Without documents of both
labels nothing can be learned, and every score is the share of toxic ones (0 without any). Repeated rows get equal scores.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from stockroom.llm.workspace import Workspace, labelled_texts

#: Signs, digits, and Cyrillic and Greek letters that look like the Latin letter below them. One, i and l look alike.
LOOKALIKES = ("013457@$l" "асеһіјорԛѕԝхуѵԁкмтвн" "αβεικνορτυχωγ",
              "oieastasi" "acehijopqswxyvdkmtbh" "abeiknoptuxwy")
#: Invisible characters, which may stand inside a word.
INVISIBLE = "­​‌‍⁠﻿"
#: Terms must be this many times, and standard deviations, more frequent among toxic documents; most terms kept.
LEAST_RATIO, CERTAINTY, TERMS = 4.0, 6.0, 5000
#: Documents that an exception phrase must occur in.
LEAST_EXCEPTIONS = 3


def _folding() -> dict[int, str | None]:
    table: dict[int, str | None] = {ord(c): None for c in INVISIBLE}
    for code in [*range(0xC0, 0x250), *range(0x300, 0x370), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c))
        if plain != chr(code):
            table[code] = plain.lower()
    table |= {ord(a): b for a, b in zip(*LOOKALIKES, strict=True)}
    return {code: to and to.translate({ord("l"): "i", **{ord(a): b for a, b in zip("013457", "oieast")}}) for code, to in table.items()}


FOLDING = _folding()
_BETWEEN = re.compile(r"[\W\d_]+")


def fold(text: str | None) -> str:
    """The words of a text in plain letters, with one space before, between and after them."""
    return f" {_BETWEEN.sub(' ', (text or '').lower().translate(FOLDING)).strip()} "


@dataclass
class Lexicon:
    """Folded terms and their weights, exception phrases, and the score's coefficients."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: set[str] = field(default_factory=set)
    offset: float = -30.0
    slopes: tuple[float, float] = (0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (phrase, 0.0))
        for term, weight in self.terms.items():
            found.add_word(f" {term} ", (term, weight))
        found.make_automaton()
        return found if len(found) else None


def hits(folded: str, automaton: ahocorasick.Automaton | None) -> list[tuple[int, str, float]]:
    """Start, term and weight of every term outside exception phrases."""
    found = [(end - len(term), term, weight) for end, (term, weight) in automaton.iter(folded)] if automaton else []
    spans = [(start, start + len(phrase)) for start, phrase, weight in found if not weight]
    return [hit for hit in found if hit[2] and not any(a <= hit[0] and hit[0] + len(hit[1]) <= b for a, b in spans)]


def measures(folded: str, automaton: ahocorasick.Automaton | None) -> tuple[float, float]:
    """The sum of weights found in a text, and the same per thousand words, both on a logarithmic scale."""
    total = sum(weight for _, _, weight in hits(folded, automaton))
    return float(np.log1p(total)), float(np.log1p(1000 * total / max(folded.count(" ") - 1, 1)))


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Offset and slopes of a logistic regression by Newton's method."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def _table(name: str, found: list[tuple[int, list[str]]]) -> pd.DataFrame:
    """A row for each text that was found in a document of a label."""
    return pd.DataFrame({name: pd.Series([text for _, texts in found for text in texts], dtype=object),
                         "label": np.repeat([label for label, _ in found], [len(texts) for _, texts in found])})


def _learn_terms(rows: DataFrame, clean: int, toxic: int) -> dict[str, float]:
    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _table("word", [(label, sorted(set(fold(text).split()))) for label, text in zip(batch["label"], batch["text"])])

    counts = rows.mapInPandas(distinct, "word string, label int").groupBy("word").agg(
        F.sum("label").alias("a"), (F.count("*") - F.sum("label")).alias("b"))
    overall = (F.col("a") + F.col("b")) / (clean + toxic)
    spread = F.sqrt(overall * (1 - overall) * (1 / clean + 1 / toxic))
    weight = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (clean + 1))
    certain = F.when(spread > 0, (F.col("a") / toxic - F.col("b") / clean) / spread)
    found = counts.select("word", weight.alias("weight"), certain.alias("certain")).filter((F.col("certain") >= CERTAINTY) & (F.col("weight") >= np.log(LEAST_RATIO)))
    return {r["word"]: r["weight"] for r in found.orderBy(F.desc("certain"), "word").limit(TERMS).collect()}


def _learn_exceptions(rows: DataFrame, terms: dict[str, float]) -> set[str]:
    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = Lexicon(terms).automaton()
        for batch in batches:
            phrases = []
            for label, text in zip(batch["label"], batch["text"]):
                folded, found = fold(text), set()
                for start, term, _ in hits(folded, automaton):
                    end = start + len(term)
                    before, after = folded.rfind(" ", 0, start - 1) + 1, folded.find(" ", end + 1)
                    found |= {folded[before:end], folded[start:after if after > 0 else end]} - {term}
                phrases.append((label, sorted(found)))
            yield _table("phrase", phrases)

    counts = rows.mapInPandas(around, "phrase string, label int").groupBy("phrase").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("documents"))
    found = counts.filter((F.col("toxic") == 0) & (F.col("documents") >= LEAST_EXCEPTIONS))
    return {r["phrase"] for r in found.orderBy(F.desc("documents"), "phrase").limit(TERMS).collect()}


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_label: int = 10_000, terms: dict[str, float] | None = None,
        exceptions: tuple[str, ...] = (), **columns: str) -> Lexicon:
    """Learn from about ``per_label`` documents of each label (1 is toxic; null labels are left out).

    ``terms`` and ``exceptions`` add entries of one's own to those learned.
    """
    rows = Workspace(documents.sparkSession, "toxicity").write(labelled_texts(documents, labels, per_label, label, **columns), "sample")
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(totals) < 2:
        return Lexicon(offset=30.0 if 1 in totals else -30.0)
    found = _learn_terms(rows, totals[0], totals[1]) | {fold(t).strip(): w for t, w in (terms or {}).items()}
    lexicon = Lexicon(found, _learn_exceptions(rows, found) | {fold(e).strip() for e in exceptions})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame([(y, *measures(fold(t), automaton)) for y, t in zip(batch["label"], batch["text"])],
                               columns=["label", "total", "dense"])

    sample = np.array(sorted(rows.mapInPandas(measure, "label int, total double, dense double").collect()), float)
    # The offset is moved from the sample's balance of labels to that of all labelled documents.
    everyone = {int(r[label]): r["count"] for r in labels.filter(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    offset, *slopes = _calibrate(sample[:, 1:], sample[:, 0])
    lexicon.offset = float(offset + np.log(everyone[1] / everyone[0]) - np.log(totals[1] / totals[0]))
    lexicon.slopes = tuple(map(float, slopes))
    return lexicon


def score(text: Column, lexicon: Lexicon) -> Column:
    """Column of scores between 0 and 1 for a column of texts; higher means more likely toxic."""

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            x = np.array([measures(fold(t), automaton) for t in texts]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(lexicon.offset + x @ np.array(lexicon.slopes), -30, 30))))

    return rate(text)
