"""Language identification in two steps: the language family, then the language within it.

A text is a vector of hashed byte trigrams. One linear support vector machine per family picks the family
(largest margin); inside it, one machine for each pair of languages separates close relatives, and the
language with most votes wins (ties: larger summed margin, then alphabetical order).

Defined results: a text that is null or holds no letter is ``und`` with score 0; so is every text when no
labelled row was given. Repeated rows get equal results. Texts are read whole, in blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from stockroom.llm.workspace import SAMPLE_ROWS, bounded_sample

#: Families by ISO 639-1 code; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tk uz",
    "uralic": "et fi hu",
}
BUCKETS = 4096
BLOCK = 1 << 20
UNKNOWN = "und"
RESULT = "language string, score double"
_SIGN = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; number signs such as ``²`` or ``Ⅷ`` are none."""
    return any(sign[0].isalpha() for sign in _SIGN.finditer(text))


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def trigram_vector(text: str) -> np.ndarray:
    """Square roots of the hashed trigram counts of a whole text, scaled to length 1."""
    counts = np.zeros(BUCKETS)
    for start in range(0, max(len(text), 1), BLOCK):
        data = f" {text[start:start + BLOCK].lower()} ".encode("utf-8", "replace")
        b = np.frombuffer(data, np.uint8).astype(np.uint32)
        codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(20)
        counts += np.bincount(codes, minlength=BUCKETS)
    root = np.sqrt(counts)
    return (root / np.linalg.norm(root)).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, cost: float = 4.0, epochs: int = 15) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) by dual coordinate descent; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(positive, 1.0, -1.0)
    slack = 1 / (2 * cost)
    norms = (x * x).sum(1) + slack
    alpha, weights, order = np.zeros(len(x)), np.zeros(x.shape[1]), np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (x[i] @ weights) - 1 + slack * alpha[i]) / norms[i], 0) - alpha[i]
            if step:
                alpha[i] += step
                weights += step * y[i] * x[i]
    return weights


@dataclass
class LanguageModel:
    """``machines`` holds a weight row for each family, then one for each pair of languages in a family."""

    families: list[str]
    languages: dict[str, list[str]]
    machines: np.ndarray
    pairs: dict[str, list[tuple[int, int, int]]] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or text is None or not has_letter(text):
            return UNKNOWN, 0.0
        margins = self.machines[:, :-1] @ trigram_vector(text) + self.machines[:, -1]
        ranked = np.argsort(-margins[:len(self.families)], kind="stable")
        family = self.families[ranked[0]]
        score = _chance(margins[ranked[0]] - margins[ranked[1]]) if len(ranked) > 1 else 1.0
        names = self.languages[family]
        votes, sums = np.zeros(len(names)), np.zeros(len(names))
        for row, a, b in self.pairs[family]:
            votes[a if margins[row] > 0 else b] += 1
            sums[a] += margins[row]
            sums[b] -= margins[row]
        best = min(range(len(names)), key=lambda i: (-votes[i], -sums[i], names[i]))
        rivals = [abs(margins[row]) for row, a, b in self.pairs[family] if best in (a, b)]
        return names[best], float(score * (_chance(2 * min(rivals)) if rivals else 1.0))


def _chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-2 * np.clip(margin, -20, 20))))


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
        per_language: int = 1000, total: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn every language from about ``per_language`` rows of each (null languages and texts are left out).

    With many languages, each gets fewer, so that all together have about ``total`` rows.
    """
    rows = labelled.filter(F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language"), F.col(key).alias("key"))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[bool(has_letter(t)) for t in batch["text"]]]
            yield pd.DataFrame({"language": batch["language"],
                                "vector": [trigram_vector(t).astype(np.float16).tobytes() for t in batch["text"]]})

    sample = (bounded_sample(rows, "language", F.col("key").cast("string"), per_language, total).select("text", "language")
              .mapInPandas(vectors, "language string, vector binary").collect())
    sample.sort(key=lambda row: (row["language"], bytes(row["vector"])))
    if not sample:
        return LanguageModel([], {}, np.zeros((0, BUCKETS + 1)))
    x = np.vstack([np.frombuffer(row["vector"], np.float16) for row in sample]).astype(np.float32)
    label = np.array([row["language"] for row in sample])
    languages: dict[str, list[str]] = {}
    for name in np.unique(label).tolist():
        languages.setdefault(family_of(name), []).append(name)
    families = sorted(languages)
    machines = [fit_machine(x, np.isin(label, languages[f])) for f in families]
    model = LanguageModel(families, languages, np.zeros(0))
    for family in families:
        model.pairs[family] = []
        for a, b in combinations(range(len(languages[family])), 2):
            names = [languages[family][a], languages[family][b]]
            rows_of = np.isin(label, names)
            model.pairs[family].append((len(machines), a, b))
            machines.append(fit_machine(x[rows_of], label[rows_of] == names[0]))
    model.machines = np.vstack(machines)
    return model


def identify(text: Column, model: LanguageModel) -> Column:
    """Column of ``struct<language, score>`` for a column of texts; score lies between 0 and 1."""

    @F.pandas_udf(RESULT)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["language", "score"])

    return predict(text)
