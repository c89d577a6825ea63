"""Document quality learned from whole-document labels by attention over passages.

A document is a bag of passages of ``PASSAGE`` words. Each passage is described by its writing (shares of
character classes, repeated words, word lengths), encoded by one layer, and weighted by gated attention;
the weighted sum of the passages gives the score. Only documents carry labels: the attention learns which
passages decide.

Defined results: a null or empty text is one passage without words and is scored like any other. With
labels of one kind only, every score is 1 or 0, whichever that label is; without labels it is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from stockroom.llm.workspace import labelled_texts

PASSAGE = 64
#: Classes of bytes: lower-case letters, capitals, digits, white space, bytes of non-ASCII letters, controls, each punctuation mark.
_CLASSES = np.full(256, 4, np.uint8)
_CLASSES[:32], _CLASSES[127] = 5, 5
for _low, _high, _kind in ((97, 123, 0), (65, 91, 1), (48, 58, 2), (9, 14, 3), (32, 33, 3)):
    _CLASSES[_low:_high] = _kind
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASSES[_MARKS] = np.arange(6, 6 + len(_MARKS))
FEATURES = 6 + len(_MARKS) + 5


def passages(text: str | None) -> np.ndarray:
    """One row of features for each passage of a whole text."""
    words = (text or "").split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE)), FEATURES), np.float32)
    for i in range(len(out)):
        part = words[i * PASSAGE:(i + 1) * PASSAGE]
        if not part:
            break
        data = np.frombuffer(" ".join(part).encode("utf-8", "replace"), np.uint8)
        out[i, :-5] = np.sqrt(np.bincount(_CLASSES[data], minlength=FEATURES - 5) / len(data))
        out[i, -5:] = (
            sum(a == b for a, b in zip(part, part[1:])) / len(part),
            len(set(part)) / len(part),
            sum(w.isupper() for w in part) / len(part),
            np.log1p(len(data) / len(part)),
            len(part) / PASSAGE,
        )
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Weights: encoder ``W, b``; gated attention ``V, U, w``; classifier ``c, c0``."""

    def __init__(self, hidden: int = 24, gates: int = 12, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.constant: float | None = 0.5
        self.p = {
            "W": rng.normal(0, FEATURES ** -0.5, (FEATURES, hidden)), "b": np.zeros(hidden),
            "V": rng.normal(0, hidden ** -0.5, (hidden, gates)), "U": rng.normal(0, hidden ** -0.5, (hidden, gates)),
            "w": rng.normal(0, gates ** -0.5, gates), "c": rng.normal(0, hidden ** -0.5, hidden), "c0": np.zeros(1),
        }

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        p, bag = self.p, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.tanh(x @ p["W"] + p["b"])
        a, g = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        s = (a * g) @ p["w"]
        e = np.exp(s - np.maximum.reduceat(s, starts)[bag])
        share = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(share[:, None] * h, starts)
        return bag, h, a, g, share, z, z @ p["c"] + p["c0"]

    def _gradients(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        bag, h, a, g, share, z, logit = self._forward(x, starts)
        d = (_sigmoid(logit) - y) / len(y)
        dz = d[bag, None] * p["c"]
        pull = (h * dz).sum(1)
        ds = share * (pull - np.add.reduceat(share * pull, starts)[bag])
        da, dg = ds[:, None] * p["w"] * g * (1 - a * a), ds[:, None] * p["w"] * a * g * (1 - g)
        dh = (share[:, None] * dz + da @ p["V"].T + dg @ p["U"].T) * (1 - h * h)
        return {"W": x.T @ dh, "b": dh.sum(0), "V": h.T @ da, "U": h.T @ dg, "w": (a * g).T @ ds,
                "c": z.T @ d, "c0": d.sum(keepdims=True)}

    def train(self, bags: list[np.ndarray], y: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the log loss, in batches of documents."""
        everything = np.vstack(bags)
        self.mean, self.scale = everything.mean(0), everything.std(0) + 0.01
        bags = [(b - self.mean) / self.scale for b in bags]
        self.constant = None
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v2 = {k: np.zeros_like(v) for k, v in self.p.items()}
        rng, step = np.random.default_rng(1), 0
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                starts = np.cumsum([0] + [len(bags[i]) for i in chosen[:-1]])
                step += 1
                for k, grad in self._gradients(np.vstack([bags[i] for i in chosen]), starts, y[chosen]).items():
                    grad = grad + 1e-4 * self.p[k]
                    m[k] = 0.9 * m[k] + 0.1 * grad
                    v2[k] = 0.999 * v2[k] + 0.001 * grad * grad
                    self.p[k] -= rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v2[k] / (1 - 0.999 ** step)) + 1e-8)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.constant is not None or not texts:
            return np.full(len(texts), self.constant or 0.0)
        out = []
        for text in texts:
            x = (passages(text) - self.mean) / self.scale
            out.append(_sigmoid(self._forward(x, np.zeros(1, int))[-1])[0])
        return np.array(out)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 3000, **columns: str) -> AttentionModel:
    """Learn from about ``per_label`` documents of each label (0 and 1; null labels are left out).

    The classifier's offset is then moved from the sample's balance of labels to that of all labelled rows.
    """
    totals = {int(row[label]): row["count"] for row in labels.filter(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    model = AttentionModel()
    if len(totals) < 2:
        model.constant = float(next(iter(totals), 0.5))
        return model

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "bag": [passages(t).tobytes() for t in batch["text"]]})

    sample = (labelled_texts(documents, labels, per_label, label, **columns).select("text", "label")
              .mapInPandas(describe, "label int, bag binary").collect())
    sample.sort(key=lambda row: (row["label"], bytes(row["bag"])))
    y = np.array([row["label"] for row in sample], float)
    if len(np.unique(y)) < 2:
        model.constant = totals[1] / (totals[0] + totals[1])
        return model
    model.train([np.frombuffer(row["bag"], np.float32).reshape(-1, FEATURES).astype(float) for row in sample], y)
    model.p["c0"] += np.log(totals[1] / totals[0]) - np.log(y.mean() / (1 - y.mean()))
    return model


def score(text: Column, model: AttentionModel) -> Column:
    """Column of scores between 0 and 1 for a column of texts; higher means label 1 is likelier."""

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(list(texts)))

    return predict(text)
