"""A quality classifier that can be read: an additive model with pairwise interactions.

Each feature of a text falls into one of a few bins, and the model holds one table of
weights for each feature and one for each of a few feature pairs. Boosting goes round the
features, each time adding a shallow tree over the bins of one feature to its table; then
it does the same for the pairs that explain most of what is left. A score is the sum of
the tables' entries, found for a whole batch at once.

Null and empty texts have all features zero and are scored like any other. The model is
fitted on a bounded sample of labelled texts; a sample with one class only gives that
class's rate for every text.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from scriptorium.llm.common import decoded, scored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("words", "word_length", "distinct_words", "stutters", "line_breaks", "capitals", "digits", "symbols",
            "bars", "exclamations", "stops", "commas")


def _codes(chars: str) -> list[int]:
    return [ord(c) for c in chars]


_CLASSES = [_codes("\n"), list(range(65, 91)), list(range(48, 58)), _codes("#*$%&<>@^~=_{}\\"), _codes("|"), _codes("!"),
            _codes(".?"), _codes(",;:")]


def features(texts: list[str]) -> np.ndarray:
    """One row for each text: counts of character classes and of words, mostly as shares."""
    rows = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(rows, texts):
        words = text.split()
        if words:
            n, raw = len(words), np.frombuffer(text.encode(), np.uint8)
            count = np.bincount(raw, minlength=256)
            row[:4] = np.log(n), len(text) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n
            row[4:] = [count[c].sum() / n for c in _CLASSES]
    return rows


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3, smooth: float = 1.0) -> np.ndarray:
    """Steps for ordered bins from a tree of a few leaves, split greedily by gain."""
    g, h = np.r_[0, gradient.cumsum()], np.r_[0, weight.cumsum()]

    def worth(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + smooth)

    cuts = [0, len(gradient)]
    while len(cuts) <= leaves:
        best = max(((worth(a, m) + worth(m, b) - worth(a, b), m) for a, b in zip(cuts, cuts[1:])
                    for m in range(a + 1, b)), default=(0, 0))
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (h[b] - h[a] + smooth)) for a, b in zip(cuts, cuts[1:])])


def _cross(gradient: np.ndarray, weight: np.ndarray, smooth: float = 1.0) -> tuple[float, np.ndarray]:
    """The best cut of a table into four by one row and one column: its gain and steps."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def quarters(t):
        a = t[:-1, :-1]
        return np.stack([a, t[:-1, -1:] - a, t[-1:, :-1] - a, t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + a])

    qg, qh = quarters(g), quarters(h)
    gain = (qg ** 2 / (qh + smooth)).sum(0)
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    r, c = np.unravel_index(gain.argmax(), gain.shape)
    step = np.empty_like(gradient)
    value = qg[:, r, c] / (qh[:, r, c] + smooth)
    step[:r + 1, :c + 1], step[:r + 1, c + 1:], step[r + 1:, :c + 1], step[r + 1:, c + 1:] = value
    return gain[r, c], step


@dataclass
class AdditiveModel:
    """Bin edges, and the tables of weights by feature and by pair of features."""
    base: float
    edges: list[np.ndarray]
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)])

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.base + sum(t[k] for t, k in zip(self.single, b)) + sum(t[b[i], b[j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Where the bins of a feature begin. The texts that lack its most frequent value, often zero,
    have bins of their own, however few they are."""
    if not len(column):
        return np.empty(0)
    values, count = np.unique(column, return_counts=True)
    usual = values[count.argmax()]
    others = column[column != usual]
    rare = np.quantile(others, np.linspace(0, 1, 5)[:-1]) if len(others) else others
    return np.unique(np.concatenate([np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1]), rare, values[values > usual][:1]]))


def fit(x: np.ndarray, y: np.ndarray, n_bins: int = 24, rounds: int = 60, n_pairs: int = 6,
        rate: float = 0.2) -> AdditiveModel:
    """Boosts the tables on ``x`` (a row for each text) and ``y`` (0 or 1)."""
    p = (y.sum() + 0.5) / (len(y) + 1)
    edges = [bin_edges(c, n_bins) for c in x.T]
    model = AdditiveModel(float(np.log(p / (1 - p))), edges, [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    b = model.bins(x)
    total = np.full(len(y), model.base)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        q = 1 / (1 + np.exp(-total))
        return y - q, q * (1 - q)

    for _ in range(rounds):
        for k, table in enumerate(model.single):
            g, h = (np.bincount(b[k], v, len(table)) for v in pull())
            step = rate * _tree(g, h)
            table += step
            total += step[b[k]]

    def crossed(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.single[i]), len(model.single[j])
        cell = b[i] * shape[1] + b[j]
        return _cross(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in pull()))

    best = sorted(combinations(range(len(b)), 2), key=lambda ij: -crossed(*ij)[0])[:n_pairs]
    model.pairs = {(i, j): np.zeros((len(model.single[i]), len(model.single[j]))) for i, j in best}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            step = rate * crossed(i, j)[1]
            table += step
            total += step[b[i], b[j]]
    return model


def fit_on(sample: DataFrame) -> AdditiveModel:
    """Fits on a bounded sample ``text, label``; only features and labels reach the driver."""
    def run(batches):
        for b in batches:
            x = features(decoded(b.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), b.column("label")], ["x", "y"])

    rows = sample.mapInArrow(run, "x array<double>, y long").collect()
    rows.sort()  # the same model whatever order the rows arrive in
    return fit(np.array([r.x for r in rows]).reshape(-1, len(FEATURES)), np.array([r.y for r in rows], float))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score``: for every row, how likely its text is a good one."""
    return scored(docs, lambda texts: [model.score(features(texts))], "score double", id_col, text_col)
