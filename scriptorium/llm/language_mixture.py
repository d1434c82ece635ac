"""Language identification that allows for mixed texts.

Every word of a text is drawn from one of its languages, with a likelihood given by the
letter trigrams of the word. Expectation-maximisation estimates the share of each
language. The languages are ranked by share, and the set that is reported is the one with
the best likelihood after a penalty for each further language.

Null texts and texts without a letter have no language (``und``, score 0). Ties go to the
language that comes first by name. Rows never interact.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import decoded, remembered, sampled, scored, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[^\W\d_]+")
MAX_REMEMBERED = 300_000
UNKNOWN = "und"
WIDEST_GAP = 12.0  # a word never counts for more than e**12 to 1, so that no single word decides


def words_of(text: str) -> list[str]:
    """The lower-cased words; signs such as "½" belong to words but make none by themselves."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood of each trigram in each language; ``rare`` is that of any other."""
    name: str
    languages: tuple[str, ...]
    grams: dict[str, np.ndarray]
    rare: np.ndarray


class WordLikelihoods(dict):
    """Maps a word to its row in ``table``: its log-likelihood in each language."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.rows = {g: k for k, g in enumerate(model.grams, 1)}
        self.grams = np.array([model.rare, *model.grams.values()])
        self.table = np.empty((1 << 12, len(model.languages)))

    def __missing__(self, word: str) -> int:
        k = self[word] = len(self)
        if k >= len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[k] = self.grams[[self.rows.get(g, 0) for g in trigrams(word)]].sum(0)
        return k

    def of(self, text: str) -> np.ndarray:
        """A row for each word of the text, relative to the word's likeliest language."""
        if len(self) > MAX_REMEMBERED:
            self.clear()
        rows = [self[w] for w in words_of(text)]
        found = self.table[rows]
        return np.exp(np.maximum(found - found.max(1, keepdims=True, initial=-np.inf), -WIDEST_GAP))


def shares(p: np.ndarray, most_rounds: int = 30) -> tuple[np.ndarray, float]:
    """The mixture that explains the words best, and its log-likelihood."""
    mix = np.full(p.shape[1], 1 / p.shape[1])
    for _ in range(most_rounds if p.shape[1] > 1 else 0):
        new = mix * (p.T @ (1 / (p @ mix))) / len(p)
        done = abs(new - mix).max() < 1e-3
        mix = new
        if done:
            break
    return mix, float(np.log(p @ mix).sum())


def infer(p: np.ndarray, penalty: float = 3.0) -> list[tuple[int, float]]:
    """The languages of a text (columns of ``p``) with their shares, largest first."""
    order = np.argsort(-shares(p)[0], kind="stable")
    best, chosen = -np.inf, []
    for n in range(1, len(order) + 1):
        mix, fit = shares(p[:, order[:n]])
        if fit - penalty * n * np.log(len(p) + 1) <= best:
            break
        best, chosen = fit - penalty * n * np.log(len(p) + 1), list(zip(order[:n].tolist(), mix.tolist()))
    return sorted(chosen, key=lambda x: (-x[1], x[0]))


def learn(docs: DataFrame, learn_from: Column, per_language: int = 2000, max_grams: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Counts trigrams in about ``per_language`` documents of each language that
    ``learn_from`` admits, and keeps the ``max_grams`` most frequent ones of each."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & learn_from)
    sizes = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col(lang_col) == lang, min(1.0, per_language / n)).otherwise(share)
    rows = known.where(sampled(id_col, share)).select(F.col(lang_col).alias("lang"),
                                                     F.encode(F.col(text_col), "UTF-8").alias("text"))

    def run(batches):
        count = defaultdict(Counter)
        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), decoded(b.column("text"))):
                for word, n in Counter(words_of(text)).items():
                    for g in trigrams(word):
                        count[lang][g] += n
        found = [(lang, g, n) for lang, grams in count.items() for g, n in grams.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "gram", "n"), x)) for x in found], pa.schema(
            [("lang", pa.string()), ("gram", pa.string()), ("n", pa.int64())]))

    counts = stored(rows.mapInArrow(run, "lang string, gram string, n long").groupBy("lang", "gram")
                    .agg(F.sum("n").alias("n")), "trigrams")
    languages = tuple(sorted(sizes))
    total, grams = np.ones(len(languages)), defaultdict(lambda: np.zeros(len(languages)))
    for k, lang in enumerate(languages):
        top = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(max_grams)
        for r in top.collect():
            grams[r.gram][k] = r.n
            total[k] += r.n
    smooth = 0.5
    norm = total + smooth * (len(grams) + 1)
    return LanguageModel(f"{languages} {total.tolist()}", languages,
                         {g: np.log((n + smooth) / norm) for g, n in grams.items()}, np.log(smooth / norm))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang, score, languages``: the main language, its share of the words, and
    all that were found (comma-joined, by share)."""
    def score(texts: list[str]):
        likelihoods = remembered(f"languages {model.name}", lambda: WordLikelihoods(model))
        found = [infer(p) if len(p := likelihoods.of(t)) and model.languages else [] for t in texts]
        yield [model.languages[f[0][0]] if f else UNKNOWN for f in found]
        yield [f[0][1] if f else 0.0 for f in found]
        yield [",".join(model.languages[k] for k, _ in f) for f in found]

    return scored(docs, score, "lang string, score double, languages string", id_col, text_col)
