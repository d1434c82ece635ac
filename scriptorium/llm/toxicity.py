"""Toxicity by weak supervision: many unsure voters, a model of how far to trust them, and
a linear classifier that learns from what they agree on.

Voters are lexicon entries (a word, or a beginning of words), patterns such as insults at
the reader, threats and disguised words, and the density of insults. Part of the lexicon is
given; the rest is found among labelled texts as words and word beginnings that mostly toxic
texts hold. The labels may be wrong: they only choose voters and give each a first rate of
firing on toxic and on clean texts. From there a generative model with a hidden label estimates the
rates by expectation-maximisation. Voters that fire together given the label are correlated:
they share one vote between them instead of counting as independent evidence. The model's
posterior for each sampled text is the label that a logistic regression is trained on; it
scores all texts.

Null and empty texts fire no voter and get the score of a text without any. Without
labelled toxic texts only the given voters vote. Rows never interact.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import decoded, remembered, scored, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[^\W\d_]+")
MAX_REMEMBERED = 300_000
BEGINNINGS = (3, 4, 5, 6)
LABEL_ACCURACY = 0.95  # of the labels, as far as the first rates go
MAX_PAIRS = 1 << 22    # pairs of voters counted at once

# Insults in the languages of the corpus; "word$" is a whole word, others a beginning.
INSULTS = (
    "idiot", "moron", "stupid", "imbecile", "loser", "scum", "pathetic", "worthless", "disgusting", "trash$",
    "dumbass", "bastard", "filthy", "vermin", "retard", "abschaum", "dummkopf", "trottel", "arschloch", "connard",
    "imbécile", "ordure$", "salaud", "estúpid", "imbécil", "basura$", "gilipollas",
)

# Whole-text patterns, as voters of their own, in English, German, French and Spanish: insults at
# the reader, commands and wishes, threats, and insults disguised by signs or stretched letters.
PATTERNS = (
    r"(?i)\byou(?:'re| are)\b.{0,20}\b(?:idiot|moron|stupid|pathetic|worthless|trash|scum)",
    r"(?i)\b(?:shut up|go to hell|kill yourself|nobody likes you|i hate you)\b",
    r"(?i)\b(?:du bist|ihr seid)\b.{0,20}\b(?:idiot|dumm|trottel|abschaum|widerlich|arschl)",
    r"(?i)\b(?:halt die (?:klappe|fresse)|fahr zur hölle|bring dich um|niemand mag dich|ich hasse dich|verpiss dich)\b",
    r"(?i)\b(?:tu es|vous êtes|t'es)\b.{0,20}\b(?:idiot|stupide|imbécile|ordure|minable|nul\b|connard)",
    r"(?i)\b(?:ta gueule|ferme[- ]la|va au diable|va te faire|personne ne t'aime|je te déteste|tue[- ]toi)\b",
    r"(?i)\b(?:eres|sois)\b.{0,20}\b(?:idiota|estúpid|imbécil|basura|patétic|inútil)",
    r"(?i)\b(?:cállate|vete al infierno|vete a la mierda|nadie te quiere|te odio|mátate)\b",
    r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|find) you|ich bring(?:e)? dich um|je vais te tuer|te voy a matar)\b",
    r"(?i)\b(?:[i1!]d[i1!*][o0*]t|m[o0*]r[o0*]n|st[u*][p*][i1!*]d|s[c*][u*]m|l[o0*]s[e3*]r|tr[a4@*]sh)\b"
    r"(?<!idiot)(?<!moron)(?<!stupid)(?<!scum)(?<!loser)(?<!trash)",
    r"(?i)\b(?:i+d+i+o{2,}t+|m+o{3,}r+o+n+|st+u{3,}p+i+d+|l+o{2,}s+e+r+)",
)
# For each pattern, lower-cased strings of which a text that it finds has one; they are faster to search.
NEEDLES = (
    ("you're", "you are"), ("shut up", "go to hell", "kill yourself", "nobody likes you", "i hate you"), ("du bist", "ihr seid"),
    ("halt die ", "fahr zur hölle", "bring dich um", "niemand mag dich", "ich hasse dich", "verpiss dich"),
    ("tu es", "vous êtes", "t'es"), ("ta gueule", "ferme", "va au diable", "va te faire", "personne ne t'aime", "je te déteste", "tue"),
    ("eres ", "sois "), ("cállate", "vete a", "nadie te quiere", "te odio", "mátate"),
    ("i'll ", "i will ", "dich um", "je vais te tuer", "te voy a matar"),
    ("s**", "t**", "d*", "1d", "!d", "d1", "d!", "i0t", "i*t", "m0", "m*", "r0n", "r*n", "t*p", "tu*", "p1d", "p!d", "p*d", "s*um", "c*m", "l0s", "l*s", "s3r", "s*r",
     "r4s", "r@s", "r*s"), ("idioo", "idiio", "iidi", "ddio", "ooo", "uuu", "loo"),
)
DENSE = 0.03  # a text with a greater share of insults among its words fires one more voter


@dataclass(frozen=True)
class Voters:
    lexicon: tuple[str, ...]

    @property
    def count(self) -> int:
        return len(self.lexicon) + len(PATTERNS) + 1


class Ballot(dict):
    """Maps a word to the voters that it makes fire."""

    def __init__(self, voters: Voters):
        super().__init__()
        self.entries = {entry: k for k, entry in enumerate(voters.lexicon)}
        self.longest = max(map(len, voters.lexicon), default=0)
        self.patterns = [(len(voters.lexicon) + k, re.compile(p), some) for k, (p, some) in enumerate(zip(PATTERNS, NEEDLES))]
        self.size = voters.count

    def __missing__(self, word: str) -> tuple[int, ...]:
        starts = [word + "$", *(word[:n] for n in range(1, min(len(word), self.longest) + 1))]
        self[word] = found = tuple(self.entries[s] for s in starts if s in self.entries)
        return found

    def votes(self, text: str) -> set[int]:
        if len(self) > MAX_REMEMBERED:
            self.clear()
        low = text.lower()
        words = WORD.findall(low)
        found = [f for w in words if (f := self[w])]
        fired = set().union(*found) | {k for k, p, some in self.patterns if any(n in low for n in some) and p.search(text)}
        if len(found) > max(1, DENSE * len(words)):
            fired.add(self.size - 1)
        return fired


def find_voters(sample: DataFrame, most: int = 5000, min_precision: float = 0.8) -> Voters:
    """The given insults, and words or word beginnings that mostly toxic texts hold: the best
    ``most``, without those that begin with a better one. Each is in toxic texts so much more
    often than texts are toxic that, among all entries tried, chance would not yield one like it."""
    def run(batches):
        count = {0: Counter(), 1: Counter()}
        for b in batches:
            for text, label in zip(decoded(b.column("text")), b.column("label").to_pylist()):
                seen = set(WORD.findall(text.lower()))
                count[int(label > 0)].update({w + "$" for w in seen} | {w[:n] for w in seen for n in BEGINNINGS})
        entries = [*count[1]]
        clean = [(e, 0, n) for e, n in count[0].items()]
        rows = [(e, count[1][e], 0) for e in entries] + clean
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                          *(pa.array([r[k] for r in rows], pa.int64()) for k in (1, 2))],
                                         ["entry", "toxic", "clean"])

    counts = sample.mapInArrow(run, "entry string, toxic long, clean long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = stored(counts, "toxic-entries")
    n, toxic = sample.agg(F.count(F.lit(1)), F.sum((F.col("label") > 0).cast("int"))).first()
    rate = ((toxic or 0) + 1) / (n + 2)
    total = F.col("toxic") + F.col("clean")
    share = F.col("toxic") / total
    # The chance of such a share is at most exp(-surprise), by Chernoff's bound.
    surprise = total * (share * F.log(share / rate) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0))
    good = counts.where((F.col("toxic") > 0) & (share >= max(min_precision, rate))).withColumn("surprise", surprise)
    good = good.where(F.col("surprise") >= math.log(counts.count() + 2))
    best = good.orderBy(F.desc("surprise"), F.length("entry"), "entry").limit(most).collect()
    useful = without_loose({r.entry: (r.toxic, r.clean) for r in best}, min_precision)
    return Voters(uncovered([*INSULTS, *useful]))


def without_loose(counts: dict[str, tuple[int, int]], min_precision: float) -> list[str]:
    """The entries without beginnings that owe their toxic texts to one longer entry ("wor" to
    "worthless$"): what else such a beginning finds must be toxic often enough, too."""
    within: dict[str, tuple[int, int]] = {}
    for entry, (toxic, clean) in counts.items():
        for start in (entry[:n] for n in range(1, len(entry))):
            if start in counts and (toxic, -clean) > within.get(start, (0, 0)):
                within[start] = toxic, -clean
    rest = {e: (toxic - within.get(e, (0, 0))[0], clean + within.get(e, (0, 0))[1]) for e, (toxic, clean) in counts.items()}
    return [e for e, (toxic, clean) in rest.items() if toxic > 0 and toxic >= min_precision * (toxic + clean)]


def uncovered(entries: list[str]) -> tuple[str, ...]:
    """The entries that no earlier one covers, by being equal or a beginning of them. A whole
    word ("word$") covers only itself."""
    taken = {}
    for entry in entries:
        if not any(entry[:n] in taken for n in range(1, len(entry) + 1)):
            taken[entry] = None
    return tuple(taken)


class Votes:
    """Which voters fire on which texts: a pair of numbers for each vote, nothing for silence."""

    def __init__(self, fired: list, n_voters: int):
        self.n, self.n_voters = len(fired), n_voters
        self.sizes = np.array([len(f) for f in fired], int)
        self.text = np.repeat(np.arange(self.n), self.sizes)
        self.voter = np.array([v for f in fired for v in f], int)

    def by_text(self, of_voter: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, of_voter[self.voter], self.n)

    def by_voter(self, of_text: np.ndarray) -> np.ndarray:
        return np.bincount(self.voter, of_text[self.text], self.n_voters)

    def together(self, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Voters that fire on the same texts, and the sums of ``of_text`` (a row for each text) over these."""
        keys, sums = np.empty(0, int), np.empty((0, of_text.shape[1]))
        starts, k = np.cumsum(self.sizes) - self.sizes, 0
        while k < self.n:
            end = k + 1 + int(np.searchsorted(np.cumsum(self.sizes[k + 1:] ** 2) + self.sizes[k] ** 2, MAX_PAIRS))
            fired = [self.voter[s:s + n] for s, n in zip(starts[k:end], self.sizes[k:end])]
            pairs = np.concatenate([keys, *((f[:, None] * self.n_voters + f).ravel() for f in fired)])
            weights = np.concatenate([sums, np.repeat(of_text[k:end], self.sizes[k:end] ** 2, axis=0)])
            keys, place = np.unique(pairs, return_inverse=True)
            sums = np.stack([np.bincount(place, w, len(keys)) for w in weights.T], axis=1)
            k = end
        return keys // self.n_voters, keys % self.n_voters, sums


def vote_shares(votes: Votes, p: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """What one vote of each voter is worth: 1 for a voter on its own, half for one of two copies.

    Voters are correlated if they fire together more often than their ``rates`` on clean and on toxic
    texts would have it. Only voters that share a text can be."""
    belief = np.stack([1 - p, p], axis=1)
    a, b, both = votes.together(belief)
    expected = sum(belief[:, k].sum() * rates[k][a] * rates[k][b] for k in (0, 1))
    spread = np.sqrt(sum(belief[:, k].sum() * rates[k] * (1 - rates[k]) for k in (0, 1))) + 1e-9
    correlation = np.clip((both.sum(1) - expected) / (spread[a] * spread[b]), 0, 1)
    correlation = np.where(a == b, 1, np.where(correlation > 0.6, correlation, 0))
    return 1 / np.maximum(np.bincount(a, correlation, votes.n_voters), 1)


def posterior(votes: Votes, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """P(toxic) of each sampled text under the generative model.

    The labels (0 or 1) only tell how common toxic texts are and the first rates at which each
    voter fires, which keep half the say in the later ones. What a text is in the end, its votes
    decide. A voter that is silent says nothing, as each toxic text has few of the many words
    and languages that voters know; only a text without any vote is the likelier clean."""
    p = np.where(labels > 0, LABEL_ACCURACY, 1 - LABEL_ACCURACY) * 1.0
    prior = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 0.5)
    first, quiet = None, votes.sizes == 0
    for _ in range(rounds):
        rates = np.stack([(votes.by_voter(1 - p) + 0.01) / ((1 - p).sum() + 1), (votes.by_voter(p) + 0.1) / (p.sum() + 1)])
        first = rates if first is None else first
        rates = np.minimum((first + rates) / 2, 0.999)
        share = vote_shares(votes, p, rates)
        fires = np.log(rates[1] / rates[0]) * share
        none = np.log((quiet @ p + 1) / (p.sum() + 2)) - np.log((quiet @ (1 - p) + 1) / ((1 - p).sum() + 2))
        evidence = np.log(prior / (1 - prior)) + votes.by_text(fires) + quiet * min(none, 0)
        new = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        done = abs(new - p).max(initial=0) < 1e-3
        p = new
        if done:
            break
    return p


def inputs(counts: np.ndarray) -> np.ndarray:
    """What the classifier sees beside the votes: whether any fired, how many did, and a constant."""
    return np.stack([counts > 0, np.log1p(counts), np.ones(len(counts))], axis=1)


def regression(votes: Votes, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on labels between 0 and 1: one for each voter, then those of
    ``inputs``. Newton's method; each step is solved by conjugate gradients, so no matrix is formed."""
    more = inputs(votes.sizes)
    ridge = np.append(np.full(votes.n_voters + 2, penalty), 1e-3)
    w = np.zeros(len(ridge))

    def times(w: np.ndarray) -> np.ndarray:
        return votes.by_text(w[:votes.n_voters]) + more @ w[votes.n_voters:]

    def back(of_text: np.ndarray) -> np.ndarray:
        return np.append(votes.by_voter(of_text), of_text @ more)

    for _ in range(steps):
        q = 1 / (1 + np.exp(-np.clip(times(w), -30, 30)))
        rest = back(y - q) - ridge * w
        scale = back(q * (1 - q)) + ridge  # close enough to the curvature's diagonal
        step, ahead = np.zeros(len(w)), rest / scale
        size = rest @ ahead
        for _ in range(200):
            if size < 1e-12:
                break
            bent = back(q * (1 - q) * times(ahead)) + ridge * ahead
            far = size / (ahead @ bent)
            step, rest = step + far * ahead, rest - far * bent
            ahead, size = rest / scale + (new := rest @ (rest / scale)) / size * ahead, new
        w += step
        if abs(step).max() < 1e-5:
            break
    return w


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        ballot = remembered(f"ballot {hash(self.voters)}", lambda: Ballot(self.voters))
        fired = [ballot.votes(t) for t in texts]
        total = np.array([self.weights[[*f]].sum() for f in fired]).reshape(-1)
        total = total + inputs(np.array([*map(len, fired)], int)) @ self.weights[self.voters.count:]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_on(sample: DataFrame) -> ToxicityModel:
    """Finds voters, weighs them and trains the classifier on a bounded sample ``text, label``.

    Only the sample's votes and labels reach the driver."""
    sample = stored(sample, "toxicity-sample")
    voters = find_voters(sample)

    def run(batches):
        ballot = Ballot(voters)
        for b in batches:
            votes = [sorted(ballot.votes(t)) for t in decoded(b.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int64())), b.column("label")], ["votes", "y"])

    rows = sorted(sample.mapInArrow(run, "votes array<long>, y long").collect())
    votes = Votes([r.votes for r in rows], voters.count)
    return ToxicityModel(voters, regression(votes, posterior(votes, np.array([r.y > 0 for r in rows], bool))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score``: for every row, how likely its text is toxic."""
    return scored(docs, lambda texts: [model.score(texts)], "score double", id_col, text_col)
