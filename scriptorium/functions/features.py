"""Hashed features of neighbouring words for the entity tagger, computed for many tokens at once.

They are the features of ``operators/tagger.py: token_features`` under the hash of Spark's
``HashingTF``. Most belong to one word, so each word of a batch is looked at once, and a token
only puts together what is known of itself and its neighbours.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with the jobs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MASK = 0xFFFFFFFF
_CLASSES = {"Lu": "X", "Ll": "x", "Nd": "d", "Nl": "d", "No": "d"}


def hashed(feature: str) -> int:
    """MurmurHash3 (32 bits, seed 42) of the UTF-8 text, as a signed number."""
    data = feature.encode("utf-8", "surrogatepass")
    h, whole = 42, len(data) & ~3
    for i in range(0, len(data), 4):
        k = (int.from_bytes(data[i:i + 4], "little") * 0xCC9E2D51) & _MASK
        h ^= (((k << 15) | (k >> 17)) * 0x1B873593) & _MASK
        if i < whole:
            h = (((h << 13) | (h >> 19)) * 5 + 0xE6546B64) & _MASK
    h ^= len(data)
    h = ((h ^ (h >> 16)) * 0x85EBCA6B) & _MASK
    h = ((h ^ (h >> 13)) * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h >> 31 else h


def shape_of(word: str) -> str:
    """Character classes with repeats collapsed: 'Smith' -> 'Xx', 'NSW2' -> 'Xd'."""
    return re.sub(r"(.)\1+", r"\1", "".join(_CLASSES.get(unicodedata.category(c), c) for c in word))


BEGIN, END = "<s>", "</s>"  # stand for the missing neighbour of a first or last word
TOKENS_AT_ONCE = 100_000


@lru_cache(maxsize=100_000)
def _of_word(word: str) -> tuple[str, tuple[int, ...]]:
    """A word's shape, and the hashes of its features as the token, as the one before and as the one after."""
    low, shape = (word, word) if word in (BEGIN, END) else (word.lower(), shape_of(word))
    own = [f"w={word}", f"l={low}", f"sh={shape}", f"p2={low[:2]}", f"p3={low[:3]}", f"s2={low[-2:]}", f"s3={low[-3:]}",
           f"s4={low[-4:]}", f"pw={low}", f"psh={shape}", f"nw={low}", f"nsh={shape}"]
    return shape, tuple(map(hashed, own))


@lru_cache(maxsize=100_000)
def _of_shapes(kind: str, first: str, second: str) -> int:
    return hashed(f"{kind}={first}|{second}")


def _pairs(kind: str, first: np.ndarray, second: np.ndarray, shapes: list[str]) -> np.ndarray:
    """The hash of the feature that two neighbouring shapes make, each given by its place in ``shapes``."""
    different, place = np.unique(first * len(shapes) + second, return_inverse=True)
    return np.array([_of_shapes(kind, shapes[p // len(shapes)], shapes[p % len(shapes)]) for p in different], np.int64)[place]


def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring batches joined, so that a word which several of them hold is looked at once."""
    some, n = [], 0
    for batch in batches:
        some.append(batch)
        n += batch.num_rows
        if n >= TOKENS_AT_ONCE:
            yield pa.concat_batches(some)
            some, n = [], 0
    if some:
        yield pa.concat_batches(some)


def feature_places(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """One row for each token (``token, prev, next, position``): the places of its features in a vector
    of ``size``, ascending; a repeated place is replaced by ``size``."""
    coded = pa.concat_arrays([batch.column("token"), batch.column("prev").fill_null(BEGIN),
                              batch.column("next").fill_null(END)]).dictionary_encode()
    token, prev, after = np.asarray(coded.indices).reshape(3, -1)
    words = [_of_word(w) for w in coded.dictionary.to_pylist()]
    own = np.fromiter(chain.from_iterable(h for _, h in words), np.int64, 12 * len(words)).reshape(-1, 12)
    numbers = {s: i for i, s in enumerate(dict.fromkeys(s for s, _ in words))}
    shape = np.array([numbers[s] for s, _ in words], np.int64)
    first = np.where(np.asarray(batch.column("position")) == 1, hashed("first=true"), hashed("first=false"))
    found = np.column_stack([own[token, :8], own[prev, 8:10], own[after, 10:], first, np.full(len(first), hashed("bias")),
                             _pairs("sh+nsh", shape[token], shape[after], [*numbers]),
                             _pairs("psh+sh", shape[prev], shape[token], [*numbers])]) % size
    found.sort(axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = size
    return found


def feature_vectors(batch: pa.RecordBatch, size: int) -> pa.StructArray:
    """The same features as Spark ML's sparse vectors of ones."""
    places = feature_places(batch, size)
    kept = places < size
    ends = pa.array(np.concatenate([[0], kept.sum(axis=1).cumsum()]), pa.int32())
    n, at = len(places), places[kept]
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, size, np.int32)),
         pa.ListArray.from_arrays(ends, pa.array(at, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(np.ones(len(at))))],
        ["type", "size", "indices", "values"])


def best_classes(batch: pa.RecordBatch, weights: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
    """The class with the highest sum of weights for each token. ``weights`` has a row for each
    place and one of zeros at its end."""
    scores = np.zeros((batch.num_rows, len(intercepts)))
    for places in feature_places(batch, len(weights) - 1).T:
        scores += weights[places]
    return (scores + intercepts).argmax(axis=1)
