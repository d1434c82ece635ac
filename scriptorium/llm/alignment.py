"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes. Two tokens are linked if their bytes overlap, and
where both tokenizers end a token the text is cut into groups. The links are found by
merging: a document has a pointer into each of its two sequences, links the tokens under
them, and moves the pointer whose token ends first, or both at a cut. All documents of a
chunk advance in lockstep, their pointers being one NumPy vector that shrinks as documents
finish. Long documents are merged in sections that begin at a word, so that one of them does
not keep the others waiting.

How often two vocabulary entries are linked is counted over the whole corpus. A chunk sends
each of its pairs once, gets the corpus's counts back and adds them up for its documents.

Neither tokenizer has a token that goes on after a word into the space behind it, so each
word of a chunk is encoded once. Null and empty texts have no tokens, nor have texts that a
tokenizer does not give back byte for byte. Rows with null or repeated ids are documents of
their own.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.common import decoded, remembered

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 << 20
SECTION_WORDS = 256
SPACE_MARK = "▁"
SPACES = "\t-\r \x85\xa0  -     　"
WORD_END = re.compile(f" (?<=[^{SPACES}] )")  # a space after anything but white space
# How the byte-level tokenizer parts a text before it merges letters.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: visible Latin-1
    characters stand for themselves, the other bytes for the letters from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass(frozen=True)
class TokenizerPair:
    """The vocabulary of a byte-level tokenizer (A), in the order of its ids, and the content of a
    piece model file (B)."""
    byte_level: tuple[bytes, ...]
    pieces: bytes

    def build(self) -> Aligner:
        return Aligner(self)


def load_pair(byte_level_path: str, piece_path: str) -> TokenizerPair:
    """Reads both files on the driver.

    The byte-level vocabulary must list the entries that merges build in the order of the merges;
    then each text's tokens follow from the vocabulary alone."""
    with open(byte_level_path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    entries, letters = sorted(model["vocab"], key=model["vocab"].get), byte_letters()
    if model["type"] != "BPE" or entries[256:] != [m.replace(" ", "") for m in merges]:
        raise ValueError(f"{byte_level_path} is not a byte-level vocabulary in the order of its merges")
    with open(piece_path, "rb") as f:
        return TokenizerPair(tuple(bytes(letters[c] for c in e) for e in entries), f.read())


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every run, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def totals(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``edges``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])


class Ragged:
    """Arrays of different lengths in one."""

    def __init__(self, values, sizes, dtype=np.int32):
        self.sizes = np.fromiter(sizes, np.int64)
        self.values = np.fromiter(values, dtype, int(self.sizes.sum()))
        self.starts = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def of(cls, rows: list, dtype=np.int32) -> Ragged:
        return cls(chain.from_iterable(rows), map(len, rows), dtype)

    def take(self, rows: np.ndarray) -> np.ndarray:
        return self.values[spread(self.starts[rows], self.sizes[rows])]


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray,
             stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merges many token sequences at once, each from its places ``a`` and ``b`` until ``a``
    reaches ``stop``; ``ends`` are the bytes at which tokens end.

    Each step links token a to token b of every sequence that is left, at place a + b of the
    results, which no other link has: the linked token of A (-1: no link), and whether both
    end there."""
    linked = np.full(len(ends_a) + len(ends_b), -1, np.int32)
    cut = np.zeros(len(linked), bool)
    while len(a):
        left = ends_a[a] - ends_b[b]
        linked[a + b] = a
        cut[a + b] = left == 0
        a, b = a + (left <= 0), b + (left >= 0)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return linked, cut


@dataclass
class Alignment:
    """What a chunk's documents have in common with their two encodings. The arrays by document
    follow the chunk's order; ``word_pairs`` has the places in ``pairs`` of each word's links."""
    counts: dict[str, np.ndarray]
    groups: list[str]
    words: list[np.ndarray]
    pairs: np.ndarray
    uses: np.ndarray
    word_pairs: np.ndarray
    word_links: np.ndarray


class Aligner:
    """Both tokenizers and the bytes of their vocabularies, as a worker holds them."""

    def __init__(self, pair: TokenizerPair):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.a = Encoding("byte-level", pat_str=PARTS, special_tokens={},
                          mergeable_ranks={entry: i for i, entry in enumerate(pair.byte_level)})
        self.b = SentencePieceProcessor(model_proto=pair.pieces)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces):
            raise ValueError("the piece model has pieces that go on after a word")
        self.bytes_a = Ragged.of(pair.byte_level, np.uint8)
        self.bytes_b = Ragged.of([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i)
                                  or self.b.is_unknown(i) else p.replace(SPACE_MARK, " ").encode()
                                  for i, p in enumerate(pieces)], np.uint8)
        #: Ids as text, with the sign that follows: within a group, and at the end of its half.
        self.written = np.array([f"{i}{sign}" for n, signs in ((len(pair.byte_level), ",|"), (len(pieces), ",;"))
                                 for i in range(n) for sign in signs], object)

    def encode(self, words: list[str]) -> tuple[Ragged, Ragged, np.ndarray]:
        """Both encodings of each word with a space before it, and whether both spell it."""
        spaced = [f" {w}" for w in words]
        a = Ragged.of([*map(self.a.encode_ordinary, spaced)])
        b = Ragged.of([ids or [self.b.piece_to_id(SPACE_MARK)] for ids in self.b.encode(words, num_threads=1)])
        text = Ragged.of([w.encode() for w in spaced], np.uint8)
        right = np.ones(len(words), bool)
        for ids, surface in ((a, self.bytes_a), (b, self.bytes_b)):
            size = totals(surface.sizes[ids.values], np.append(ids.starts, len(ids.values)))
            right &= size == text.sizes
            same = np.flatnonzero(right)
            differ = surface.take(ids.take(same)) != text.take(same)
            right[np.repeat(same, text.sizes[same])[differ]] = False
        return a, b, right

    def align(self, texts: list[str]) -> Alignment:
        split = [WORD_END.split(t) if t else [] for t in texts]
        numbers = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        coded_a, coded_b, right = self.encode([*numbers])
        words = Ragged([*map(numbers.__getitem__, chain.from_iterable(split))], map(len, split))
        edges = np.append(words.starts, len(words.values))
        whole = totals(~right[words.values], edges) == 0  # documents that both tokenizers give back
        kept, sizes = words.take(np.flatnonzero(whole)), np.where(whole, words.sizes, 0)
        edges = np.append(0, np.cumsum(sizes))

        ids_a, ids_b = coded_a.take(kept), coded_b.take(kept)
        ends_a, ends_b = (np.cumsum(s.sizes[i]) for s, i in ((self.bytes_a, ids_a), (self.bytes_b, ids_b)))
        first_a, first_b = (np.append(0, np.cumsum(c.sizes[kept])) for c in (coded_a, coded_b))
        sections = -(-sizes // SECTION_WORDS)
        begins = spread(np.zeros_like(sections), sections) * SECTION_WORDS + np.repeat(edges[:-1], sections)
        linked, cut = lockstep(ends_a, ends_b, first_a[begins], first_b[begins], first_a[np.append(begins[1:], len(kept))])

        place = first_a + first_b
        links = linked >= 0
        pairs, uses, word_pairs, word_links = self.pair_uses(len(numbers), kept, place, linked, ids_a, ids_b)
        counts = {"n_a": np.diff(first_a[edges]), "n_b": np.diff(first_b[edges]),
                  "n_groups": totals(cut, place[edges]), "n_links": totals(links, place[edges])}
        return Alignment(counts, self.groups(ids_a, ids_b, linked, cut, place[edges]),
                         np.split(kept.astype(np.int32), edges[1:-1]), pairs, uses, word_pairs, word_links)

    @staticmethod
    def pair_uses(n_words: int, kept: np.ndarray, place: np.ndarray, linked: np.ndarray, ids_a: np.ndarray,
                  ids_b: np.ndarray) -> tuple[np.ndarray, ...]:
        """The pairs of ids that are linked and how often, and the pairs of each word's links, which
        are the same wherever the word stands."""
        seen = np.full(n_words, -1)
        seen[kept[::-1]] = np.arange(len(kept))[::-1]
        used = np.flatnonzero(seen >= 0)
        slots = spread(place[seen[used]], np.diff(place)[seen[used]])
        word = np.repeat(used, np.diff(place)[seen[used]])
        there = linked[slots] >= 0
        slots, word = slots[there], word[there]
        a = linked[slots]
        keys = ids_a[a].astype(np.int64) << 32 | ids_b[slots - a]
        pairs, found = np.unique(keys, return_inverse=True)
        often = np.bincount(kept, minlength=n_words)
        uses = np.bincount(found, often[word], len(pairs)).astype(np.int64)
        return pairs, uses, found.astype(np.int32), np.bincount(word, minlength=n_words).astype(np.int32)

    def groups(self, ids_a: np.ndarray, ids_b: np.ndarray, linked: np.ndarray, cut: np.ndarray,
               edges: np.ndarray) -> list[str]:
        """Each document's groups as text: ids of A, a bar, ids of B, with ``;`` between groups."""
        slots = np.flatnonzero(cut)
        last_a = linked[slots]
        last_b = slots - last_a
        sign = np.empty(len(ids_a) + len(ids_b), np.int64)
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        at_a = np.arange(len(ids_a)) + np.repeat(last_b + 1 - size_b, size_a)
        at_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, size_b)
        sign[at_a], sign[at_b] = 2 * ids_a.astype(np.int64), 2 * (ids_b.astype(np.int64) + len(self.bytes_a.sizes))
        sign[at_a[last_a]] += 1
        sign[at_b[last_b]] += 1
        written = self.written[sign].tolist()
        return ["".join(written[i:j])[:-1] for i, j in zip(edges, edges[1:])]


def in_chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK_BYTES) -> Iterator[pa.Table]:
    """The rows of all batches in tables of about ``most`` bytes of text."""
    held, size = [], 0
    for b in batches:
        done, reach = 0, np.cumsum(pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy(zero_copy_only=False))
        while done < len(reach):
            before = reach[done - 1] if done else 0
            end = min(int(np.searchsorted(reach, before + most - size)) + 1, len(reach))
            held.append(b.slice(done, end - done))
            size += int(reach[end - 1] - before)
            done = end
            if size >= most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
CHUNK_LISTS = {"pairs": "long", "uses": "long", "word_pairs": "int", "word_links": "int"}


def align(docs: DataFrame, pair: TokenizerPair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_a, n_b, n_groups, n_links, groups``, one row for each row of ``docs``: the number
    of tokens of each tokenizer, of groups and links, and the groups written out.

    Beside them stand columns, and a row without an id for each chunk, that
    ``with_link_counts`` needs."""
    rows = docs.select(F.col(id_col).alias("id"), F.encode(F.col(text_col), "UTF-8").alias("text"))
    kind = T.StructType([rows.schema["id"], *T.StructType.fromDDL(", ".join([
        *(f"{c} long" for c in COUNTS), "groups string, chunk long, words array<int>",
        *(f"{c} array<{t}>" for c, t in CHUNK_LISTS.items())]))])

    def run(batches):
        aligner = remembered("aligner", pair.build)
        for k, t in enumerate(in_chunks(batches)):
            found = aligner.align(decoded(t.column("text")))
            form = pa.schema([t.schema.field("id"), *((c, pa.int64()) for c in COUNTS), ("groups", pa.string()),
                              ("chunk", pa.int64()), ("words", pa.list_(pa.int32())),
                              *((c, pa.list_(pa.int64() if t == "long" else pa.int32())) for c, t in CHUNK_LISTS.items())])
            chunk = TaskContext.get().partitionId() << 32 | k
            documents = {"id": t.column("id"), **found.counts, "groups": found.groups, "chunk": np.full(len(t), chunk),
                         "words": found.words}
            whole = {"chunk": [chunk], **{c: [getattr(found, c)] for c in CHUNK_LISTS}}
            for columns, n in ((documents, len(t)), (whole, 1)):
                yield from pa.table({f.name: columns.get(f.name, pa.nulls(n, f.type)) for f in form}, form).to_batches()

    return rows.mapInArrow(run, kind).withColumnRenamed("id", id_col)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """The documents of ``align`` with ``n_best`` and ``count_sum``.

    A link counts as often as its two ids are linked in all documents; ``count_sum`` adds that up,
    and ``n_best`` are the links that no other id of A exceeds for their id of B. ``aligned``
    should be ``stored``, and may have lost or gained columns beside those it needs."""
    listed = aligned.where(F.col("pairs").isNotNull()).select("chunk", F.posexplode(F.arrays_zip("pairs", "uses")).alias("place", "x"))
    listed = listed.select("chunk", "place", F.col("x.pairs").alias("pair"), F.col("x.uses").alias("uses"))
    count = listed.groupBy("pair").agg(F.sum("uses").alias("count")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = count.groupBy("b").agg(F.max("count").alias("most"))
    count = count.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    back = listed.join(count, "pair").select(F.col("chunk").alias("of"), "place", "count", "best")
    left = aligned.drop("pairs", "uses")
    inner = {"chunk", "words", "word_pairs", "word_links"}
    kind = T.StructType([*(f for f in left.schema if f.name not in inner), *T.StructType.fromDDL("n_best long, count_sum long")])

    def add_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        is_chunk = pc.is_valid(rows.column("word_links"))
        chunk, documents = rows.filter(is_chunk), rows.filter(pc.invert(is_chunk))
        place = counts.column("place").to_numpy()
        pairs, links = (pc.list_flatten(chunk.column(c)).to_numpy() for c in ("word_pairs", "word_links"))
        words = pc.list_flatten(documents.column("words")).to_numpy()
        sizes = pc.list_value_length(documents.column("words")).to_numpy()
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            of_pair = np.empty(len(place), np.int64)
            of_pair[place] = counts.column(column).to_numpy()
            of_word = totals(of_pair[pairs], np.append(0, np.cumsum(links)))
            documents = documents.append_column(name, pa.array(totals(of_word[words], np.append(0, np.cumsum(sizes)))))
        return documents.select(kind.fieldNames())

    return left.groupBy("chunk").cogroup(back.groupBy("of")).applyInArrow(add_up, kind)
