"""SentencePiece encoding and decoding of merge-type (BPE) models, by backtracking.

A text's encoding is the one sequence of pieces in which every two neighbours are
compatible: merging their characters anew, best score first, gives the same two pieces.
So the encoder takes the longest piece at each position (all matches come from one
Aho-Corasick pass), checks it against its left neighbour by re-merging the two, tries
shorter pieces, steps back where none fits, and marks the position as failed in a
bitfield so that it is never tried twice.

No piece has a space mark after another character, a line break, or certain signs after
a letter. No merge crosses such places, so a text falls into words and signs that are
encoded on their own and remembered by the worker.

Null texts count as empty; an empty text has no pieces. Any text decodes to itself, but
for the space mark U+2581, which becomes a space. Rows never interact.
"""

from __future__ import annotations

import codecs
import re
import sys
from array import array
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.common import decoded, remembered

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE_MARK = "▁"
NEVER = float("-inf")
MAX_REMEMBERED = 150_000       # words, and pairs of pieces, that a worker remembers
MAX_REMEMBERED_CHARS = 40      # longer words are encoded each time
ROWS = 500                     # texts held in memory at once


@dataclass(frozen=True)
class PieceModel:
    """What encoding needs of a model file; small enough to travel with each task."""
    name: str
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    normal: frozenset[int]
    byte_ids: tuple[int, ...]
    unknown_id: int
    unknown_text: str
    begin_id: int
    end_id: int

    @cached_property
    def word(self) -> re.Pattern:
        """Matches the stretches of a text that no merge leaves."""
        after_letter = {b for i in self.normal for a, b in zip(self.pieces[i], self.pieces[i][1:]) if a.isalpha()}
        single = {p for p in self.pieces if len(p) == 1}
        signs = {p for p in single if not p.isalnum() and p not in after_letter}
        stop = re.escape("".join(sorted(signs | {SPACE_MARK, "\n"})))
        numbers = "".join(sorted(p for p in single if p.isalnum() and not p.isalpha()))
        return re.compile(rf"{SPACE_MARK}*[^\W_{numbers}]+(?=[{stop}]|$)|{SPACE_MARK}*[^{SPACE_MARK}\n]+"
                          rf"|{SPACE_MARK}+|\n")

    @cached_property
    def sizes(self) -> list[int]:
        return [len(p) for p in self.pieces]


def load_model(path: str) -> PieceModel:
    """Reads a model file on the driver.

    Only merge-type models with byte fallback, a leading space mark and no text
    normalization are supported; any other raises ``ValueError``."""
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as f:
        raw = f.read()
    m = sentencepiece_model_pb2.ModelProto()
    m.ParseFromString(raw)
    kinds = [p.type for p in m.pieces]
    piece = sentencepiece_model_pb2.ModelProto.SentencePiece
    norm, train = m.normalizer_spec, m.trainer_spec
    normal = frozenset(i for i, k in enumerate(kinds) if k == piece.NORMAL)
    single = {m.pieces[i].piece for i in normal if len(m.pieces[i].piece) == 1}
    supported = (train.model_type == sentencepiece_model_pb2.TrainerSpec.BPE and train.byte_fallback
                 and not train.treat_whitespace_as_suffix and norm.add_dummy_prefix and norm.escape_whitespaces
                 and not norm.remove_extra_whitespaces and not norm.precompiled_charsmap
                 and piece.USER_DEFINED not in kinds and piece.UNUSED not in kinds
                 and all(single.issuperset(m.pieces[i].piece) for i in normal) and "\n" not in single
                 and not any(SPACE_MARK in m.pieces[i].piece.lstrip(SPACE_MARK) for i in normal))
    if not supported:
        raise ValueError(f"{path} is not a merge-type model with byte fallback and plain text")
    by_value = {m.pieces[i].piece: i for i, k in enumerate(kinds) if k == piece.BYTE}
    return PieceModel(f"{path}:{len(raw)}", tuple(p.piece for p in m.pieces), tuple(p.score for p in m.pieces), normal,
                      tuple(by_value[f"<0x{b:02X}>"] for b in range(256)), kinds.index(piece.UNKNOWN),
                      train.unk_surface, train.bos_id, train.eos_id)


class Encoder(dict):
    """Maps a word to the bytes of its piece ids (32 bits each, in the machine's order)."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.scores = {model.pieces[i]: model.scores[i] for i in model.normal}
        self.matcher = ahocorasick.Automaton()
        ids = {model.pieces[i]: i for i in model.normal}
        for text, i in ids.items():
            self.matcher.add_word(text, i)
        self.matcher.make_automaton()
        #: For each piece, the longest other piece that it starts with.
        self.shorter = {i: next((ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in ids), None)
                        for text, i in ids.items()}
        self.built: dict[int, list | None] = {}
        self.pairs: dict[int, bool] = {}

    def merges(self, piece: int) -> list[tuple[float, str, str]] | None:
        """The merges that build a piece from its characters: best score first, leftmost
        among equals. Each with its score and the outermost parts it leaves. None if the
        merge rule never yields the piece."""
        if piece not in self.built:
            parts, steps = list(self.model.pieces[piece]), []
            while len(parts) > 1:
                best, at = NEVER, -1
                for i in range(len(parts) - 1):
                    score = self.scores.get(parts[i] + parts[i + 1], NEVER)
                    if score > best:
                        best, at = score, i
                if at < 0:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                steps.append((best, parts[0], parts[-1]))
            self.built[piece] = [*steps, (NEVER, "", "")] if len(parts) == 1 else None
        return self.built[piece]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces anew gives the two pieces.

        Runs the merges of both in the order of the merge rule and watches the two parts
        that meet: as soon as joining them comes first, the pieces cannot stand together."""
        a, b, scores = self.merges(left), self.merges(right), self.scores
        if a is None or b is None:
            return False
        i = j = 0
        x, y = self.model.pieces[left][-1], self.model.pieces[right][0]
        while True:
            across, in_a, in_b = scores.get(x + y, NEVER), a[i][0], b[j][0]
            if across > in_a and across >= in_b:
                return False
            if in_a >= in_b:
                if in_a == NEVER:
                    return True
                x = a[i][2]
                i += 1
            else:
                y = b[j][1]
                j += 1

    def compatible(self, left: int | None, right: int) -> bool:
        """``stay_apart``, remembered. A piece after a character without one (None), or at
        the start of a word, only has to be buildable."""
        if left is None:
            return self.merges(right) is not None
        known = self.pairs.get(left << 32 | right)
        if known is None:
            if len(self.pairs) >= MAX_REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left << 32 | right] = self.stay_apart(left, right)
        return known

    def longest(self, word: str, at: int) -> int | None:
        """The longest piece that starts at a position; None if no piece has its character."""
        for last, piece in self.matcher.iter_long(word, at):
            return piece if last + 1 - len(self.model.pieces[piece]) == at else None
        return None

    def split(self, word: str) -> list[int | None]:
        """The pieces of a word; None stands for a character that no piece has."""
        sizes, found, at, before = self.model.sizes, [], 0, None
        for last, piece in self.matcher.iter_long(word):  # as long as the longest pieces fit, take them
            if at + sizes[piece] != last + 1 or not self.compatible(before, piece):
                break
            found.append(piece)
            at, before = last + 1, piece
        if at == len(word):
            return found
        failed = bytearray(len(word) // 8 + 1)  # a bit for each position from which the rest can't be split
        piece = self.longest(word, at)
        while at < len(word):
            before = found[-1] if found else None
            if piece is None and word[at] not in self.scores:
                found.append(None)
                at += 1
                piece = self.longest(word, at) if at < len(word) else None
                continue
            while piece is not None:
                end = at + sizes[piece]
                if not failed[end >> 3] >> (end & 7) & 1 and self.compatible(before, piece):
                    break
                piece = self.shorter[piece]
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= sizes[piece]
            else:
                found.append(piece)
                at = end
                piece = self.longest(word, at) if at < len(word) else None
        return found

    def __missing__(self, word: str) -> bytes:
        ids, at = array("I"), 0
        for piece in self.split(word):
            if piece is None:
                ids.extend([self.model.byte_ids[b] for b in word[at].encode()])
                at += 1
            else:
                ids.append(piece)
                at += self.model.sizes[piece]
        coded = ids.tobytes()
        if len(word) <= MAX_REMEMBERED_CHARS:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[word] = coded
        return coded

    def encode(self, text: str, ends: bool = False) -> np.ndarray:
        """The piece ids of a text, between begin and end ids if ``ends``."""
        words = self.model.word.findall(SPACE_MARK + text.replace(" ", SPACE_MARK)) if text else []
        coded = b"".join(map(self.__getitem__, words))
        if ends:
            coded = array("I", [self.model.begin_id]).tobytes() + coded + array("I", [self.model.end_id]).tobytes()
        return np.frombuffer(coded, np.uint32)


def _each_byte(error: UnicodeDecodeError):
    return "�" * (error.end - error.start), error.end


codecs.register_error("each_byte", _each_byte)


class Decoder:
    """Turns piece ids back into text; each byte that is not UTF-8 becomes U+FFFD."""

    def __init__(self, model: PieceModel):
        self.surface = [model.pieces[i].replace(SPACE_MARK, " ").encode() if i in model.normal else b""
                        for i in range(len(model.pieces))]
        for b, i in enumerate(model.byte_ids):
            self.surface[i] = bytes([b])
        self.surface[model.unknown_id] = model.unknown_text.encode()
        self.spaced = {i for i in model.normal if model.pieces[i].startswith(SPACE_MARK)}
        codecs.register_error("each_byte", _each_byte)

    def decode(self, ids) -> str:
        ids = ids.tolist() if isinstance(ids, np.ndarray) else list(ids)
        text = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if self.surface[i]), None)
        return text[first in self.spaced:].decode("utf-8", "each_byte")


def encoder(model: PieceModel) -> Encoder:
    """The worker's encoder of this model, with what it has learned so far."""
    return remembered(f"encoder {model.name}", lambda: Encoder(model))


def encode_texts(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text",
                 ends: bool = True) -> DataFrame:
    """``id_col, ids``: the piece ids of every row's whole text, as an integer array."""
    rows = docs.select(F.col(id_col).alias("id"), F.encode(F.col(text_col), "UTF-8").alias("text"))

    def run(batches):
        enc = encoder(model)
        for b in (whole.slice(k, ROWS) for whole in batches for k in range(0, len(whole), ROWS)):
            coded = [enc.encode(t, ends) for t in decoded(b.column("text"))]
            sizes = np.cumsum([0, *map(len, coded)], dtype=np.int32)
            values = pa.array(np.concatenate([np.empty(0, np.uint32), *coded]).view(np.int32))
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.ListArray.from_arrays(pa.array(sizes), values)],
                                             ["id", "ids"])

    kind = T.StructType([rows.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(run, kind).select(F.col("id").alias(id_col), "ids")
