"""Chat formatting with loss masks aligned by offsets.

A conversation is rendered whole, encoded once with character offsets, and the spans of
the assistant's texts are intersected with the token offsets by binary search. Turn marks
are tokens of their own, so no token reaches across the edge of a text.

Marks that occur inside a text are escaped with a backslash after ``<`` and read back by
taking it away. Null texts and roles count as empty. Turns are ordered by number, ties by
role and text; repeated rows are turns of their own. An empty text has no tokens.
"""

from __future__ import annotations

import os
import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.common import remembered

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
RENDERED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and where the texts to learn from stand in it."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made from."""
    return [(unescape(role), unescape(text)) for role, text in RENDERED.findall(formatted)]


@dataclass(frozen=True)
class ChatTokenizer:
    """A byte-level tokenizer file's content; each worker builds the tokenizer once."""
    name: str
    content: str

    def build(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import AddedToken, Tokenizer, processors

        t = Tokenizer.from_str(self.content)
        t.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets include leading spaces
        t.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
        return t


def load_tokenizer(path: str) -> ChatTokenizer:
    with open(path, encoding="utf-8") as f:
        return ChatTokenizer(path, f.read())


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens (rows of start and end, in order) lie in one of the spans."""
    mask = np.zeros(len(offsets), bool)
    for start, end in spans:
        first, last = np.searchsorted(offsets[:, 0], [start, end])
        mask[first:last] = True
    return mask


def masked_texts(formatted: str, offsets: np.ndarray, mask: np.ndarray) -> list[str]:
    """What the masked tokens say: one text for each run of them."""
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False].astype(np.int8)))
    return [unescape(formatted[offsets[a, 0]:offsets[b - 1, 1]]) for a, b in zip(edges[::2], edges[1::2])]


FORMATTED = [T.StructField("formatted", T.StringType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
             T.StructField("starts", T.ArrayType(T.IntegerType())), T.StructField("ends", T.ArrayType(T.IntegerType())),
             T.StructField("learned", T.ArrayType(T.BooleanType()))]


def format_conversations(turns: DataFrame, tokenizer: ChatTokenizer, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, the ``formatted`` string, and for each token its
    ``ids``, ``starts``, ``ends`` (code points) and whether it is ``learned``."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches):
        t = remembered(f"tokenizer {tokenizer.name}", tokenizer.build)
        kinds = [pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
        for b in batches:
            columns = [[] for _ in FORMATTED]
            for rows in b.column("turns"):
                formatted, spans = render([(r["role"].as_py(), r["text"].as_py()) for r in rows])
                found = t.encode(formatted, add_special_tokens=False)
                offsets = np.array(found.offsets, np.int32).reshape(-1, 2)
                for column, value in zip(columns, (formatted, np.array(found.ids, np.int32), offsets[:, 0].copy(),
                                                   offsets[:, 1].copy(), loss_mask(offsets, spans))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([b.column("id"), *map(pa.array, columns, kinds)],
                                             ["id", *(f.name for f in FORMATTED)])

    return whole.mapInArrow(run, T.StructType([whole.schema["id"], *FORMATTED])).withColumnRenamed("id", id_col)


def digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Reads conversations back from ``format_conversations``: number and digest of their
    turns, and length and digest of the text that the loss mask covers."""
    from hashlib import sha256

    columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = T.StructType([formatted.schema[id_col], *[
        T.StructField(c, T.StringType() if c.endswith("sha256") else T.LongType()) for c in columns]])

    def run(batches):
        for b in batches:
            out = [[] for _ in columns]
            for text, starts, ends, mask in zip(*(b.column(c) for c in ("formatted", "starts", "ends", "learned"))):
                text = text.as_py()
                turns = read_turns(text)
                offsets = np.stack([np.array(starts.as_py(), int), np.array(ends.as_py(), int)], axis=1)
                loss = "".join(masked_texts(text, offsets, np.array(mask.as_py(), bool)))
                said = "".join(f"{role}\n{said}\n" for role, said in turns)
                for column, value in zip(out, (len(turns), sha256(said.encode()).hexdigest(), len(loss),
                                               sha256(loss.encode()).hexdigest(), len(text))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([b.column(id_col), *map(pa.array, out)], [id_col, *columns])

    return formatted.mapInArrow(run, kind)
