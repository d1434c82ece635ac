"""Finds credentials in text: known shapes, and literals assigned to sensitive names.

Three fixed patterns find a key word followed by a value, access key ids, and long runs
of hexadecimal digits. Beside them, the text is read as source or configuration code:
every assignment (``name = "literal"``, ``name: literal``, ``name => literal``, with an
optional type) yields a name and a literal. Strings may have prefixes (``b"..."``) or triple
quotes and stand in lists; strings joined by ``+`` are one literal. Constants are followed, so in
``BASE = "k3y..."; password = BASE + SALT`` the literal of ``BASE`` counts as a password,
whichever of the two comes first. A literal is scored by how sensitive
its names are and by how random it looks, and a high score adds a span.

Null texts count as empty and have no spans. Positions are code points, the end
exclusive. Rows never interact.
"""

from __future__ import annotations

import math
import re
import sys
from bisect import bisect_left
from collections import Counter, defaultdict
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.llm.common import decoded

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# A name and an assignment sign; then come strings, references and bare values.
ASSIGNMENT = re.compile(r"""(?P<name>[A-Za-z_][\w.-]{0,80})["'\]]{0,2}[ \t]*"""
                        r"""(?::[ \t]*[A-Za-z_][\w.\[\]]*[ \t]*=|=>|:=|[:=])(?![=>])[ \t]*""")
STRING = re.compile(r"""(?:[bfruBFRU]{1,2}(?=["']))?(?:(?P<quotes>\"{3}|'{3})(?P<long>(?:[^\\]|\\.)*?)(?P=quotes)"""
                    r"""|"(?P<double>(?:[^"\\\n]|\\.)*)"|'(?P<single>(?:[^'\\\n]|\\.)*)')""", re.DOTALL)
BARE = re.compile(r"""[^\s"',;(){}\[\]<>]+""")
OPENING = re.compile(r"(?:[\[({]\s*)*")
JOINT = re.compile(r"[ \t]*\+[ \t]*")
JOINT_IN_LIST = re.compile(r"\s*(?:\+|(,)|(?=[\"'bfruBFRU]))\s*")
KEY = re.compile(r"\s*:")
REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.]*)\}?")

# How much a part of a name says that its value is a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.8, "bearer": 0.8, "apikey": 1.0, "key": 0.5, "auth": 0.5, "private": 0.4,
    "access": 0.3, "api": 0.3, "client": 0.1, "signing": 0.4, "encryption": 0.4,
    "passwords": 1.0, "secrets": 0.9, "tokens": 0.6, "keys": 0.4,
}
PLACEHOLDERS = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|todo|changeme|change_me|example|placeholder|"
                          r"your[\w-]*|<.*>|\$\{.*\}|%.*%)$")


class Span(NamedTuple):
    """``start`` to ``end`` is the whole find; the credential itself begins at ``value``."""
    kind: str
    start: int
    end: int
    value: int


def name_weight(name: str) -> float:
    """Sensitivity of a name, from its parts in snake, kebab, dotted or camel case."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    return min(1.5, sum(SENSITIVE.get(p.lower(), 0.0) for p in dict.fromkeys(parts)))


def randomness(literal: str) -> float:
    """0 to 1: entropy per character against that of 16 equally frequent ones, with a
    bonus for mixed letters and digits."""
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    mixed = any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)
    return min(1.0, entropy / 4 * (1.0 if mixed else 0.6))


class Assignment(NamedTuple):
    """A name and its literal, which may be a ``reference`` to another name."""
    name: str
    literal: str
    start: int
    end: int
    reference: str | None


def values(name: str, text: str, at: int) -> tuple[list[Assignment], int]:
    """What a name is given from a place on: literals, each of strings joined by ``+``, and references;
    and where to look for the next name."""
    out, joined = [], []
    inside = OPENING.match(text, at)
    at, after = inside.end(), None

    def end_literal():
        if literal := "".join(part for part, _, _ in joined):
            out.append(Assignment(name, literal, joined[0][1], joined[-1][2], None))
        joined.clear()

    while True:
        if m := STRING.match(text, at):
            part = m.lastgroup
            if inside[0] and KEY.match(text, m.end()):
                break
            literal = m[part].strip() if part == "long" else m[part]
            start = m.start(part) + (m[part].find(literal) if part == "long" else 0)
            joined.append((literal, start, start + len(literal)))
        elif m := BARE.match(text, at):
            end_literal()
            after = at if after is None else after  # a name within may be given a value itself
            literal, ref = m[0].rstrip(".:!?"), REFERENCE.fullmatch(m[0])
            if literal or ref:
                out.append(Assignment(name, literal, at, at + len(literal), ref and ref[1]))
        else:
            break
        at = m.end()
        joint = (JOINT_IN_LIST if inside[0] else JOINT).match(text, at)
        if not joint:
            break
        if inside[0] and joint[1]:
            end_literal()
        at = joint.end()
    end_literal()
    return out, at if after is None else after


def assignments(text: str) -> list[Assignment]:
    out, head = [], ASSIGNMENT.search(text)
    while head:
        found, at = values(head["name"], text, head.end())
        out += found
        head = ASSIGNMENT.search(text, max(at, head.end()))
    names = {a.name for a in out}
    split = []
    for a in out:  # names joined without spaces; other values may hold a plus sign
        parts = a.literal.split("+")
        if len(parts) > 1 and a.reference is None and names.issuperset(parts):
            split += [a._replace(literal=part, reference=part) for part in parts]
        else:
            split.append(a)
    return split


def reached(sources, edges: list[list[int]]) -> dict[int, int]:
    """Every node that the sources lead to, with the first source that does."""
    first = {}
    for source in sources:
        ahead = [source]
        while ahead:
            if (node := ahead.pop()) not in first:
                first[node] = source
                ahead += edges[node]
    return first


def assigned_literals(text: str) -> list[tuple[float, str, int, int]]:
    """Each assigned literal with the weight of the most sensitive name that it reaches, and
    where it stands.

    A reference means the last value that its name had before, and all later ones, as a
    function may run after the lines below it. One that leads to no literal is a literal."""
    found = assignments(text)
    n, places = len(found), defaultdict(list)
    for k, a in enumerate(found):
        places[a.name].append(k)
    # Node k is an assignment; node n + k stands for it and all later ones of its name.
    edges = [[] for _ in range(2 * n)]
    for same in places.values():
        for k, later in zip(same, [*same[1:], None]):
            edges[n + k] = [k] if later is None else [k, n + later]
    for k, a in enumerate(found):
        if a.reference in places:
            same = places[a.reference]
            edges[k] = [n + same[max(bisect_left(same, k) - 1, 0)]]
    back = [[] for _ in edges]
    for k, ahead in enumerate(edges):
        for other in ahead:
            back[other].append(k)
    followed = reached([k for k in range(n) if not edges[k]], back)
    weights = [name_weight(a.name) for a in found]
    heaviest = reached(sorted(range(n), key=lambda k: -weights[k]), edges)
    return [(weights[heaviest[k]], a.literal, a.start, a.end) for k, a in enumerate(found)
            if a.literal and (not edges[k] or k not in followed)]


def find_secrets(text: str, min_score: float = 1.2, min_length: int = 6) -> list[Span]:
    """All spans by start, then by kind in the order of ``KINDS``."""
    spans = []
    signs = "=" in text or ":" in text
    if signs:
        spans += [Span("assign", m.start(), m.end(), m.start(1)) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [Span("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [Span("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    for weight, literal, start, end in assigned_literals(text) if signs else []:
        if (weight and len(literal) >= min_length and " " not in literal and not PLACEHOLDERS.match(literal)
                and weight + randomness(literal) >= min_score):
            spans.append(Span("literal", start, end, start))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redacted(text: str, mark: str = "[SECRET]") -> str:
    """The text with each credential replaced by ``mark``; overlapping ones become one."""
    out, at = [], 0
    for value, end in sorted((s.value, s.end) for s in find_secrets(text)):
        if value >= at:
            out += [text[at:value], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), *[
    T.StructField(name, T.LongType()) for name in ("start", "end", "value")]]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``spans``, an array of kind, start, end, value."""
    rows = docs.select(F.col(id_col).alias("id"), F.encode(F.col(text_col), "UTF-8").alias("text"))

    def run(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), *[(n, pa.int64()) for n in ("start", "end", "value")]]))
        for b in batches:
            spans = [[s._asdict() for s in find_secrets(t)] for t in decoded(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(spans, kind)], ["id", "spans"])

    found = rows.mapInArrow(run, T.StructType([rows.schema["id"], T.StructField("spans", SPANS)]))
    return found.select(F.col("id").alias(id_col), "spans")


def _redact_batch(texts: pd.Series) -> pd.Series:
    return texts.map(redacted, na_action="ignore")


def redact(text: Column) -> Column:
    """The text column with credentials replaced; null stays null."""
    return F.pandas_udf(_redact_batch, T.StringType())(text)
