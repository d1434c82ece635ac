"""A plain-Python build of the case index, row by row, to check the Spark jobs against.

It shares only the standard XML parser with the library; winners, cleaning, tokens and
entity matching are written out here independently.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import regex

WORD = regex.compile(r"[\p{L}\p{N}]+")
CONTROL = regex.compile(r"[\x00-\x1f]")
BUCKETS = ["PERSON", "LOCATION", "ORGANIZATION"]


def bucket(label):
    if label is None:
        return None
    for b in BUCKETS:
        if b in label:
            return b
    return None


def parse(content):
    if not content:
        return None
    try:
        root = ET.fromstring(bytes(content))
    except Exception:
        return None
    def text(e):
        return "".join(e.itertext())
    return {
        "name": "".join(text(e) for e in root.findall("name")),
        "austlii": "".join(text(e) for e in root.findall("AustLII")),
        "catchphrases": [text(e) for e in root.findall("catchphrases/catchphrase")],
        "sentences": [text(e) for e in root.findall("sentences/sentence")],
    }


def clean(raw):
    return {
        "name": raw["name"],
        "austlii": CONTROL.sub("", raw["austlii"]),
        "catchphrases": "".join(CONTROL.sub("", c) + " " for c in raw["catchphrases"]),
        "sentences": "".join(CONTROL.sub("", s) for s in raw["sentences"]),
    }


def winners(case_rows):
    """case_rows: (path, batch_day, content) -> {id: (path, batch_day, raw)} for the winners."""
    best = {}
    for path, day, content in case_rows:
        name = path.rsplit("/", 1)[-1]
        if not name.endswith(".xml"):
            continue
        raw = parse(content)
        if raw is None:
            continue
        doc_id = name[:-4]
        key = (day, path)
        if doc_id not in best or key > best[doc_id][0]:
            best[doc_id] = (key, raw)
    return {i: (k[1], k[0], raw) for i, (k, raw) in best.items()}


def case_index(case_rows, gazetteer_rows):
    """-> {id: dict of the eight fields}"""
    entities = {}
    for token, label in gazetteer_rows:
        b = bucket(label)
        if token is not None and b is not None:
            entities.setdefault(token, set()).add(b)
    out = {}
    for doc_id, (_path, _day, raw) in winners(case_rows).items():
        doc = clean(raw)
        found = {b: set() for b in BUCKETS}
        for f in ("catchphrases", "sentences"):
            for tok in WORD.findall(doc[f]):
                for b in entities.get(tok, ()):
                    found[b].add(tok)
        out[doc_id] = {"id": doc_id, "austlii": doc["austlii"], "name": doc["name"],
                       "catchphrases": doc["catchphrases"], "sentences": doc["sentences"],
                       "person": sorted(found["PERSON"]), "location": sorted(found["LOCATION"]),
                       "organization": sorted(found["ORGANIZATION"])}
    return out


def taken(case_rows):
    for path, day, content in case_rows:
        name = path.rsplit("/", 1)[-1]
        if name.endswith(".xml"):
            yield path, day, content, name[:-4]


def ingest_report(case_rows):
    """-> {path: (id, status)}"""
    rows = list(taken(case_rows))
    win = {i: w[0] for i, w in winners(case_rows).items()}
    out = {}
    for path, _day, content, doc_id in rows:
        if parse(content) is None:
            out[path] = (doc_id, "corrupt")
        else:
            out[path] = (doc_id, "indexed" if win.get(doc_id) == path else "superseded")
    return out


def completeness(case_rows):
    """-> {day: [files, taken, corrupt, missing name, austlii, catchphrases, sentences]}"""
    out = {}
    for path, day, content in case_rows:
        row = out.setdefault(day, [0] * 7)
        row[0] += 1
        if not path.rsplit("/", 1)[-1].endswith(".xml"):
            continue
        row[1] += 1
        try:
            root = ET.fromstring(bytes(content)) if content else None
        except Exception:
            root = None
        if root is None:
            row[2] += 1
            continue
        for k, tag in enumerate(["name", "AustLII", "catchphrases", "sentences"], start=3):
            row[k] += 1 if root.find(tag) is None else 0
    return out


def catchphrase_frequency(case_rows):
    docs, occ = {}, {}
    for doc_id, (_p, _d, raw) in winners(case_rows).items():
        for c in raw["catchphrases"]:
            c = CONTROL.sub("", c)
            docs.setdefault(c, set()).add(doc_id)
            occ[c] = occ.get(c, 0) + 1
    return {c: (len(ids), occ[c]) for c, ids in docs.items()}


def phrase_index(case_rows, n=4, min_count=5):
    counts, ids = {}, {}
    for doc_id, (_p, _d, raw) in winners(case_rows).items():
        for s in raw["sentences"]:
            toks = [t for t in regex.split(r"[ \t\n\r\f]+", CONTROL.sub("", s)) if t]
            for i in range(len(toks) - n + 1):
                g = " ".join(toks[i:i + n])
                counts[g] = counts.get(g, 0) + 1
                ids.setdefault(g, set()).add(doc_id)
    return {g: (c, sorted(ids[g])) for g, c in counts.items() if c >= min_count}


def tagged_tokens(case_rows, gazetteer_rows):
    """-> set of (id, field, position, token, bucket)"""
    entities = {}
    for token, label in gazetteer_rows:
        b = bucket(label)
        if token is not None and b is not None:
            entities.setdefault(token, set()).add(b)
    out = set()
    for doc_id, (_p, _d, raw) in winners(case_rows).items():
        doc = clean(raw)
        for f in ("catchphrases", "sentences"):
            for pos, tok in enumerate(WORD.findall(doc[f]), start=1):
                for b in entities.get(tok, ()):
                    out.add((doc_id, f, pos, tok, b))
    return out
