"""Case-file XML parsing, the one step Spark's built-ins cannot express.

``from_xml`` keeps inline markup as literal text, keeps only the last of repeated
elements and cannot honour a file's declared encoding, so each file is parsed by the
standard library's expat parser inside a Python UDF. Expat decodes by
the XML declaration (UTF-8 by default, byte-order mark allowed), normalizes line ends
to LF, resolves the predefined entities and rejects anything not well formed.

The UDF takes one file at a time, not an Arrow batch: a batch is thousands of whole files, whose
bytes and texts a worker would hold all at once.
"""

from __future__ import annotations

import codecs
import html
import re
import sys
import xml.etree.ElementTree as ET

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CASE_XML = T.StructType([
    T.StructField("corrupt", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("austlii", T.StringType()),
    T.StructField("catchphrases", T.ArrayType(T.StringType())),
    T.StructField("sentences", T.ArrayType(T.StringType())),
    T.StructField("has_name", T.BooleanType()),
    T.StructField("has_austlii", T.BooleanType()),
    T.StructField("has_catchphrases", T.BooleanType()),
    T.StructField("has_sentences", T.BooleanType()),
])

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECLARED = re.compile(rb"""<\?xml[^>]*?encoding\s*=\s*["']([A-Za-z0-9._-]+)["'][^>]*\?>""")

_CORRUPT = {"corrupt": True, "name": None, "austlii": None, "catchphrases": None, "sentences": None,
            "has_name": None, "has_austlii": None, "has_catchphrases": None, "has_sentences": None}


def _text(element: ET.Element) -> str:
    """All descendant text in document order; inline tags dropped, their text kept."""
    return "".join(element.itertext())


def _parse(content: bytes) -> ET.Element:
    """Expat reads single-byte encodings and Unicode itself; for the others the text is
    decoded by the declared codec first."""
    try:
        return ET.fromstring(content)
    except (ValueError, LookupError):  # not a ParseError: an encoding that expat cannot read
        declared = _DECLARED.match(content)
        if not declared:
            raise
        return ET.fromstring(content.decode(declared[1].decode("ascii")))


def parse_case_document(content: bytes | None) -> dict:
    """Root children ``name`` and ``AustLII`` (texts concatenated) and the texts of
    ``catchphrases/catchphrase`` and ``sentences/sentence`` in order."""
    if content is None or len(content) == 0:
        return dict(_CORRUPT)
    try:
        root = _parse(bytes(content))
    except (ET.ParseError, ValueError, LookupError):
        return dict(_CORRUPT)
    names = root.findall("name")
    urls = root.findall("AustLII")
    return {
        "corrupt": False,
        "name": "".join(_text(e) for e in names),
        "austlii": "".join(_text(e) for e in urls),
        "catchphrases": [_text(e) for e in root.findall("catchphrases/catchphrase")],
        "sentences": [_text(e) for e in root.findall("sentences/sentence")],
        "has_name": bool(names),
        "has_austlii": bool(urls),
        "has_catchphrases": root.find("catchphrases") is not None,
        "has_sentences": root.find("sentences") is not None,
    }


# Declared non-deterministic only so the optimizer never copies the call (for example
# into a filter pushed below an exchange): each file is parsed exactly once per plan.
_parse_udf = F.udf(parse_case_document, CASE_XML, useArrow=False).asNondeterministic()


def parse_case_xml(content: Column) -> Column:
    """Parsed fields of a case file's bytes as a struct (see ``CASE_XML``)."""
    return _parse_udf(content)


SALVAGED_XML = T.StructType([f for f in CASE_XML if f.name in ("name", "austlii", "catchphrases", "sentences")])

# Tags of the case layout; an element without its end tag ends where the next tag begins.
_LAYOUT_TAG = re.compile(r"<(/?)(name|AustLII|catchphrases|catchphrase|sentences|sentence|case)(?:\s[^>]*?)?(/?)>")
_INLINE_TAG = re.compile(r"<(?:[/!?\w][^>]*>?|$)")
_REFERENCE = re.compile(r"&(?:#\d+|#[xX][0-9A-Fa-f]+|[A-Za-z]\w*);")


def _as_windows_1252(error: UnicodeDecodeError) -> tuple[str, int]:
    """Reads bytes that the encoding does not allow as Windows-1252, or Latin-1 where that
    has no character; a character cut off by the end of the file is dropped."""
    if error.reason == "unexpected end of data":
        return "", error.end
    bad = error.object[error.start:error.end]
    return "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in bad), error.end


def decode_leniently(content: bytes) -> str:
    """The file's text by its byte-order mark or declaration, UTF-8 if it has neither.
    Never fails: see ``_as_windows_1252`` for bytes that do not fit."""
    codecs.register_error("as_windows_1252", _as_windows_1252)
    if content[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE):
        return content.decode("utf-16", "as_windows_1252")
    content = content.removeprefix(codecs.BOM_UTF8)
    declared = _DECLARED.match(content)
    try:
        return content.decode(declared[1].decode("ascii") if declared else "utf-8", "as_windows_1252")
    except (LookupError, ValueError):  # no such encoding, or not one of this text
        return content.decode("utf-8", "as_windows_1252")


def _plain(body: str) -> str:
    """Inline tags dropped, line ends as LF, character references resolved once."""
    body = re.sub(r"\r\n?", "\n", _INLINE_TAG.sub("", body))
    return _REFERENCE.sub(lambda m: html.unescape(m[0]), body)


def salvage_case_document(content: bytes) -> dict:
    """Whatever fields a truncated or malformed file still holds."""
    found: dict[str, list[str]] = {}
    parts = _LAYOUT_TAG.split(decode_leniently(bytes(content)))
    for closing, tag, empty, body in zip(parts[1::4], parts[2::4], parts[3::4], parts[4::4]):
        if not closing and not empty:
            found.setdefault(tag, []).append(_plain(body))
    return {"name": "".join(found.get("name", [])), "austlii": "".join(found.get("AustLII", [])),
            "catchphrases": found.get("catchphrase", []), "sentences": found.get("sentence", [])}


_salvage_udf = F.udf(salvage_case_document, SALVAGED_XML, useArrow=False).asNondeterministic()


def salvage_case_xml(content: Column) -> Column:
    """Salvaged fields of a broken case file's bytes as a struct (see ``SALVAGED_XML``)."""
    return _salvage_udf(content)
