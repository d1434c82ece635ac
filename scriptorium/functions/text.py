"""Text column functions: tokens, n-grams, index terms and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that separates tokens: space, tab, LF, CR and form feed. No-break
# spaces and vertical tabs stay inside tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Index terms and entity tokens: maximal runs of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# Characters U+0000 to U+001F, deleted from stored case text.
CONTROL_PATTERN = r"[\x00-\x1F]"

# Line breaks of multi-line text: CRLF, CR or LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def tokenize(line: Column) -> Column:
    """Tokens of a line in order; blank lines give an empty array, never empty tokens."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def word_runs(text: Column) -> Column:
    """Maximal runs of letters and digits, case kept."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def index_terms(text: Column) -> Column:
    """Search terms: letter/digit runs of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def ngrams(tokens: Column, n: int) -> Column:
    """All ``size - n + 1`` overlapping n-grams of a token array, each joined by one space.

    Arrays shorter than ``n`` give an empty array (``sequence`` would otherwise count down).
    """
    if n < 1:
        raise ValueError(f"n-gram order must be at least 1, got {n}")
    starts = F.sequence(F.lit(1), F.size(tokens) - F.lit(n - 1))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))
    return F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>"))


def split_lines(text: Column) -> Column:
    """Lines of a multi-line text, split at CRLF, CR or LF (trailing empty line kept)."""
    return F.split(text, LINE_BREAK_PATTERN, -1)


def strip_control_chars(text: Column) -> Column:
    """Deletes characters U+0000 to U+001F, so a line break inside a value joins its halves."""
    return F.regexp_replace(text, CONTROL_PATTERN, "")


def join_catchphrases(phrases: Column) -> Column:
    """Cleaned phrases, each followed by one space, concatenated ('' for none)."""
    return F.array_join(F.transform(F.coalesce(phrases, F.array().cast("array<string>")),
                                    lambda p: F.concat(strip_control_chars(p), F.lit(" "))), "")


def join_sentences(sentences: Column, sep: str = "") -> Column:
    """Cleaned sentences joined by ``sep`` (no separator by default, so words may fuse)."""
    return F.array_join(F.transform(F.coalesce(sentences, F.array().cast("array<string>")),
                                    strip_control_chars), sep)


def format_entity_list(values: Column) -> Column:
    """Renders an entity array as ``[a,b]``, or ``[]`` when empty."""
    return F.concat(F.lit("["), F.array_join(values, ","), F.lit("]"))


def file_base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)
