"""Line-first quality cleaning with DataFrame expressions only.

Every line is judged on its own: one whose words mostly carry runs of symbols or repeated
marks, one that is a menu of links, or one of boilerplate fails. The failing lines are
removed, and a document that loses too much of its text that way is rejected. Documents that
are very short or mostly repeat themselves are rejected outright. What remains of a text
keeps its order and its blank lines.

Good texts use marks too: code has operators, verse has refrains and dialogue has cries. So
marks count by the share of words that carry them, operators between spaces don't count, and
lines of code or comments are neither menus nor boilerplate. Repeated lines stay, unless site
furniture was removed from the text and a line of prose says the same as the one before it.

Null and empty texts have no words and are rejected. Rows never interact, so repeated
rows and ties need no rule. A text of any length is judged whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import NOT_SPACE, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Phrases of site furniture, matched within a lower-cased line.
BOILERPLATE = [
    "all rights reserved", "terms of service", "terms of use", "privacy policy", "cookie policy",
    "accept cookies", "uses cookies", "enable javascript", "click here", "sign up for our newsletter",
    "subscribe to our newsletter", "follow us on", "share this article", "back to top", "skip to content",
    "lorem ipsum",
]


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules, each per line but the last three."""
    min_marked_words: int = 3          # a line fails if it has so many marked words, and they are over half
    min_cries: int = 6                 # the same for words with repeated exclamation or question marks only
    min_separators: int = 3            # menu separators that make a line a menu, if it is that dense in them
    chars_per_separator: int = 30
    max_boilerplate_chars: int = 200   # a longer line that mentions a phrase is prose about it
    max_lost: float = 0.3              # share of a text's characters that removed lines may hold
    min_words: int = 20
    max_repeated_percent: int = 30     # share of words in windows that occur twice or more


# Runs of marks after a word or between spaces; of operators, only those after a word.
MARKED = r"(?:[\p{L}\p{N}.,:;'\")][#*$%&<>|~^=_]{2,}|(?<![^ ])[#*$%~^]{2,})(?![^ ])"
CRIES = r"[!?]{2,}(?![^ ])"
SEPARATORS = "[|»•›]"
CODE = r"[;={}()\\]|^\s*(?:[|#*]|//|/\*|--)"  # what menus and boilerplate lack: signs of code, comments and tables
PROSE = r"^[\p{L}\p{N}][\p{L}\p{N}'’,.!?-]*(?: [\p{L}\p{N}'’,.!?-]+)+$"


def line_fails(line: Column, rules: LineRules) -> Column:
    """Whether the punctuation, navigation or boilerplate rule removes a line."""
    marked, cries = F.regexp_count(line, F.lit(MARKED)), F.regexp_count(line, F.lit(CRIES))
    separators = F.regexp_count(line, F.lit(SEPARATORS))
    many = ((marked >= rules.min_marked_words) | (cries >= rules.min_cries)) & (
        (marked + cries) * 2 > F.regexp_count(line, F.lit(NOT_SPACE + "+")))
    menu = (separators >= rules.min_separators) & (separators * rules.chars_per_separator > F.length(line))
    boilerplate = (F.length(line) <= rules.max_boilerplate_chars) & F.lower(line).rlike("|".join(BOILERPLATE))
    return many | ((menu | boilerplate) & ~line.rlike(CODE))


def let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _next_level(runs: Column, step: int) -> Column:
    """From words, or hashes of runs of ``step`` words, the hashes of runs twice as long."""
    n = F.greatest(F.size(runs) - step, F.lit(0))
    return F.zip_with(F.slice(runs, F.lit(1), n), F.slice(runs, F.lit(step + 1), n), lambda a, b: F.xxhash64(a, b))


def _repeated_words(hashes: Column) -> Column:
    """Words within windows whose hash occurs twice or more.

    Equal hashes are neighbours once sorted with their places. Only texts that repeat a
    window pay for the sort."""
    def is_again(found: Column, x: Column, j: Column) -> Column:
        return (F.get(found, j - 1)["h"] == x["h"]) | (F.get(found, j + 1)["h"] == x["h"])

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - i, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    found = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = let(found, lambda f: F.filter(
        F.transform(f, lambda x, j: F.when(is_again(f, x, j), x["i"])), lambda i: i.isNotNull()))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(F.sort_array(starts), covered)).otherwise(0)


def _word_measures(found: Column) -> Column:
    repeated = let(_next_level(found, 1), lambda two: let(_next_level(two, 2), lambda four: let(
        _next_level(four, 4), _repeated_words)))
    return F.struct(F.size(found).cast("long").alias("n_words"),
                    F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
                    repeated.cast("long").alias("n_repeat_words"))


def _is_blank(line: Column) -> Column:
    return line.startswith("\n")


def _marked_lines(body: Column) -> Column:
    """All lines in order. Blank ones begin with a line feed and their number, so that no
    two of them are equal."""
    return F.transform(F.split(body, "\n"), lambda x, i: F.when(x.rlike(NOT_SPACE), x).otherwise(
        F.concat(F.lit("\n"), i.cast("string"), F.lit("\n"), x)))


def _line_measures(lines: Column, rules: LineRules) -> Column:
    """``lines`` are marked; blank ones pass."""
    def chars(some: Column) -> Column:
        return F.length(F.array_join(F.filter(some, lambda x: ~_is_blank(x)), "")).cast("long")

    def measured(passed: Column) -> Column:
        clean = F.array_join(F.transform(passed, lambda x: F.substring_index(x, "\n", -1)), "\n")
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                        chars(lines).alias("line_chars"), chars(passed).alias("passed_chars"), clean.alias("clean_text"))

    def without_echoes(left: Column) -> Column:
        new = F.filter(left, lambda x, i: (i == 0) | (x != F.get(left, i - 1)) | ~x.rlike(PROSE))
        return F.when(F.size(left) < F.size(lines), new).otherwise(left)

    passed = F.filter(lines, lambda x: _is_blank(x) | ~line_fails(x, rules))
    return let(let(passed, without_echoes), measured)


def verdict(text: Column, rules: LineRules = LineRules()) -> Column:
    """A struct of all measures, ``base_failed``, ``kept`` and ``clean_text``, the text without
    its failing lines."""
    body = F.coalesce(text, F.lit(""))

    def decided(m: Column) -> Column:
        w, x = m["words"], m["lines"]
        failed = ((w["n_words"] < rules.min_words)
                  | (100 * w["n_repeat_words"] > rules.max_repeated_percent * w["n_words"]))
        lost = x["line_chars"] - x["passed_chars"]
        few_lost = lost <= x["line_chars"] * rules.max_lost
        return F.struct(w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
                        m["n_symbols"].alias("n_symbols"), x["n_dup_lines"].alias("n_dup_lines"),
                        w["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
                        (~failed & few_lost).alias("kept"), x["line_chars"].alias("line_chars"),
                        lost.alias("lost_chars"), x["clean_text"].alias("clean_text"))

    return let(F.struct(let(words(text), _word_measures).alias("words"),
                        let(_marked_lines(body), lambda x: _line_measures(x, rules)).alias("lines"),
                        F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols")), decided)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          rules: LineRules = LineRules()) -> DataFrame:
    """One row per input row: its id, the measures, the verdict and the clean text."""
    return docs.select(F.col(id_col).alias("id"), verdict(F.col(text_col), rules).alias("v")).select(
        F.col("id").alias(id_col), "v.*")


def keep_good(docs: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The rows of ``docs`` that pass, their texts without the failing lines, whatever other
    columns they have.

    Exploding the one verdict drops the other rows; a filter would compute it twice."""
    passed = F.filter(F.array(verdict(F.col(text_col), rules)), lambda v: v["kept"])
    return docs.withColumn(text_col, F.explode(F.transform(passed, lambda v: v["clean_text"])))
