"""Reference SQL (DuckDB dialect) stating what the corpus jobs return.

Each constant reads the input tables as views named after them and computes the same
rows as the job of the same name, by brute force; tests compare the two.
"""

_TOKENS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"


def _grams(n: int, toks: str = "t") -> str:
    return f"[array_to_string({toks}[i:i+{n - 1}], ' ') for i in range(1, len({toks}) - {n - 2})]"


NGRAM_INDEX_SQL = f"""
with g as (select file, unnest({_grams(5, _TOKENS)}) as ngram from corpus_lines)
select ngram, count(*) as count, list_sort(list(distinct file)) as files
from g group by ngram having count(*) >= 2
"""

LINE_TOKENS_SQL = f"""
select file, line_no, cast(generate_subscripts(t, 1) as integer) as position, unnest(t) as token
from (select file, line_no, {_TOKENS} as t from corpus_lines)
"""

NGRAM_OCCURRENCES_SQL = f"""
select file, line_no, cast(generate_subscripts(g, 1) as integer) as position, unnest(g) as ngram
from (select file, line_no, {_grams(2, _TOKENS)} as g from corpus_lines)
"""

NGRAM_COUNTS_SQL = f"""
select ngram, count(*) as count from (select unnest({_grams(2, _TOKENS)}) as ngram from corpus_lines) group by ngram
"""

NGRAM_FILE_SETS_SQL = f"""
select ngram, count(distinct file) as file_count, list_sort(list(distinct file)) as files
from (select file, unnest({_grams(3, _TOKENS)}) as ngram from corpus_lines) group by ngram
"""

NGRAM_COUNT_SPECTRUM_SQL = f"""
select count, count(*) as ngrams from (
  select ngram, count(*) as count from (select unnest({_grams(5, _TOKENS)}) as ngram from corpus_lines) group by ngram
) group by count
"""

NGRAM_INDEX_MULTI_ORDER_SQL = " union all ".join(
    f"""(select cast({n} as integer) as n, ngram, count(*) as count, list_sort(list(distinct file)) as files
     from (select file, unnest({_grams(n, _TOKENS)}) as ngram from corpus_lines) group by ngram having count(*) >= 2)"""
    for n in range(1, 6))

CORPUS_FILE_SUMMARY_SQL = f"""
with l as (select file, line_no, {_TOKENS} as t from corpus_lines),
a as (select file, count(*) as lines, count(*) filter (where len(t) = 0) as blank_lines,
             sum(len(t)) as tokens, max(line_no) as max_line_no from l group by file),
d as (select file, count(distinct tok) as distinct_tokens from (select file, unnest(t) as tok from l) group by file)
select a.file, lines, blank_lines, tokens, coalesce(distinct_tokens, 0) as distinct_tokens, max_line_no
from a left join d using (file)
"""

COPIED_FILES_SQL = """
with f as (select file, list_sort(list(distinct line_no::varchar || chr(1) || line)) as content
           from corpus_lines group by file),
g as (select content, min(file) as copy_group, count(*) as group_size from f group by content having count(*) >= 2)
select file, copy_group, group_size from f join g using (content)
"""

NGRAM_INDEX_DOCUMENTS_SQL = f"""
with l as (select source as file, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) as line from documents),
g as (select file, unnest({_grams(3, _TOKENS)}) as ngram from l)
select ngram, count(*) as count, list_sort(list(distinct file) filter (where file is not null)) as files
from g group by ngram having count(*) >= 3
"""

WORD_COLLOCATIONS_SQL = f"""
with l as (select {_TOKENS} as t from corpus_lines),
o as (select unnest(t[1:len(t) - 1]) as first_word, unnest(t[2:len(t)]) as second_word from l where len(t) > 1),
p as (select first_word, second_word, count(*)::double as a from o group by all),
m as (select *, sum(a) over (partition by first_word) as r, sum(a) over (partition by second_word) as c,
        sum(a) over () as n from p),
s as (select *, 2 * (a * ln(a / (r * c / n))
        + case when r > a then (r - a) * ln((r - a) / (r * (n - c) / n)) else 0 end
        + case when c > a then (c - a) * ln((c - a) / ((n - r) * c / n)) else 0 end
        + case when n - r - c + a > 0 then (n - r - c + a) * ln((n - r - c + a) / ((n - r) * (n - c) / n)) else 0 end)
        as score from m)
select first_word, second_word, a::bigint as count, score from s where a >= 2 and a * n > r * c and score >= 10.83
"""
